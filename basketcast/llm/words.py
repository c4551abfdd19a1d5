"""Vectorized whitespace tokenization and word hashing that operate directly on UTF-8 bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    segment_positions,
    splitmix64,
)

# Odd multiplier for combining the hashes of consecutive words or characters.
HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of words delimited by ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``counts`` holds the number of words in each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Split each text into words on ASCII whitespace. ``texts`` must not contain nulls."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = ends - starts
        return splitmix64(
            (
                uint64_windows[starts]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_chunks(words.starts, words.ends)
    long_word_indices = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long_word_indices] + 8
    ends = words.ends[long_word_indices]
    n_chunks = (ends - starts + 7) // 8
    chunk_hashes = hash_chunks(
        np.repeat(starts, n_chunks) + 8 * segment_positions(n_chunks),
        np.repeat(ends, n_chunks),
    )
    hashes[long_word_indices] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
    )
    return hashes
