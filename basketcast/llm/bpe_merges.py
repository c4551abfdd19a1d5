"""Rank-based BPE merging of pre-tokenized pieces, with a per-piece cache."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from basketcast.llm.arrays import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<i4")
MAX_CACHED_PIECES = 400_000
# Pieces up to this many bytes use the vectorized merge and are cached. Longer ones are rare and use a heap.
MAX_SHORT_BYTES = 48

_NO_TOKEN = (1 << 31) - 1


def pair_ranks(ranks: dict[bytes, int]) -> pd.Series:
    """Map each mergeable pair of ranks, packed into a 64-bit key, to the rank of the merged token."""
    pairs = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(list(pairs.values()), pd.Index(list(pairs), np.int64), np.int64)


class BpeMerger:
    """Repeatedly merge the leftmost lowest-rank pair of each piece. Pieces in the vocabulary map to a single token."""

    def __init__(self, ranks: dict[bytes, int], pairs: pd.Series):
        self._ranks = ranks
        self._pairs = pairs.index
        self._merged = np.append(pairs.to_numpy(), _NO_TOKEN)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._cache: dict[bytes, bytes] = {}

    def token_ids(self, pieces: list[bytes]) -> pa.Array:
        """Return the token ids of each piece, packed as ``ID_TYPE``. The pieces must be distinct."""
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache.clear()
        short_pieces, long_pieces = [], []
        for piece in (piece for piece in pieces if piece not in self._cache):
            if piece in self._ranks:
                self._cache[piece] = self._ranks[piece].to_bytes(
                    ID_TYPE.itemsize, "little"
                )
            else:
                (short_pieces if len(piece) <= MAX_SHORT_BYTES else long_pieces).append(
                    piece
                )
        self._cache.update(
            zip(
                short_pieces + long_pieces,
                self._merge_short(short_pieces) + [*map(self._merge_long, long_pieces)],
                strict=True,
            )
        )
        packed = pa.array([*map(self._cache.__getitem__, pieces)], pa.large_binary())
        for piece in long_pieces:
            del self._cache[piece]
        return packed

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Apply one merge per piece per iteration, vectorized. An unmergeable sentinel terminates each piece."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        ids = np.insert(self._byte_ids[data], offsets[1:], _NO_TOKEN)
        starts = offsets[:-1] + np.arange(len(pieces))
        merge_ranks = self._ranks_with_next(ids, np.arange(len(ids)))
        while True:
            best = np.minimum.reduceat(merge_ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best >> 32 != _NO_TOKEN
            if not can_merge.any():
                break
            positions = best[can_merge] & 0xFFFFFFFF
            ids[positions] = merge_ranks[positions]
            ids = np.delete(ids, positions + 1)
            merge_ranks = np.delete(merge_ranks, positions + 1)
            starts -= np.cumsum(can_merge) - can_merge
            positions -= np.arange(len(positions))
            changed = np.append(positions - 1, positions)
            merge_ranks[changed] = self._ranks_with_next(ids, changed)
        offsets = np.append(starts, len(ids)) - np.arange(len(pieces) + 1)
        packed = unflatten_bytes(
            ids[ids != _NO_TOKEN].astype(ID_TYPE).view(np.uint8),
            ID_TYPE.itemsize * offsets,
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _ranks_with_next(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(
                ids[positions] << 32 | ids.take(positions + 1, mode="wrap")
            )
        ]

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge an n-byte piece in O(n log n) time using a heap and a linked list of token byte offsets."""
        size = len(piece)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(candidates, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(prev_start[start], start, end)
                push_candidate(start, end, token_end[end])
        ids = [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_end[:size])
            if end
        ]
        return np.array(ids, ID_TYPE).tobytes()
