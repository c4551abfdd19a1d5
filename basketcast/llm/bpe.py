"""Byte-level BPE encoding and decoding of whole documents."""

import base64
import pathlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.llm.arrays import (
    unflatten_lists,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from basketcast.llm.batches import ColumnTransform, map_column, sanitize_utf8
from basketcast.llm.bpe_merges import ID_TYPE, BpeMerger, pair_ranks
from basketcast.llm.characters import decode_characters
from basketcast.llm.pretokenize import Splitter

# Every task loads the vocabulary, so cap its size. Published vocabularies have at most a few hundred thousand tokens.
MAX_RANK = 2_000_000

Encoder = Callable[[pa.Array], pa.ListArray]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file in which each line has a Base64-encoded token and its rank (also its token id).

    The file only needs to exist on the machine that submits the job.
    """
    lines = (
        line.split() for line in pathlib.Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str] = ("doc_id",),
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without special tokens and return the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    If ``offsets`` is set, add ``token_offsets``, the starting byte offset of each token. If ``round_trip`` is set, add
    ``decoded``, the bytes decoded from the ids. Runs in a single scan with no shuffle.

    Null text is treated as empty and has no tokens; invalid UTF-8 is replaced with U+FFFD. Each input row produces one
    output row, so empty input returns no rows. Output columns replace ``keep`` columns of the same name.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (_validate_ranks(ranks), pair_ranks(ranks), tuple(Splitter.build()))
    )
    decode_table_bc = docs.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )

    def make_transform() -> ColumnTransform:
        merger = BpeMerger(*tables_bc.value[:2])
        splitter = Splitter(*tables_bc.value[2])

        def encode_batch(texts: pa.Array) -> dict:
            ids = _encode_texts(texts, splitter, merger)
            decoded_columns = (
                _decode_ids(ids, decode_table_bc.value) if offsets or round_trip else {}
            )
            return {
                "n_tokens": ids.value_lengths(),
                "token_ids": ids,
                **decoded_columns,
            }

        return encode_batch

    output_schema = "n_tokens long, token_ids array<int>"
    output_schema += (
        ", token_offsets array<int>" * offsets + ", decoded binary" * round_trip
    )
    return map_column(docs, sanitize_utf8("text"), make_transform, output_schema, keep)


def decode(
    encoded_df: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns, the ``decoded`` bytes and their ``token_offsets``.

    The output is binary because a slice of token ids can end mid-character. A null list is treated as empty, and null
    or unknown ids decode to U+FFFD. Each input row produces one output row, so empty input returns no rows.
    """
    decode_table_bc = encoded_df.sparkSession.sparkContext.broadcast(
        _build_decode_table(_validate_ranks(ranks))
    )
    output_schema = "decoded binary, token_offsets array<int>"
    return map_column(
        encoded_df,
        col("token_ids"),
        lambda: lambda ids: _decode_ids(ids, decode_table_bc.value),
        output_schema,
        keep,
    )


def make_encoder_factory(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[], Encoder]:
    """Return an encoder factory, called once per task, for operators that consume token ids in the same task."""
    tables_bc = spark.sparkContext.broadcast(
        (_validate_ranks(ranks), pair_ranks(ranks), tuple(Splitter.build()))
    )

    def make_encoder() -> Encoder:
        merger = BpeMerger(*tables_bc.value[:2])
        splitter = Splitter(*tables_bc.value[2])
        return lambda texts: _encode_texts(texts, splitter, merger)

    return make_encoder


def _validate_ranks(ranks: dict[bytes, int]) -> dict[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    if min(ranks.values()) < 0 or max(ranks.values()) > MAX_RANK:
        raise ValueError(f"ranks must lie between 0 and {MAX_RANK}")
    return ranks


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [
            tokens_by_rank.get(rank, "�".encode())
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.large_binary(),
    )


def _encode_texts(
    texts: pa.Array, splitter: Splitter, merger: BpeMerger
) -> pa.ListArray:
    characters = decode_characters(texts)
    starts = splitter.piece_starts(characters)
    pieces = characters.slices(
        np.append(starts, len(characters.codes))
    ).dictionary_encode()
    distinct_piece_ids = merger.token_ids(
        pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    )
    packed, piece_offsets = flatten_bytes(distinct_piece_ids.take(pieces.indices))
    text_offsets = piece_offsets[np.searchsorted(starts, characters.text_offsets)]
    return unflatten_lists(packed.view(ID_TYPE), text_offsets // ID_TYPE.itemsize)


def _decode_ids(ids: pa.ListArray, decode_table: pa.Array) -> dict:
    counts = ids.value_lengths().fill_null(0).to_numpy()
    flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
    unknown_id = len(decode_table) - 1
    data, token_offsets = flatten_bytes(
        decode_table.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    list_offsets = lengths_to_offsets(counts)
    text_offsets = token_offsets[list_offsets]
    relative_offsets = (
        token_offsets[:-1] - np.repeat(text_offsets[:-1], counts)
    ).astype(np.int32)
    return {
        "decoded": unflatten_bytes(data, text_offsets),
        "token_offsets": unflatten_lists(relative_offsets, list_offsets),
    }
