"""Pack tokenized documents into fixed-length training sequences by concatenating and splitting them.

The first pass concatenates each partition's documents and materializes them as runs, each with its offset in the
partition. Prefix sums over the partition totals convert those to corpus offsets. The second pass splits the runs at
multiples of the sequence length. Only partial sequences at run boundaries are shuffled, to merge their fragments.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from basketcast.llm.arrays import (
    unflatten_lists,
    unflatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from basketcast.llm.batches import Batches, split_batches, sanitize_utf8
from basketcast.llm.bpe import Encoder, make_encoder_factory
from basketcast.session import materialize

# Token ids are stored in the binary format that trainers memory-map.
TOKEN_TYPE = np.dtype("<u4")
# Documents that start within the same span of this many sequence lengths form one run.
RUN_SEQUENCES = 16


@dataclass(frozen=True)
class PackingConfig:
    """The sequence ``length``, the end-of-document token id, and the token id used to pad the last sequence."""

    length: int = 1024
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("sequences must hold at least one id")


def pack_sequences(
    encoded: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate each row's ``token_ids``, followed by the end token, and split the result into one row per sequence.

    Each sequence has a consecutive, zero-based ``sequence_id``, ``n_tokens``, the ids as ``tokens`` encoded as
    ``TOKEN_TYPE``, and ``pieces``, its ordered document boundary records. Each piece maps the ``length`` tokens at
    ``offset`` to position ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens in total. Only the last
    sequence can be short. It is padded unless its length is a power of two.

    Documents are packed in partition and row order, so sorted input keeps its order. The runs are materialized before
    they are split, so losing an executor cannot shift any offset.

    Every row is packed without truncation, including duplicates and rows with a null id. A null list is treated as an
    empty document, which still gets its end token, and null elements are skipped. Other columns are ignored, and
    empty input produces no sequences.
    """
    return _pack(encoded, col("token_ids"), lambda: lambda ids: ids, packing)


def pack_texts(
    docs: DataFrame, ranks: dict[bytes, int], packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Like ``pack_sequences(bpe.encode(docs, ranks))``, but tokenizes in the first pass. A null text is treated as empty."""
    return _pack(
        docs,
        sanitize_utf8("text"),
        make_encoder_factory(docs.sparkSession, ranks),
        packing,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with its ``sequence_id`` and its slice of ``tokens``."""
    pieces = sequences.select("sequence_id", inline("pieces"), "tokens")
    return pieces.withColumn("tokens", _slice_tokens(col("offset"), col("length")))


def with_positions(sequences: DataFrame) -> DataFrame:
    """Add the columns a trainer needs to mask attention across pieces. Padding is not part of any piece.

    ``boundaries`` contains the piece offsets followed by ``n_tokens``. ``position_ids`` restart at 0 for each piece.
    """
    positions = transform(
        "pieces.length", lambda length: sequence(lit(0), length.cast("int") - 1)
    )
    boundaries = array_append("pieces.offset", col("n_tokens")).cast("array<int>")
    return sequences.withColumns(
        {"boundaries": boundaries, "position_ids": flatten(positions)}
    )


def unpack_sequences(
    sequences: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Reverse packing: return each document's ``corpus_offset``, ``doc_id`` and ``tokens``, without the end token.

    Duplicate rows stay separate because their offsets differ. Given a subset of the sequences, only the documents
    fully contained in it are returned. Documents that were never split are not shuffled.
    """
    corpus_offset = col("sequence_id") * packing.length + col("offset") - col("start")
    pieces = explode_pieces(sequences).withColumn("corpus_offset", corpus_offset)
    key_cols = ["corpus_offset", "doc_id"]
    grouped = pieces.filter("length < doc_tokens").groupBy(*key_cols, "doc_tokens")
    reassembled = grouped.agg(
        expr("listagg(tokens) WITHIN GROUP (ORDER BY start) AS tokens")
    )
    candidates = reassembled.unionByName(pieces.select(*reassembled.columns))
    complete_docs = candidates.filter(
        F.length("tokens") == col("doc_tokens") * TOKEN_TYPE.itemsize
    )
    return complete_docs.select(
        *key_cols, _slice_tokens(lit(0), col("doc_tokens") - 1).alias("tokens")
    )


def _pack(
    df: DataFrame,
    content: Column,
    encoder_factory: Callable[[], Encoder],
    packing: PackingConfig,
) -> DataFrame:
    id_type = df.schema["doc_id"].dataType.simpleString()
    schema = f"part int, before long, size long, docs array<struct<id: {id_type}, at: long, size: long>>, tokens binary"
    documents = df.select("doc_id", content.alias("content"))
    runs = documents.mapInArrow(
        lambda batches: _concatenate_documents(batches, encoder_factory(), packing),
        schema,
    )
    fragments = _split_into_fragments(
        _with_corpus_offsets(materialize(runs, "token-runs", large_rows=True)),
        packing.length,
    )
    is_full = col("n_tokens") == packing.length
    return fragments.filter(is_full).union(
        _merge_fragments(fragments.filter(~is_full)).withColumn(
            "tokens", _pad_tokens(packing)
        )
    )


def _concatenate_documents(
    batches: Batches, encoder: Encoder, packing: PackingConfig
) -> Batches:
    """Concatenate a partition's documents into runs, each with its token offset within the partition in ``before``."""
    # Use TaskContext because Spark folds spark_partition_id() to 0 for all partitions of an in-memory table.
    partition_id = TaskContext.get().partitionId()
    partition_offset = 0
    for chunk in split_batches(batches, "content"):
        token_lists = encoder(chunk["content"])
        ids = token_lists.flatten()
        ends = np.cumsum(
            token_lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
        )
        if ids.null_count:
            ends = lengths_to_offsets(np.asarray(ids.is_valid()))[ends]
        tokens = np.insert(
            pc.drop_null(ids).to_numpy().astype(TOKEN_TYPE), ends, packing.end_id
        )

        sizes = np.diff(ends, prepend=0) + 1
        starts = lengths_to_offsets(sizes)
        first_doc_indices = run_offsets(starts[:-1] // (RUN_SEQUENCES * packing.length))
        run_bounds = starts[first_doc_indices]
        offsets_in_run = starts[:-1] - np.repeat(
            run_bounds[:-1], np.diff(first_doc_indices)
        )
        docs = pa.StructArray.from_arrays(
            [chunk["doc_id"], offsets_in_run, sizes], ["id", "at", "size"]
        )
        yield pa.record_batch(
            {
                "part": np.full(len(run_bounds) - 1, partition_id, np.int32),
                "before": partition_offset + run_bounds[:-1],
                "size": np.diff(run_bounds),
                "docs": unflatten_lists(docs, first_doc_indices),
                "tokens": unflatten_bytes(
                    tokens.view(np.uint8), run_bounds * TOKEN_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
        partition_offset += len(tokens)


def _with_corpus_offsets(runs: DataFrame) -> DataFrame:
    """Convert ``before`` to a corpus offset. This collects one total per task, less than Spark's own per-task state."""
    totals = (
        runs.groupBy("part").agg(F.sum("size").alias("size")).toArrow().sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": totals["part"],
            "earlier": lengths_to_offsets(totals["size"].to_numpy())[:-1],
        }
    )
    joined = runs.join(
        broadcast(runs.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    return joined.withColumn("before", col("earlier") + col("before"))


def _split_into_fragments(runs: DataFrame, length: int) -> DataFrame:
    """Split each run into one fragment per sequence that it overlaps."""
    sequence_ids = expr(
        f"sequence(before div {length}, (before + size - 1) div {length})"
    )
    sequence_start = col("sequence_id") * length - col("before")
    start = greatest(sequence_start, lit(0))
    end = least(sequence_start + length, "size")

    def build_piece(doc: Column) -> Column:
        piece_start = greatest(doc["at"], start)
        return struct(
            (piece_start - sequence_start).alias("offset"),
            doc["id"].alias("doc_id"),
            (piece_start - doc["at"]).alias("start"),
            (least(doc["at"] + doc["size"], end) - piece_start).alias("length"),
            doc["size"].alias("doc_tokens"),
        )

    overlapping_docs = F.filter(
        "docs", lambda doc: (doc["at"] < end) & (doc["at"] + doc["size"] > start)
    )
    return runs.withColumn("sequence_id", explode(sequence_ids)).select(
        "sequence_id",
        (end - start).alias("n_tokens"),
        _slice_tokens(start, end - start).alias("tokens"),
        transform(overlapping_docs, build_piece).alias("pieces"),
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate each sequence's fragments. Fragments are never empty, so the sequence length bounds the group size."""
    sorted_fragments = sort_array(collect_list(struct("pieces", "tokens")))
    sequences = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_fragments.alias("fragments")
    )
    tokens = aggregate("fragments.tokens", lit(b""), lambda acc, x: concat(acc, x))
    pieces = flatten("fragments.pieces")
    return sequences.select(
        "sequence_id", "n_tokens", tokens.alias("tokens"), pieces.alias("pieces")
    )


def _slice_tokens(start: Column, count: Column) -> Column:
    return substring(
        "tokens",
        start.cast("int") * TOKEN_TYPE.itemsize + 1,
        count.cast("int") * TOKEN_TYPE.itemsize,
    )


def _pad_tokens(packing: PackingConfig) -> Column:
    pad_bytes = lit(np.array(packing.pad_id, TOKEN_TYPE).tobytes())
    padded = rpad("tokens", packing.length * TOKEN_TYPE.itemsize, pad_bytes)
    return when(bit_count("n_tokens") == 1, col("tokens")).otherwise(padded)
