"""Compact word shingle sets for comparing documents.

A shingle unique to one document adds to that document's set size but to no intersection, so it only needs counting.
Shingles that occur in exactly the same documents always intersect together, so they collapse into one weighted token.
The reduced sets are much smaller than the texts and preserve intersection sizes.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    sort_array,
    struct,
)

from basketcast.llm.arrays import (
    unflatten_lists,
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_offsets,
    splitmix64,
)
from basketcast.llm.batches import Batches, split_batches, map_column, sanitize_utf8
from basketcast.llm.words import HASH_MULTIPLIER, hash_words, split_words
from basketcast.session import materialize

CHUNK_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 1_500_000

# Within a bucket, a shingle is identified by this many bytes of its 64-bit hash.
CODE_BYTES = 6
CODE_MASK = np.uint64((1 << 8 * CODE_BYTES) - 1)

# Hot shingles, found in at least this many documents, are partitioned by document to avoid bucket skew.
# The list of hot shingles is broadcast (at most 16 MB). It only affects partitioning, never the results.
COMMON_FROM = 1_000
MAX_COMMON = 1_000_000

POSTINGS = "bucket int, doc_ids array<long>, counts array<int>, codes binary"
SHARED = "doc_id long, frequency long, token long, weight long"


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, and each document's shared shingles as ``tokens`` with ``weights``.

    Tokens follow the same global order in every document, rarest first. ``doc_id`` must be unique and not null.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text"))
    stats_schema = "n_shingles long, echoes array<long>"
    stats = map_column(
        texts,
        col("text"),
        lambda: lambda chunk: _compute_shingle_stats(chunk, width),
        stats_schema,
        ["doc_id"],
    )
    stats = materialize(stats, "shingle-counts")

    duplicate_counts = (
        stats.select(explode("echoes").alias("code")).groupBy("code").count()
    )
    top = (
        duplicate_counts.where(col("count") >= COMMON_FROM)
        .orderBy(desc("count"), "code")
        .limit(MAX_COMMON)
        .toArrow()
    )
    hot_shingles = spark.sparkContext.broadcast(
        pd.Series(top["count"].to_numpy(), top["code"].to_numpy())
    )
    n_shingles = stats.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_shingles / SHINGLES_PER_BUCKET),
    )

    def emit_postings(batches: Batches) -> Batches:
        return (
            _build_postings(chunk, width, n_buckets, hot_shingles.value)
            for chunk in split_batches(batches, "text", CHUNK_BYTES)
        )

    def merge_postings(postings: pa.Table) -> pa.Table:
        return _shared_tokens(postings, hot_shingles.value)

    shared = (
        texts.mapInArrow(emit_postings, POSTINGS)
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_postings, SHARED)
        .repartition(n_buckets, "doc_id")
        .groupBy("doc_id", "frequency", "token")
        .agg(F.sum("weight").cast("int").alias("weight"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("frequency", "token", "weight"))).alias(
                "shared"
            )
        )
    )
    return stats.join(shared, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("shared.token", array()).alias("tokens"),
        coalesce("shared.weight", array()).alias("weights"),
    )


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each distinct ``width``-word shingle per text, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad each text with trailing zeros so that a short text still fills one shingle.
    padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + width * segment_ids(words.counts)] = (
        hash_words(words)
    )
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * HASH_MULTIPLIER + padded[step : step - width]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_ids = segment_ids(counts)
    hashes = splitmix64(
        rolling_hashes[
            lengths_to_offsets(words.counts + width)[text_ids]
            + segment_positions(counts)
        ]
    )
    is_first = ~pd.Index(
        hashes + text_ids.view(np.uint64) * HASH_MULTIPLIER
    ).duplicated()
    return text_ids[is_first], hashes[is_first]


def _codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes & CODE_MASK).astype("<i8")


def _compute_shingle_stats(texts: pa.Array, width: int) -> dict:
    """Return each text's shingle count and, as ``echoes``, its shingles already seen in an earlier text of the chunk."""
    text_ids, hashes = distinct_shingles(texts, width)
    seen = pd.Index(hashes).duplicated()
    duplicates = unflatten_lists(
        _codes(hashes[seen]),
        lengths_to_offsets(np.bincount(text_ids[seen], minlength=len(texts))),
    )
    return {
        "n_shingles": np.bincount(text_ids, minlength=len(texts)),
        "echoes": duplicates,
    }


def _build_postings(
    docs: pa.RecordBatch, width: int, n_buckets: int, hot_shingles: pd.Series
) -> pa.RecordBatch:
    """Build one packed row per bucket, containing its shingle codes grouped by document."""
    text_ids, hashes = distinct_shingles(docs["text"], width)
    codes = _codes(hashes)
    doc_ids = docs["doc_id"].to_numpy()[text_ids]
    is_hot = hot_shingles.index.get_indexer(codes) >= 0
    hashes[is_hot] = splitmix64(doc_ids[is_hot])
    buckets = (
        (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    codes = codes[order]
    doc_ids = doc_ids[order]

    bucket_offsets = run_offsets(buckets)
    doc_offsets = run_offsets(buckets, doc_ids)
    bucket_doc_offsets = np.searchsorted(doc_offsets, bucket_offsets)
    packed = codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].ravel()
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "doc_ids": unflatten_lists(doc_ids[doc_offsets[:-1]], bucket_doc_offsets),
            "counts": unflatten_lists(
                np.diff(doc_offsets).astype(np.int32), bucket_doc_offsets
            ),
            "codes": unflatten_bytes(packed, CODE_BYTES * bucket_offsets).cast(
                pa.binary()
            ),
        }
    )


def _shared_tokens(postings: pa.Table, hot_shingles: pd.Series) -> pa.Table:
    """Collapse a bucket's shared shingles into weighted tokens, keyed by a hash of the documents containing them."""
    packed = flatten_bytes(postings["codes"].combine_chunks())[0].reshape(
        -1, CODE_BYTES
    )
    codes = np.pad(packed, ((0, 0), (0, 8 - CODE_BYTES))).view("<i8").ravel()
    doc_ids = np.repeat(
        flatten_lists(postings["doc_ids"])[0], flatten_lists(postings["counts"])[0]
    )
    order = np.argsort(codes)
    codes, doc_ids = codes[order], doc_ids[order]

    offsets = run_offsets(codes)
    codes = codes[offsets[:-1]]
    doc_counts = np.diff(offsets)
    tokens = np.add.reduceat(splitmix64(doc_ids), offsets[:-1]).view(np.int64)
    # A bucket sees only some of the documents containing a hot shingle, so each hot shingle remains its own token.
    hot_counts = hot_shingles.reindex(codes, fill_value=0).to_numpy()
    tokens = np.where(hot_counts, codes, tokens)
    frequency = np.where(hot_counts, hot_counts + 1, doc_counts)

    shingle_ids = segment_ids(doc_counts)
    is_shared = frequency[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    doc_tokens = pa.table(
        {
            "doc_id": doc_ids[is_shared],
            "frequency": frequency[shingle_ids],
            "token": tokens[shingle_ids],
        }
    )
    token_counts = doc_tokens.group_by(
        doc_tokens.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return token_counts.rename_columns({"count_all": "weight"})
