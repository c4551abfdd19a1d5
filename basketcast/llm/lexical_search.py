"""Exact BM25 top-k retrieval for many query items, for example to detect benchmark contamination in a corpus.

Items are processed in blocks of bounded size. One corpus scan computes each document's term counts for the vocabulary
of several blocks; the counts are materialized and provide the corpus statistics. For each block, tasks then search
them with ``dual_tree``. Texts and term counts are not shuffled, only document frequencies and each task's top hits.
"""

import functools
import math
import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    regexp_extract_all,
    row_number,
    size,
    translate,
)

from basketcast.llm.arrays import (
    unflatten_lists,
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
)
from basketcast.llm.batches import Batches, map_column, sanitize_utf8
from basketcast.llm.dual_tree import (
    DOCUMENT_FAN,
    TopKSearch,
    Vectors,
    build_document_tree,
    build_item_tree,
)
from basketcast.llm.groups import deduplicate_by_key, with_running_total
from basketcast.operators.joins import salt
from basketcast.session import materialize

# A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maximum entries per block (each item's distinct terms plus its k results), not counting the block's last item.
BLOCK_ENTRIES = 100_000
# Number of blocks that share one corpus scan. This bounds the size of the broadcast vocabulary.
BLOCKS_PER_SCAN = 16
# Approximate size of one document tree: its number of documents times the number of terms in the block.
TREE_CELLS = 1 << 22
# A pilot sample of one in this many documents is searched first, so the other tasks start with good score thresholds.
PILOT_ONE_IN = 8

_IN_TERM = np.array([bool(re.fullmatch(TERM, chr(byte))) for byte in range(256)])


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties do not depend on summation order. Defaults to k1 = 0.8, b = 0.75."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1,000."""
        ratios = (2 * n_documents + 2) / (2 * doc_frequencies + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self, counts: Vectors, sizes: np.ndarray, n_documents: int, total_size: int
    ) -> Vectors:
        """Return the saturated term ``counts``, normalized by document ``sizes`` and scaled by 1,000,000."""
        # Use Python integers: in a large corpus this product overflows 64 bits before the division.
        relative_sizes = (
            sizes.astype(object) * (self.b_percent * n_documents) // total_size
        ).astype(np.int64)
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_sizes), counts.lengths
        )
        term_freqs = counts.values.astype(np.int64)
        return counts._replace(
            values=(10**9 * term_freqs // (1000 * term_freqs + length_norms)).astype(
                np.int32
            )
        )


class _CorpusTermCounts(NamedTuple):
    """Materialized ``rows`` of per-document term counts for a ``vocabulary``, and the corpus statistics."""

    rows: DataFrame
    vocabulary: pa.Array
    frequencies: np.ndarray
    n_documents: int
    total_size: int


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents with a positive score.

    Terms are the matches of ``TERM`` in the untruncated ``text``, with A to Z lower-cased. Every occurrence of a term
    in an item counts. Ties are broken by ascending ``doc_id``, which must be an integer.

    A null text has no terms, and documents without terms are excluded from the statistics. In both inputs, rows with
    a null id are dropped, and rows are deduplicated by id, keeping the greatest text. Other columns are ignored.
    An item with no matches produces no rows, so the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), sanitize_utf8("text")), "doc_id", "text"
    )
    items = _assign_item_blocks(
        deduplicate_by_key(
            items.select("item_id", sanitize_utf8("text")), "item_id", "text"
        ),
        k,
    )
    n_blocks = items.agg(F.max("block") + 1).first()[0] or 0
    empty_hits = items.select(
        "item_id", *(lit(0).cast("long").alias(name) for name in ("doc_id", "score"))
    ).limit(0)
    block_hits = []
    for first_block in range(0, n_blocks, BLOCKS_PER_SCAN):
        if scan_items := items.filter(
            col("block").between(first_block, first_block + BLOCKS_PER_SCAN - 1)
        ).toArrow():
            corpus = _count_corpus(docs, _build_vocabulary(scan_items))
            blocks = (
                scan_items.filter(pc.equal(scan_items["block"], block_id))
                for block_id in pc.unique(scan_items["block"])
            )
            block_hits += [
                _search_block(corpus, block, k, scoring, empty_hits) for block in blocks
            ]
    return _top_k_hits(
        functools.reduce(DataFrame.union, block_hits, empty_hits), k
    ).select("item_id", "rank", "doc_id", "score")


def _assign_item_blocks(items: DataFrame, k: int) -> DataFrame:
    """Add each item's distinct ``terms`` and ``block`` number, dropping items without terms."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = items.withColumn(
        "terms", array_distinct(regexp_extract_all(lowered, lit(TERM), 0))
    )
    n_entries = size("terms").cast("long") + k
    cumulative = with_running_total(
        items.filter(size("terms") > 0), "so_far", n_entries, ["item_id"]
    )
    return materialize(
        cumulative.withColumn(
            "block", floor((col("so_far") - n_entries) / BLOCK_ENTRIES)
        ),
        "items",
    )


def _build_vocabulary(items: pa.Table) -> pa.Array:
    return pc.unique(pc.list_flatten(items["terms"])).cast(pa.large_binary())


def _count_corpus(docs: DataFrame, vocabulary: pa.Array) -> _CorpusTermCounts:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> dict:
        sizes, counts = count_terms(texts, broadcast_vocabulary.value)
        offsets = lengths_to_offsets(counts.lengths)
        return {
            "size": sizes,
            "terms": unflatten_lists(counts.terms, offsets),
            "counts": unflatten_lists(counts.values, offsets),
        }

    result_schema = "size long, terms array<int>, counts array<int>"
    term_counts = map_column(
        docs, col("text"), lambda: count_batch, result_schema, ["doc_id"]
    )
    term_counts = materialize(term_counts.filter("size > 0"), "term-counts")
    broadcast_vocabulary.destroy()
    n_documents, total_size = term_counts.agg(count("*"), F.sum("size")).first()
    docs_per_term = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(vocabulary), np.int64)
    doc_frequencies[docs_per_term["term"].to_numpy()] = docs_per_term[
        "count"
    ].to_numpy()
    return _CorpusTermCounts(
        term_counts.filter(size("terms") > 0),
        vocabulary,
        doc_frequencies,
        n_documents,
        total_size,
    )


def _search_block(
    corpus: _CorpusTermCounts,
    block: pa.Table,
    k: int,
    scoring: Bm25,
    empty_hits: DataFrame,
) -> DataFrame:
    """Return candidate hits, in the schema of ``empty_hits``, that include the top ``k`` of every item in the block."""
    sc = empty_hits.sparkSession.sparkContext
    vocabulary = _build_vocabulary(block)
    n_terms = len(vocabulary)
    n_documents = corpus.n_documents
    total_size = corpus.total_size
    block_term_ids = pc.index_in(corpus.vocabulary, vocabulary).fill_null(-1).to_numpy()
    weights = scoring.weights(
        corpus.frequencies[pc.index_in(vocabulary, corpus.vocabulary).to_numpy()],
        n_documents,
    )

    item_sizes, item_counts = count_terms(block["text"].combine_chunks(), vocabulary)
    item_order = _order_by_similarity(item_counts, item_sizes)
    item_ids = block["item_id"].combine_chunks().take(item_order)
    item_tree = build_item_tree(
        item_counts._replace(
            values=item_counts.values * weights[item_counts.terms]
        ).take(item_order)
    )
    docs_per_tree = max(TREE_CELLS // max(n_terms, len(block)), DOCUMENT_FAN)

    def search(term_counts: DataFrame, min_scores: np.ndarray) -> DataFrame:
        # This package may not be installed on executors, so the broadcast must not contain any of its classes.
        broadcast_state = sc.broadcast(
            (item_ids, list(map(tuple, item_tree)), min_scores, block_term_ids)
        )

        def search_partition(batches: Batches) -> Batches:
            ids, levels, initial_min_scores, term_id_map = broadcast_state.value
            top_k = TopKSearch(
                [Vectors(*level) for level in levels], k, initial_min_scores
            )
            for chunk in (
                batch.slice(i, docs_per_tree)
                for batch in batches
                for i in range(0, len(batch), docs_per_tree)
            ):
                (terms, lengths), sizes = (
                    flatten_lists(chunk["terms"]),
                    chunk["size"].to_numpy(),
                )
                counts = Vectors(
                    lengths, terms, flatten_lists(chunk["counts"])[0]
                ).renumbered(term_id_map)
                if len(doc_order := _order_by_similarity(counts, sizes)):
                    impacts = scoring.impacts(
                        counts, sizes, n_documents, total_size
                    ).take(doc_order)
                    top_k.visit(
                        build_document_tree(impacts, n_terms),
                        chunk["doc_id"].to_numpy()[doc_order],
                    )
            yield pa.record_batch(
                {
                    "item_id": ids.take(top_k.item_nos),
                    "doc_id": top_k.doc_ids,
                    "score": top_k.scores,
                }
            )

        top_hits = materialize(
            _top_k_hits(term_counts.mapInArrow(search_partition, empty_hits.schema), k),
            "hits",
        )
        broadcast_state.destroy()
        return top_hits

    in_pilot = salt("doc_id", PILOT_ONE_IN) == 0
    min_scores = np.ones(len(block), np.int64)
    pilot_hits = search(corpus.rows.filter(in_pilot), min_scores)
    kth_hits = pilot_hits.filter(col("rank") == k).toArrow()
    min_scores[pc.index_in(kth_hits["item_id"], item_ids).to_numpy()] = kth_hits[
        "score"
    ].to_numpy()
    return pilot_hits.union(search(corpus.rows.filter(~in_pilot), min_scores)).drop(
        "rank"
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, Vectors]:
    """Return each text's total number of terms and its counts of the vocabulary terms. Texts must not be null."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_term = _IN_TERM[data]
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    sizes = np.diff(np.searchsorted(starts, offsets))

    term_ids = (
        pc.index_in(
            unflatten_bytes(data[in_term], lengths_to_offsets(ends - starts)),
            vocabulary,
        )
        .fill_null(-1)
        .to_numpy()
    )
    packed_keys, counts = np.unique(
        (segment_ids(sizes) << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    lengths = np.bincount(packed_keys >> 32, minlength=len(texts))
    return sizes, Vectors(
        lengths, (packed_keys & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32)
    )


def _order_by_similarity(counts: Vectors, sizes: np.ndarray) -> np.ndarray:
    """Return the indices of non-empty vectors, sorted by most frequent term and then size to keep upper bounds tight."""
    non_empty = np.flatnonzero(counts.lengths)
    return non_empty[
        np.lexsort(
            (
                sizes[non_empty],
                counts._replace(lengths=counts.lengths[non_empty]).leading_terms(),
            )
        )
    ]


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
