"""Tests that BM25 search matches brute-force scoring while dual-tree pruning skips most pairs."""

import collections
import math
import pickle
import random
import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from basketcast.llm import dual_tree, lexical_search
from basketcast.llm.dual_tree import (
    TopKSearch,
    Vectors,
    build_document_tree,
    build_item_tree,
)
from basketcast.llm.lexical_search import Bm25, rank_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(texts, queries, k, k1=8, b=75):
    docs = {
        doc_id: collections.Counter(tokenize(text))
        for doc_id, text in enumerate(texts, start=1)
        if tokenize(text)
    }
    total_tokens = sum(doc.total() for doc in docs.values())
    doc_freqs = collections.Counter(term for doc in docs.values() for term in doc)

    def score(terms, doc):
        length_norm = 100 - b + b * doc.total() * len(docs) // total_tokens
        idfs = (
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        )
        return sum(
            idf * (10**9 * doc[term] // (1000 * doc[term] + k1 * length_norm))
            for idf, term in zip(idfs, terms)
        )

    rows = []
    for item_id, query in enumerate(queries, start=1):
        ranked = sorted(
            (-score(tokenize(query), doc), doc_id) for doc_id, doc in docs.items()
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], start=1)
            if neg_score
        ]
    return rows


def items(spark, texts, **columns):
    return documents(spark, texts, **columns).withColumnRenamed("doc_id", "item_id")


def collect_rankings(*args, **kwargs):
    return sorted(map(tuple, rank_documents(*args, **kwargs).collect()))


def to_sparse_vectors(matrix):
    return Vectors((matrix > 0).sum(1), np.nonzero(matrix)[1], matrix[matrix > 0])


def test_ranking_matches_brute_force_with_multiple_blocks_and_trees(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 300)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 12_000)
    rng = random.Random(1)
    texts = [
        generate_text(rng.choice([3, 30, 200]), seed, "ba ce di fo")
        for seed in range(400)
    ]
    texts += [texts[5]] * 200
    queries = [" ".join(text.split()[:12]) for text in texts[:30]] + [
        generate_text(900, 1, "ba ce di fo gu")
    ]
    assert collect_rankings(
        documents(spark, texts), items(spark, queries), 4
    ) == brute_force_bm25(texts, queries, 4)


def test_blocks_share_a_corpus_scan_and_use_only_their_own_terms(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 4)
    monkeypatch.setattr(lexical_search, "BLOCKS_PER_SCAN", 3)
    texts = ["a a b", "c", "d c c", "e a", "f", "b"]
    queries = ["a b", "d c", "x y", "e a"]
    with mock.patch.object(
        lexical_search, "map_column", wraps=lexical_search.map_column
    ) as scan_spy:
        assert collect_rankings(
            documents(spark, texts), items(spark, queries), 2
        ) == brute_force_bm25(texts, queries, 2)
    assert scan_spy.call_count == 2


def test_edge_case_inputs_with_custom_bm25_parameters(spark):
    long_text = generate_text(200_000, 2) + " needle"
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE, one; One_two",
        "Été ÉTÉ été",
        "x" * 50_000,
        "a1-b2 … 宽",
        long_text,
        "one",
        "?!",
    ]
    queries = [
        *EDGE_CASE_TEXTS,
        "one ONE two",
        "éTé",
        "x" * 50_000,
        "NEEDLE",
        "unheard",
        "b2 宽 …",
    ]
    docs_df = documents(spark, texts, score=["?"] * len(texts), size=["?"] * len(texts))
    items_df = items(
        spark, queries, terms=["?"] * len(queries), block=["?"] * len(queries)
    )
    null_id_dfs = docs_df.withColumn("doc_id", lit(None)), items_df.withColumn(
        "item_id", lit(None)
    )
    actual = collect_rankings(
        docs_df.union(docs_df).union(null_id_dfs[0]),
        items_df.union(items_df).union(null_id_dfs[1]),
        2,
        Bm25(12, 40),
    )
    assert actual == brute_force_bm25(texts, queries, 2, k1=12, b=40)


@pytest.mark.parametrize(
    ("texts", "questions"),
    [([], ["one"]), (["one"], []), ([None], ["one"]), (["one"], ["two"])],
)
def test_no_matches_returns_empty_result_with_schema(spark, texts, questions):
    result_df = rank_documents(documents(spark, texts), items(spark, questions))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.collect() == []


def test_broadcast_values_can_be_unpickled_without_the_package(spark):
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        assert (
            len(
                collect_rankings(
                    documents(spark, ["one", "two"]), items(spark, ["one"])
                )
            )
            == 1
        )
    assert broadcast_spy.called and b"basketcast" not in pickle.dumps(
        [call.args for call in broadcast_spy.call_args_list]
    )


@pytest.mark.parametrize("seed", range(20))
def test_top_k_search_is_exact_and_breaks_ties_by_id(seed, monkeypatch):
    monkeypatch.setattr(dual_tree, "ENTRIES_AT_ONCE", 50)
    rng = np.random.default_rng(seed)
    item_matrix = rng.integers(0, 3, (rng.integers(1, 40), 12)) * (rng.random(12) < 0.6)
    item_matrix[:, seed % 12] += 1
    doc_matrix = (
        rng.integers(1, 3, (600, 12)) * (rng.random((600, 12)) < 0.15)
    ).astype(np.int32)
    doc_ids = rng.permutation(600)
    search = TopKSearch(
        build_item_tree(to_sparse_vectors(item_matrix)),
        3,
        np.ones(len(item_matrix), np.int64),
    )
    for batch in np.split(np.arange(600), [1, 9, 80]):
        search.visit(
            build_document_tree(to_sparse_vectors(doc_matrix[batch]), 12),
            doc_ids[batch],
        )
    expected = [
        (item_idx, doc_id, -neg_score)
        for item_idx, scores in enumerate(item_matrix @ doc_matrix.T)
        for neg_score, doc_id in sorted(zip(-scores, doc_ids))[:3]
    ]
    assert list(zip(search.item_nos, search.doc_ids, search.scores)) == expected


def test_prunes_batches_that_cannot_reach_kth_score():
    topics = np.repeat(np.eye(16, dtype=np.int32), 32, axis=0)
    doc_matrix = np.column_stack([topics * 100, np.ones(len(topics), np.int32)])
    item_matrix = np.column_stack([np.eye(16, dtype=np.int64), np.ones(16, np.int64)])
    search = TopKSearch(
        build_item_tree(to_sparse_vectors(item_matrix)), 5, np.ones(16, np.int64)
    )
    search.visit(build_document_tree(to_sparse_vectors(doc_matrix), 17), np.arange(512))
    assert search.n_scored == 16 * 512
    search.visit(
        build_document_tree(to_sparse_vectors(doc_matrix), 17), np.arange(512, 1024)
    )
    assert search.n_scored == 16 * 512 + 16 * 32
