"""Tests that the n-gram Jaccard join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from basketcast.llm import blocks, shingles
from basketcast.llm import jaccard_join as join_module
from basketcast.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from basketcast.llm.signature_tree import SETS_PER_LEAF, SignatureForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_jaccard_components(texts, width, threshold_pct):
    shingle_sets = {}
    for doc_id, text in enumerate(texts, start=1):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    neighbors = {
        left_id: [
            right_id
            for right_id, b in shingle_sets.items()
            if a
            and left_id != right_id
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for left_id, a in shingle_sets.items()
    }
    component_ids = find_connected_components(neighbors)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_ids[doc_id],
            "n_links": len(neighbors[doc_id]),
        }
        for doc_id in shingle_sets
    ]


def make_corpus():
    """Build a corpus of near-threshold clusters, chained overlapping texts, exact duplicates and shared boilerplate."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        "a b c",
        "a b c a b c a b c",
    ]
    for cluster_id, size in enumerate([150, 20, 3, 2, 2]):
        for _ in range(size):
            words = generate_text(120, cluster_id).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(120)] = rng.choice(["typo", f"own{rng.random()}"])
            texts.append(" ".join(words[: rng.choice([120, 120, 110])]))
    chain_words = generate_text(200, 9).split()
    boilerplate = generate_text(30, 10)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [
        f"{boilerplate}\n{generate_text(rng.randrange(8), 100 + seed)}"
        for seed in range(60)
    ]
    texts += [
        generate_text(30_000, 11),
        generate_text(29_000, 11),
        *[generate_text(40, 12)] * 40,
    ]
    rng.shuffle(texts)
    return texts


def test_jaccard_join_matches_brute_force(spark):
    assert_same_rows(
        jaccard_join(documents(spark, make_corpus())),
        brute_force_jaccard_components(make_corpus(), 5, 80),
    )


def test_tiling_and_frequent_shingles_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(join_module, "TREE_SETS", 30)
    monkeypatch.setattr(shingles, "COMMON_FROM", 25)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 300)
    assert_same_rows(
        jaccard_join(documents(spark, make_corpus()), 4, 0.85),
        brute_force_jaccard_components(make_corpus(), 4, 85),
    )


def test_jaccard_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join_module, "TREE_SETS", 6)
    expected = [
        {name: row[name] for name in row if name != "n_links"}
        for row in brute_force_jaccard_components(make_corpus(), 4, 85)
    ]
    assert_same_rows(
        jaccard_components(documents(spark, make_corpus()), 4, 0.85), expected
    )


def test_comparison_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_compared", mock.Mock(wraps=blocks._compared))

    def compare(rows, left, right):
        """Match all classes >= 3 with each other, class 0 only with class 77, and class 1 only with class 2."""
        left_ids = rows["class_id"].to_numpy()[left, None]
        right_ids = rows["class_id"].to_numpy()[right]
        return (
            ((left_ids > 2) & (right_ids > 2))
            | ((left_ids * right_ids == 0) & (left_ids + right_ids == 77))
            | (left_ids * right_ids == 2)
        )

    compared_row_counts = []
    for size in (500, 2_000):
        members_df = spark.range(size).selectExpr(
            "id", "id AS class_id", "1L AS copies", "true AS copies_link"
        )
        classes_df = members_df.selectExpr(
            "class_id", "copies", "array(5L) AS blocks", "0.02d AS load"
        )
        grouped_df = blocks.group_members(members_df, classes_df, compare)
        assert dict(grouped_df.groupBy("component_id").count().collect()) == {
            0: size - 2,
            1: 2,
        }
        compared_row_counts.append(
            sum(
                call.args[0].agg(F.sum("n_met")).first()[0]
                for call in blocks._compared.call_args_list
            )
        )
        blocks._compared.reset_mock()
    assert compared_row_counts[1] < 4.1 * compared_row_counts[0] < 4.1 * 4 * 500


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:]), None, None]
    docs_df = documents(spark, texts, component_id=list("abcde"), id=[None] * 5)
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", lit(None)))

    deduped_df = drop_near_duplicates(docs_df, width=1, threshold=0.85)

    assert deduped_df.columns == docs_df.columns
    assert sorted(row.component_id for row in deduped_df.collect()) == [
        "a",
        "c",
        "d",
        "e",
    ]


@pytest.mark.parametrize("apart", ["tokens", "sizes"])
def test_traversal_prunes_leaf_pairs_below_threshold(apart):
    cluster_ids = [cluster_id for cluster_id in range(8) for _ in range(SETS_PER_LEAF)]
    columns = {
        "n_shingles": [
            10 << cluster_id * (apart == "sizes") for cluster_id in cluster_ids
        ],
        "tokens": [
            [cluster_id] if apart == "tokens" else list(range(cluster_id + 1))
            for cluster_id in cluster_ids
        ],
        "weights": [
            [10] if apart == "tokens" else [10, *(10 << n for n in range(cluster_id))]
            for cluster_id in cluster_ids
        ],
    }
    forest = SignatureForest(pa.table(columns), Fraction(4, 5))
    root = forest.tree(slice(0, len(cluster_ids)))
    assert [
        left.rows == right.rows for left, right in forest.leaf_pairs(root, root)
    ] == [True] * 8
