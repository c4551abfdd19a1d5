"""Tests that projection forest deduplication finds the pairs that brute force finds, with no false positives."""

import dataclasses
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from basketcast.llm import embedding_dedup, leaf_screening
from basketcast.llm.embedding_dedup import find_embedding_duplicates
from basketcast.llm.leaf_screening import find_candidate_groups, compute_sketches
from basketcast.llm.projection_forest import (
    Cloud,
    ProjectionForest,
    num_trees_for_recall,
)
from basketcast.session import create_small_df
from tests.llm.support import collect_by_id, find_connected_components


def make_embeddings_df(spark, vectors):
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return create_small_df(spark, rows, "vec_id long, embedding array<float>")


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def sample_anisotropic_vectors(n_rows, n_dimensions, mean_cosine, rng):
    axis = normalize(rng.standard_normal((1, n_dimensions)))
    return sample_vectors_at_cosine(
        np.repeat(axis, n_rows, axis=0), math.sqrt(mean_cosine), rng
    )


@pytest.mark.parametrize(
    "max_screened", [200, 2_000], ids=["crowd passed on", "crowd screened"]
)
def test_recall_against_brute_force_with_dense_cluster_spanning_tiles(
    spark, monkeypatch, max_screened
):
    monkeypatch.setattr(leaf_screening, "MAX_SCREENED", max_screened)
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 128)
    rng = np.random.default_rng(1)
    base = normalize(rng.standard_normal((900, 32)))
    dense_cluster = sample_vectors_at_cosine(
        np.repeat(base[:1], 500, axis=0), 0.995, rng
    )
    above_threshold = sample_vectors_at_cosine(base[1:400], 0.951, rng)
    below_threshold = sample_vectors_at_cosine(base[400:600], 0.949, rng)
    vectors = rng.permutation(
        np.concatenate(
            [
                base,
                dense_cluster,
                dense_cluster[:40],
                7 * above_threshold,
                below_threshold,
            ]
        )
    ).astype(np.float32)
    unit_vectors = normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        {vec_id: np.flatnonzero(row).tolist() for vec_id, row in enumerate(adjacency)}
    )

    rows_by_id = collect_by_id(
        find_embedding_duplicates(
            make_embeddings_df(spark, vectors.tolist()), leaf_size=32
        ),
        "vec_id",
    )

    n_links = np.array(
        [rows_by_id[vec_id]["n_links"] for vec_id in range(len(unit_vectors))]
    )
    expected = adjacency.sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links[expected == 1].mean() >= 0.99
    assert n_links.sum() >= 0.999 * expected.sum()
    for vec_id, row in rows_by_id.items():
        assert row["component_id"] == (
            component_ids[vec_id] if row["n_links"] else vec_id
        )
        assert row["kept"] == (row["component_id"] == vec_id)


def test_deep_forest_reaches_target_recall():
    rng = np.random.default_rng(2)
    unit_vectors = normalize(rng.standard_normal((1500, 48)))
    forest = ProjectionForest(
        num_trees_for_recall(0.95, 0.95, depth=20, spill=0.05),
        depth=20,
        spill=0.05,
        seed=0,
    )
    base_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(vectors), strict=True))
        for vectors in (unit_vectors, sample_vectors_at_cosine(unit_vectors, 0.95, rng))
    )
    assert len({row for row, _ in base_leaves & neighbor_leaves}) >= 0.93 * len(
        unit_vectors
    )


@pytest.mark.parametrize(
    "n_dimensions, mean_cosine", [(128, 0.0), (127, 0.8), (768, 0.7)]
)
def test_screening_emits_each_threshold_pair_once_without_false_positives(
    spark, n_dimensions, mean_cosine
):
    rng = np.random.default_rng(3)
    unit_vectors = sample_anisotropic_vectors(1_000, n_dimensions, mean_cosine, rng)
    sketches = compute_sketches(
        np.concatenate(
            [unit_vectors, sample_vectors_at_cosine(unit_vectors[:500], 0.95, rng)]
        )
        - unit_vectors.mean(axis=0),
        seed=0,
    )
    rows = [
        {"class_id": class_id, "leaves": [-2, -1, class_id], "sketch": bytes(sketch)}
        for class_id, sketch in enumerate(sketches)
    ]

    candidates_df = find_candidate_groups(
        create_small_df(
            spark, rows, "class_id long, leaves array<long>, sketch binary"
        ),
        0.95,
    )

    assert dict(candidates_df.collect()) == {
        class_id: [class_id % 1_000] for class_id in [*range(500), *range(1_000, 1_500)]
    }


def measure_leaves_and_recall(spark, n_rows, mean_cosine):
    """Return the mean leaves per vector and the recall at the threshold for a forest sized for ``n_rows`` vectors."""
    rng = np.random.default_rng(4)
    unit_vectors = sample_anisotropic_vectors(2_000, 64, mean_cosine, rng)
    cloud = Cloud.of(make_embeddings_df(spark, unit_vectors.tolist()), 0.95)
    scaled_counts = {
        radius: count * n_rows // len(unit_vectors)
        for radius, count in cloud.radii.items()
    }
    forest = dataclasses.replace(cloud, radii=scaled_counts).forest(
        0.95, recall=0.999, leaf_size=256, spill=0.05, seed=0
    )
    base_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(vectors)))
        for vectors in (unit_vectors, sample_vectors_at_cosine(unit_vectors, 0.95, rng))
    )
    return len(base_leaves) / len(unit_vectors), len(
        {row for row, _ in base_leaves & neighbor_leaves}
    ) / len(unit_vectors)


@pytest.mark.parametrize("n_rows", [50_000, 5_000_000])
def test_anisotropy_at_most_doubles_leaves_per_vector(spark, n_rows):
    n_leaves, recalls = zip(
        *(
            measure_leaves_and_recall(spark, n_rows, mean_cosine)
            for mean_cosine in (0.0, 0.8)
        )
    )
    assert n_leaves[1] <= 2 * n_leaves[0]
    assert min(recalls) >= 0.99


def test_recall_holds_at_max_leaf_size(spark):
    assert measure_leaves_and_recall(spark, 100_000_000, 0.8)[1] >= 0.99


@pytest.mark.parametrize("mean_cosine", [0.8, 0.92, 0.999])
def test_recall_against_brute_force_on_anisotropic_vectors(spark, mean_cosine):
    vectors = sample_anisotropic_vectors(
        1_200, 16, mean_cosine, np.random.default_rng(5)
    ).astype(np.float32)
    unit_vectors = normalize(vectors.astype(np.float64))
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1

    rows = sorted(
        find_embedding_duplicates(
            make_embeddings_df(spark, vectors.tolist()), leaf_size=8
        ).collect()
    )

    n_links = np.array([row.n_links for row in rows])
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.99 * expected.sum() > 0


def test_handles_edge_case_vectors_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    df = make_embeddings_df(
        spark,
        [
            [1.0, 0.0],
            [1.0, -0.0],
            [3e38, 1e30],
            [1e-40, 0.0],
            [1.0, 0.0, 0.0],
            *invalid_vectors,
        ],
    )
    df = df.union(df).union(df.withColumn("vec_id", lit(None)))
    df = df.withColumns({"id": lit(1), "kept": lit(2)})

    rows_by_id = collect_by_id(find_embedding_duplicates(df), "vec_id")

    expected = [(3, 0)] * 4 + [(0, vec_id) for vec_id in range(4, 17)]
    assert [
        (rows_by_id[vec_id]["n_links"], rows_by_id[vec_id]["component_id"])
        for vec_id in sorted(rows_by_id)
    ] == expected


def test_similarity_threshold_is_inclusive(spark):
    df = make_embeddings_df(
        spark, [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [0.9999, -1.0, -1.0, -1.0]]
    )
    assert [
        row.n_links
        for row in sorted(find_embedding_duplicates(df, threshold=0.5).collect())
    ] == [1, 1, 0]
