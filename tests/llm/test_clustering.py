"""Tests that k-means matches an integer reference of Lloyd's algorithm and progressive search matches brute force."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from basketcast.llm import hadamard
from basketcast.llm.clustering import Clustering, QuantizationGrid, cluster_embeddings
from basketcast.session import create_small_df

# The squared distance between vectors filled with this value and with its negative is at the 64-bit limit.
MAX_COORDINATE = math.isqrt(2**61 // 64) / 1024


def make_embeddings_df(spark, vectors):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns({"cluster": lit("?"), "coefficients": lit("?")}).repartition(
        3
    )


def reference_kmeans(vectors, n_clusters, rounds, seed):
    points = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in vectors
    }
    shuffled_ids = sorted(
        points,
        key=lambda vec_id: hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(),
    )
    centroids = [points[vec_id] for vec_id in shuffled_ids[:n_clusters]]

    def find_nearest(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        assignments = [(find_nearest(point)[1], point) for point in points.values()]
        groups = [
            [point for cluster_id, point in assignments if cluster_id == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return (
        sorted(
            (vec_id, *reversed(find_nearest(point))) for vec_id, point in points.items()
        ),
        centroids,
    )


@pytest.mark.parametrize(("dimensions", "rounds"), [(64, 3), (5, 30), (1, 0)])
def test_kmeans_matches_reference_on_valid_rows(spark, dimensions, rounds):
    rng = np.random.default_rng(dimensions)
    valid = list(
        enumerate(
            [
                *rng.normal(0, 0.3, (60, dimensions)).tolist(),
                *[[-0.25] * dimensions] * 40,
            ],
            start=-5,
        )
    )
    padding = [0.5] * (dimensions - 1)
    invalid = [
        None,
        [],
        [0.5] * (dimensions + 1),
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
    ]
    df = make_embeddings_df(
        spark,
        [*valid, *valid[:9], (None, [1.0, *padding]), *enumerate(invalid, start=500)],
    )
    clustering = cluster_embeddings(
        df, 6, rounds, seed=3, grid=QuantizationGrid(dimensions)
    )

    assignments, centroids = reference_kmeans(valid, 6, rounds, 3)
    assert sorted(map(tuple, clustering.assignments().collect())) == assignments
    distances_by_cluster = [
        [distance for _, cluster_id, distance in assignments if cluster_id == i]
        for i in range(6)
    ]
    expected = [
        (
            i,
            centroids[i],
            len(distances),
            sum(distances),
            sum(map(sum, distances_by_cluster)),
        )
        for i, distances in enumerate(distances_by_cluster)
    ]
    assert list(map(tuple, clustering.clusters().collect())) == expected
    assert (
        sorted(
            map(
                tuple,
                clustering.assignments(make_embeddings_df(spark, valid[:4])).collect(),
            )
        )
        == assignments[:4]
    )


def test_ties_go_to_first_centroid_and_empty_clusters_keep_their_centroids(spark):
    clustering = cluster_embeddings(
        make_embeddings_df(spark, enumerate([[0.5] * 64] * 3))
    )
    assert {row[1:] for row in clustering.assignments().collect()} == {(0, 0)}
    assert [(row.size, row.centroid[0]) for row in clustering.clusters().collect()] == [
        (3, 512),
        (0, 512),
        (0, 512),
    ]


def test_empty_input_has_no_clusters(spark):
    clustering = cluster_embeddings(make_embeddings_df(spark, []))
    assert clustering.assignments().collect() == clustering.clusters().collect() == []
    assert (
        clustering.assignments(make_embeddings_df(spark, [(1, [0.5] * 64)])).collect()
        == []
    )


def test_distances_are_exact_within_int64_and_raise_on_overflow(spark):
    extreme_vectors = [(1, [MAX_COORDINATE] * 64), (2, [-MAX_COORDINATE] * 64)]
    assignments_df = cluster_embeddings(
        make_embeddings_df(spark, extreme_vectors), 1, rounds=0
    ).assignments()
    assert (
        sorted(map(tuple, assignments_df.collect()))
        == reference_kmeans(extreme_vectors, 1, 0, 0)[0]
    )
    with pytest.raises(PythonException, match="need a lower scale"):
        cluster_embeddings(make_embeddings_df(spark, [(1, [1e30] * 64)]))
    with pytest.raises(OverflowError, match="need a lower scale"):
        hadamard.find_nearest_centroids(
            hadamard.transform(np.full((1, 64), 2**29)), np.zeros((1, 64), np.int64)
        )


def test_kmeans_matches_reference_with_outliers(spark):
    points = np.random.default_rng(4).normal(0, 0.3, (50, 64))
    points[7, 3], points[8, 60], points[9] = 2e6, -1e6, 1e5
    vectors = list(enumerate(points.tolist()))
    clustering = cluster_embeddings(make_embeddings_df(spark, vectors), 4, rounds=0)
    for rounds in (0, 2):
        actual, (expected, _) = clustering.after(rounds), reference_kmeans(
            vectors, 4, rounds, 0
        )
        assert sorted(map(tuple, actual.assignments().collect())) == expected
        assert actual.clusters().first().inertia == sum(
            distance for *_, distance in expected
        )


def test_inertia_overflow_raises_instead_of_wrapping(spark):
    extreme_df = make_embeddings_df(
        spark, enumerate([[MAX_COORDINATE] * 64, [-MAX_COORDINATE] * 64] * 128)
    ).coalesce(1)
    with pytest.raises(OverflowError, match="inertia does not fit"):
        cluster_embeddings(extreme_df, 1, rounds=0).clusters()


def test_kmeans_resumes_from_saved_centroids(spark, tmp_path):
    vectors = list(enumerate(np.random.default_rng(2).normal(0, 0.3, (90, 5)).tolist()))
    df = make_embeddings_df(spark, vectors)
    cluster_embeddings(
        df, 4, rounds=1, grid=QuantizationGrid(5)
    ).clusters().write.parquet(f"{tmp_path}/clusters")
    clusters_df = spark.read.parquet(f"{tmp_path}/clusters")

    resumed = Clustering.from_table(clusters_df, df, QuantizationGrid(5)).after(2)

    assert (
        sorted(map(tuple, resumed.assignments().collect()))
        == reference_kmeans(vectors, 4, 3, 0)[0]
    )
    with pytest.raises(ValueError, match="of 64 components"):
        Clustering.from_table(clusters_df, df)


def test_hadamard_transform_is_orthogonal_and_sequency_ordered():
    basis = hadamard.transform(np.eye(64, dtype=np.int64))
    assert np.array_equal(basis @ basis.T, 64 * np.eye(64))
    assert (np.diff(basis, axis=0) != 0).sum(0).tolist() == list(range(64))
    assert np.array_equal(hadamard.inverse(basis), np.eye(64))


def test_nearest_centroid_search_handles_ties_and_prunes_distant_centroids():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 2, (500, 64))
    centroids = rng.integers(0, 2, (12, 64))
    distances = np.square(vectors[:, None] - centroids).sum(2)
    assert ((distances == distances.min(1, keepdims=True)).sum(1) > 1).sum() > 50
    actual = hadamard.find_nearest_centroids(
        hadamard.transform(vectors), hadamard.transform(centroids)
    )
    assert np.array_equal(actual, [distances.argmin(1), distances.min(1)])

    clustered_vectors = hadamard.transform(
        100 * centroids[rng.integers(0, 12, 500)] + vectors
    )
    assert (
        len(
            hadamard.prune_centroid_candidates(
                clustered_vectors, hadamard.transform(100 * centroids)
            )[0]
        )
        == 500
    )
