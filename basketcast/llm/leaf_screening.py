"""Prefilter each leaf using compact sketches, so that only vectors with a candidate match are shuffled in full.

A sketch stores a vector's offset from the pivot, quantized to four bits per component, and the quantization error. By
the triangle inequality, two vectors cannot match if the distance between their sketches exceeds the maximum match
distance plus both errors. Candidates are grouped within each leaf, and each group is keyed by its smallest id, so its
vectors are shuffled only once no matter how many trees find the same group.
"""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, size

from basketcast.llm.arrays import flatten_bytes, run_offsets
from basketcast.llm.components import local_connected_components
from basketcast.operators.joins import NUM_SALT_BUCKETS, salt
from basketcast.session import materialize

# Higher-dimensional vectors are first reduced to this many dimensions by random projection.
SKETCH_COMPONENTS = 256
# False-negative probability: the chance that the projection distorts a pair at the threshold beyond the allowed bound.
MISS_CHANCE = 1e-9
# Upper bound on the float32 rounding error in squared distances between sketches.
ROUNDING = 1e-4
# Leaves with more vectors skip screening: all their vectors go on to the full comparison, which is tiled.
MAX_SCREENED = 131_072
SEATS_PER_PACK = 16_384
PAIRS_AT_ONCE = 1 << 21

# The sketch header holds two floats: the quantization scale and error. The zero point is the middle of the 16 levels.
_HEADER_BYTES, _MIDDLE = 8, 7.5


def compute_sketches(offsets: np.ndarray, seed: int) -> np.ndarray:
    """Quantize each row of ``offsets`` and return its sketch as a row of bytes."""
    if offsets.shape[1] > SKETCH_COMPONENTS:
        projection = np.random.default_rng(seed).standard_normal(
            (offsets.shape[1], SKETCH_COMPONENTS)
        )
        offsets = offsets @ projection / math.sqrt(_max_distortion())
    offsets = np.pad(offsets, ((0, 0), (0, offsets.shape[1] % 2)))
    scale = np.abs(offsets).max(axis=1, keepdims=True) / _MIDDLE
    levels = np.rint(offsets / scale + _MIDDLE).astype(np.uint8)
    error = np.linalg.norm(offsets - (levels - _MIDDLE) * scale, axis=1, keepdims=True)
    return np.hstack(
        [
            np.hstack([scale, error]).astype("<f4").view(np.uint8),
            levels[:, ::2] << 4 | levels[:, 1::2],
        ]
    )


def find_candidate_groups(indexed_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each vector's ``class_id`` and candidate groups (``blocks``), omitting vectors with no candidates.

    ``indexed_vectors`` is a materialized DataFrame with ``class_id``, its distinct ``leaves`` and its ``sketch``. All
    sketches in a leaf must have the same size.
    """
    assignments = indexed_vectors.select(
        "class_id",
        "sketch",
        explode("leaves").alias("leaf"),
        salt("class_id").alias("salt"),
    )
    oversized_leaves = (
        assignments.groupBy("leaf").count().filter(col("count") > MAX_SCREENED)
    )
    all_salts = explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    oversized_leaves = materialize(
        oversized_leaves.select("leaf", all_salts.alias("salt")), "crowded-leaves"
    )

    n_buckets = math.ceil(
        (indexed_vectors.agg(F.sum(size("leaves"))).first()[0] or 1) / SEATS_PER_PACK
    )
    bucketed = (
        assignments.join(oversized_leaves, ["leaf", "salt"], "left_anti")
        .drop("salt")
        .withColumn("pack", salt("leaf", n_buckets))
    )

    def screen_bucket(bucket: pa.Table) -> pa.Table:
        sorted_bucket = bucket.sort_by(
            [("leaf", "ascending"), ("class_id", "ascending")]
        )
        return _filter_leaf_candidates(sorted_bucket, math.sqrt(2 - 2 * threshold))

    screened = (
        bucketed.repartition(n_buckets, "pack")
        .groupBy("pack")
        .applyInArrow(screen_bucket, "class_id long, block long")
    )
    unscreened = assignments.join(
        oversized_leaves, ["leaf", "salt"], "left_semi"
    ).select("class_id", col("leaf").alias("block"))
    return (
        screened.unionByName(unscreened)
        .groupBy("class_id")
        .agg(collect_set("block").alias("blocks"))
    )


def _max_distortion() -> float:
    """Return the chi-squared quantile that bounds a projected squared distance (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * SKETCH_COMPONENTS)
    return (
        SKETCH_COMPONENTS
        * (1 - variance - NormalDist().inv_cdf(MISS_CHANCE) * math.sqrt(variance)) ** 3
    )


def _filter_leaf_candidates(assignments: pa.Table, max_distance: float) -> pa.Table:
    """Return the id and group of each vector that may be within ``max_distance`` of another in its leaf.

    ``assignments`` must be sorted by leaf and id.
    """
    (data, offsets), ids = (
        flatten_bytes(assignments["sketch"].combine_chunks()),
        assignments["class_id"].to_numpy(),
    )
    roots = np.arange(len(assignments))
    for start, end in itertools.pairwise(run_offsets(assignments["leaf"].to_numpy())):
        if end - start > 1:
            roots[start:end] = start + _group_sketches(
                data[offsets[start] : offsets[end]].reshape(end - start, -1),
                max_distance,
            )
    return pa.table({"class_id": ids, "block": ids[roots]}).filter(
        np.bincount(roots)[roots] > 1
    )


def _group_sketches(sketches: np.ndarray, max_distance: float) -> np.ndarray:
    """Return, for each sketch, the smallest index in its connected component of candidate pairs."""
    scale, error = np.hsplit(sketches[:, :_HEADER_BYTES].copy().view("<f4"), 2)
    packed = sketches[:, _HEADER_BYTES:]
    points = (np.hstack([packed >> 4, packed & 15]) - np.float32(_MIDDLE)) * scale
    radius = error + max_distance / 2
    # Balls around two points overlap if |p - q|^2 <= (r + s)^2, i.e. if the dot product of these rows is non-negative.
    bias = (radius**2 - (points**2).sum(axis=1, keepdims=True) + ROUNDING) / 2
    ones = np.ones_like(radius)
    left = np.hstack([points, radius, bias, ones])
    right = np.hstack([points, radius, ones, bias])

    roots = np.arange(len(points))
    batch_size = math.ceil(PAIRS_AT_ONCE / len(points))
    for start in range(0, len(points), batch_size):
        overlaps = left[start : start + batch_size] @ right[start:].T >= 0
        np.fill_diagonal(overlaps, False)
        rows = start + np.flatnonzero(overlaps.any(axis=1))
        row_idx, col_idx = np.nonzero(
            overlaps[rows - start] & (roots[rows, None] != roots[start:])
        )
        if len(col_idx):
            roots = local_connected_components(
                len(points), roots[rows[row_idx]], roots[start + col_idx]
            )[roots]
    return roots
