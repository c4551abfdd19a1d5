"""Near-duplicate embedding detection using a forest of random-projection spill trees."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, forall, lit, when

from basketcast.llm.arrays import unflatten_lists, unflatten_bytes, lengths_to_offsets
from basketcast.llm.batches import map_column
from basketcast.llm.blocks import link_members
from basketcast.llm.groups import deduplicate_by_key, with_group_aggregates
from basketcast.llm.leaf_screening import find_candidate_groups, compute_sketches
from basketcast.llm.projection_forest import (
    Cloud,
    ProjectionForest,
    center_on_pivot,
    normalize_rows,
    normalize_by_dimension,
)
from basketcast.session import materialize

TILE_VECTORS = 320


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, verified in double precision.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether that is the row's own id). Every vector is indexed in every tree. The
    number of trees is chosen so that pairs exactly at the threshold share a leaf with probability ``recall``; closer
    pairs are missed far less often. Leaves hold about ``leaf_size`` vectors, or more where vectors share a direction.
    Candidates are first filtered on compact sketches, so a full vector is shuffled only to its candidate groups.
    Oversized leaves and groups are compared exhaustively in tiles, and exact duplicates are collapsed beforehand.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked. Neither are
    vectors of different dimensions. Rows with a null ``vec_id`` are dropped, and the rest are deduplicated by id,
    keeping the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    df = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long").alias("id"), "embedding"),
        "id",
        "embedding",
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (is_finite & exists("embedding", lambda x: x != 0)).eqNullSafe(True)
    invalid_df = df.filter(~is_valid).select(
        "id", col("id").alias("class_id"), lit(1).alias("copies")
    )
    valid_df = with_group_aggregates(
        df.filter(is_valid),
        ["embedding"],
        "id",
        class_id=F.min("id"),
        copies=count("*"),
    )
    valid_df = valid_df.withColumn(
        "embedding", when(col("id") == col("class_id"), col("embedding"))
    )
    members_df = materialize(
        valid_df.unionByName(invalid_df, allowMissingColumns=True), "vector-members"
    )

    distinct_df = members_df.filter(col("embedding").isNotNull()).select(
        "class_id", "copies", "embedding"
    )
    forest = Cloud.of(distinct_df, threshold).forest(
        threshold, recall, leaf_size, spill, seed
    )
    output_schema = "leaves array<long>, sketch binary"
    leaves_df = map_column(
        distinct_df,
        col("embedding"),
        lambda: lambda batch: _compute_leaves_and_sketches(forest, batch),
        output_schema,
        ["class_id"],
    )
    candidates_df = distinct_df.join(
        find_candidate_groups(materialize(leaves_df, "vector-leaves"), threshold),
        "class_id",
    )
    candidates_df = materialize(
        candidates_df.withColumn("load", lit(1 / TILE_VECTORS)), "vector-candidates"
    )

    def compare_tile(tile: pa.Table, left: slice, right: slice) -> np.ndarray:
        unit_vectors = normalize_rows(tile["embedding"])
        return unit_vectors[left] @ unit_vectors[right].T >= threshold

    linked_df = link_members(
        members_df.drop("embedding").withColumn("copies_link", lit(True)),
        candidates_df,
        compare_tile,
    )
    return linked_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _compute_leaves_and_sketches(forest: ProjectionForest, vectors: pa.Array) -> dict:
    """Compute each vector's leaf ids and sketch. Vectors of different dimensions use separate trees."""
    leaf_rows = []
    leaves = []
    sketch_rows = []
    sketches = []
    for row_idx, unit_vectors in normalize_by_dimension(vectors):
        local_idx, leaf_ids = forest.leaves(unit_vectors)
        leaf_rows.append(row_idx[local_idx])
        leaves.append(leaf_ids)
        packed = compute_sketches(
            center_on_pivot(forest.pivot, unit_vectors), forest.seed
        )
        sketch_rows.append(row_idx)
        sketches.append(
            unflatten_bytes(
                packed.ravel(), packed.shape[1] * np.arange(len(packed) + 1)
            )
        )
    leaf_rows = np.concatenate(leaf_rows)
    leaves = np.concatenate(leaves)
    return {
        "leaves": unflatten_lists(
            leaves[np.argsort(leaf_rows, kind="stable")],
            lengths_to_offsets(np.bincount(leaf_rows)),
        ),
        "sketch": pa.concat_arrays(sketches).take(
            np.argsort(np.concatenate(sketch_rows))
        ),
    }
