"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, stack

from basketcast.llm.batches import Batches
from basketcast.llm.groups import with_group_aggregates
from basketcast.session import materialize

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 64


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node in its component. Root nodes are omitted.

    No step increases the edge count or collects a node's adjacency list. Each iteration is materialized to shared
    storage, so losing an executor only recomputes part of one iteration.
    """
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).filter("high > low")
    while not _is_star_forest(edges):
        updated_edges = _small_star(_large_star(edges))
        edges = materialize(
            updated_edges.mapInArrow(_contract_edges, "high long, low long"),
            "components",
        )
    return edges.select(
        col("high").alias("node"), col("low").alias("component_id")
    ).distinct()


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with zero-based node ids."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbour_bounds_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return not neighbour_bounds_df.filter("least < node AND least < most").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", least=F.min("neighbour")
    )
    return min_neighbour_df.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = with_group_aggregates(edges, ["high"], "low", least=F.min("low"))
    return min_neighbour_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _contract_edges(batches: Batches) -> Batches:
    """Contract a partition's edges into stars with the same connectivity to reduce the number of iterations."""
    for batch_group in itertools.batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            np.concatenate([edges["high"], edges["low"]]), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"high": nodes[nodes > roots], "low": roots[nodes > roots]}
        )
