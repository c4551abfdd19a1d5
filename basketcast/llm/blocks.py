"""Compute link counts and connected components from overlapping candidate blocks, without materializing pairs.

Both similarity operators first collapse indistinguishable items into equivalence classes, then assign each class to
blocks so that similar classes share at least one. This module compares the classes within each block. Small blocks
are packed together and large ones are split into tiles that are compared pairwise, which bounds each comparison's size.
A comparison emits one row per linked class, with its link count and an edge of a spanning forest.
When only components are needed, comparisons are skipped between tiles of classes already known to be connected.
"""

import functools
import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from basketcast.llm.arrays import flatten_lists, segment_ids, run_offsets
from basketcast.llm.components import connected_components, local_connected_components
from basketcast.llm.groups import with_group_aggregates
from basketcast.operators.joins import NUM_SALT_BUCKETS, salt
from basketcast.session import materialize

# Blocks that fill less than this fraction of a tile are packed together with others.
PACKED_BELOW = 1 / 8
MEMBERS_PER_SALT = 16
# Blocks with more tiles than this are oversized and get a first pass to find a large connected component.
CROWDED_FROM = 2

# Takes a table of classes and two identical or disjoint row slices, and returns a boolean matrix of similar pairs.
# For identical slices, only the entries above the diagonal are read.
PairComparator = Callable[[pa.Table, slice, slice], np.ndarray]


def link_members(
    members: DataFrame, classes: DataFrame, compare: PairComparator, *order: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``.

    ``members`` must have ``id``, ``class_id`` (the smallest id in the class), ``copies`` (the class size)
    and ``copies_link`` (whether the members of the class are similar to each other).

    ``classes`` must be materialized and have ``class_id``, ``copies``, distinct ``blocks``, ``load`` (the fraction of
    a tile it fills) and any columns ``compare`` needs. ``compare`` receives each block's rows sorted by ``order``.
    """
    edges = _compared(
        _assign_tiles(_block_memberships(classes), classes),
        classes,
        compare,
        order,
        count_once=True,
    )
    components = connected_components(edges, "class_id", "root").withColumnRenamed(
        "node", "class_id"
    )
    class_links = edges.groupBy("class_id").agg(
        F.max("copies").alias("copies"), F.sum("links").alias("links")
    )
    joined = _with_class_values(
        members, class_links.join(components, "class_id", "left")
    )
    n_links = coalesce("links", lit(0)) + when(
        col("copies_link"), col("copies") - 1
    ).otherwise(0)
    return joined.select(
        *members.columns, n_links.alias("n_links"), _component_id(n_links > 0)
    )


def group_members(
    members: DataFrame, classes: DataFrame, compare: PairComparator, *order: str
) -> DataFrame:
    """Add the same ``component_id`` as ``link_members``, at a cost linear in the size of a cluster of similar classes.

    Oversized blocks are first compared within the tiles of two hash partitionings, which connects most of a cluster.
    Each block's largest component is then marked settled: its classes are compared with all others, but not each other.
    """
    seats = materialize(_block_memberships(classes), "seats")
    is_oversized = col("n_open") > CROWDED_FROM
    edge_dfs = []
    if not seats.filter(is_oversized).isEmpty():
        edge_dfs.append(
            _compared(
                _sample_tile_pairs(seats.filter(is_oversized)),
                classes,
                compare,
                order,
                count_once=False,
            )
        )
        retiled = _isolate_largest_components(
            seats.filter(is_oversized),
            connected_components(edge_dfs[0], "class_id", "root"),
        )
        seats = seats.filter(~is_oversized).unionByName(retiled)
    edge_dfs.append(
        _compared(
            _assign_tiles(seats, classes), classes, compare, order, count_once=False
        )
    )

    edges = functools.reduce(DataFrame.union, edge_dfs)
    components = connected_components(edges, "class_id", "root").withColumnRenamed(
        "node", "class_id"
    )
    class_links = edges.groupBy("class_id").agg(
        F.max("copies").alias("copies"), F.max("links").alias("links")
    )
    joined = _with_class_values(
        members, class_links.join(components, "class_id", "left")
    )
    return joined.select(
        *members.columns, _component_id(col("copies_link") | (col("links") > 0))
    )


def _with_class_values(members: DataFrame, classes: DataFrame) -> DataFrame:
    n_salts = least(ceil(col("copies") / MEMBERS_PER_SALT), lit(NUM_SALT_BUCKETS)).cast(
        "int"
    )
    salted = classes.withColumn("salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "copies"
    )
    return members.withColumn("salt", salt("id", n_salts)).join(
        salted, ["class_id", "salt"], "left"
    )


def _component_id(is_linked: Column) -> Column:
    return (
        when(is_linked, coalesce("component_id", "class_id"))
        .otherwise(col("id"))
        .alias("component_id")
    )


def _block_memberships(classes: DataFrame) -> DataFrame:
    """Return one row per class and block, dropping single-class blocks.

    A block has ``n_open`` tiles that are compared with every tile, followed by ``n_settled`` already connected tiles.
    """
    seats = classes.select("class_id", "load", explode("blocks").alias("block"))
    seats = with_group_aggregates(
        seats, ["block"], "class_id", n_classes=count("*"), block_load=F.sum("load")
    )
    tile_columns = {
        "n_open": ceil("block_load").cast("int"),
        "n_settled": lit(0),
        "is_settled": lit(False),
    }
    return seats.filter("n_classes > 1").drop("n_classes").withColumns(tile_columns)


def _sample_tile_pairs(seats: DataFrame) -> DataFrame:
    """Pair each tile only with itself, for two independent hash partitionings of the blocks."""
    tile = pmod(xxhash64("class_id", "cut"), "n_open")
    self_pair_columns = {"tile": lit(0), "n_met": lit(1)}
    seeded = seats.withColumn("cut", explode(lit([1, 2])))
    return seeded.select(
        "class_id", "block", xxhash64("block", "cut", tile).alias("pack")
    ).withColumns(self_pair_columns)


def _isolate_largest_components(seats: DataFrame, components: DataFrame) -> DataFrame:
    """Reserve separate tiles for the classes in each block's largest known component."""
    labelled = seats.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component_id", coalesce("component_id", "class_id")),
        "known-seats",
    )
    with_sizes = with_group_aggregates(
        labelled, ["block", "component_id"], "class_id", size=count("*")
    )
    marked = with_group_aggregates(
        with_sizes, ["block"], "class_id", largest=F.max(struct("size", "component_id"))
    )
    marked = materialize(
        marked.withColumn("is_settled", expr("component_id = largest.component_id")),
        "marked-seats",
    )

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0))).cast("int")

    tile_counts = {
        "n_open": count_tiles(~col("is_settled")),
        "n_settled": count_tiles(col("is_settled")),
    }
    return with_group_aggregates(
        marked.drop(*tile_counts), ["block"], "class_id", **tile_counts
    ).select(*seats.columns)


def _assign_tiles(seats: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each block membership a ``pack``, a ``tile`` and the number of tiles to compare with (``n_met``)."""
    n_packs = math.ceil(
        classes.agg(F.sum(col("load") * size("blocks"))).first()[0] or 1
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    is_settled = col("is_settled")
    return seats.filter(n_open > 0).select(
        "class_id",
        "block",
        when(col("block_load") < PACKED_BELOW, salt("block", n_packs))
        .otherwise(xxhash64("block"))
        .alias("pack"),
        when(is_settled, n_open + salt("class_id", n_settled))
        .otherwise(salt("class_id", n_open))
        .alias("tile"),
        (n_open + when(is_settled, 0).otherwise(n_settled)).alias("n_met"),
    )


def _compared(
    seats: DataFrame,
    classes: DataFrame,
    compare: PairComparator,
    order: tuple,
    count_once: bool,
) -> DataFrame:
    """Compare each ``tile`` with the first ``n_met`` tiles of its ``pack`` and materialize the resulting links."""

    def link_tiles(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [(name, "ascending") for name in ("tile", "block", *order)]
        )
        return _link_tiles(sorted_table, compare, count_once)

    tile_pairs = (
        seats.join(classes, "class_id")
        .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumns(
            {
                "first_tile": least("tile", "other"),
                "second_tile": greatest("tile", "other"),
            }
        )
        .drop("load", "n_met", "other")
        .groupBy("pack", "first_tile", "second_tile")
    )
    return materialize(
        tile_pairs.applyInArrow(
            link_tiles, "class_id long, copies long, links long, root long"
        ),
        "links",
    )


def _link_tiles(table: pa.Table, compare: PairComparator, count_once: bool) -> pa.Table:
    """Find links within one tile or between two. With ``count_once``, a pair counts only in its first shared block."""
    first_tile = table["first_tile"][0].as_py()
    second_tile = table["second_tile"][0].as_py()
    if first_tile == second_tile:
        left, right = np.nonzero(
            np.triu(compare(table, slice(0, len(table)), slice(0, len(table))), 1)
        )
    else:
        split_index = int(np.searchsorted(table["tile"].to_numpy(), second_tile))
        left, right = np.nonzero(
            compare(table, slice(0, split_index), slice(split_index, len(table)))
        )
        right = right + split_index
    if count_once:
        is_first_block = _is_first_shared_block(table, left, right)
        left = left[is_first_block]
        right = right[is_first_block]

    ids, first_rows, nodes = np.unique(
        table["class_id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = table["copies"].to_numpy()[first_rows]
    left = nodes[left]
    right = nodes[right]
    links = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    roots = ids[local_connected_components(len(ids), left, right)]
    return pa.table(
        {"class_id": ids, "copies": copies, "links": links, "root": roots}
    ).filter(links > 0)


def _is_first_shared_block(
    table: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that have the same ``block`` and share no block with a smaller id."""
    current_block = table["block"].to_numpy()
    is_paired = np.zeros(len(table), bool)
    is_paired[left] = is_paired[right] = True
    blocks, counts = flatten_lists(table["blocks"])
    row_indices = segment_ids(counts)
    earlier_indices = np.flatnonzero(
        is_paired[row_indices] & (blocks < current_block[row_indices])
    )
    earlier_indices = earlier_indices[
        np.argsort(blocks[earlier_indices], kind="stable")
    ]
    shares_earlier_block = np.zeros((len(table), len(table)), bool)
    for start, end in itertools.pairwise(run_offsets(blocks[earlier_indices])):
        block_rows = row_indices[earlier_indices[start:end]]
        shares_earlier_block[block_rows[:, None], block_rows] = True
    return (current_block[left] == current_block[right]) & ~shares_earlier_block[
        left, right
    ]
