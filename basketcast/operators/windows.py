"""Skew-tolerant window functions that stay parallel when one group holds a large share of the rows.

A regular window sends each group to a single task, and adaptive query execution does not split it.
This module samples the sort keys to range-partition every large group into contiguous slices. Each
slice is padded with the neighbouring rows that its frames need and windowed independently, and a
small table of slice offsets converts positions within a slice to positions within the group. Sampling
only affects the slice boundaries: results are exact, and the full rows are shuffled once.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from basketcast.functions.constants import is_in_values, json_constant
from basketcast.operators.joins import BYTES_PER_KEY
from basketcast.operators.projection import with_column_evaluated_once
from basketcast.session import limit, materialize

# Slice size scales with the table to bound the number of slices, and therefore the broadcast size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def with_row_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    position_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's exact zero-based position in its group. If ``group_cols`` is empty, all rows form one group."""
    return apply_sliced_window(
        df,
        group_cols,
        order_cols,
        position_col,
        lambda input_df, _: input_df,
        n_rows=n_rows,
    )


def with_global_position(
    df: DataFrame, partition_col: str, local_position: Column, position_col: str
) -> tuple[DataFrame, int]:
    """Add each row's zero-based global position, and return the result with the total row count.

    ``local_position`` is the row's gapless position within its partition, such as a file. Partitions are ordered by
    ``partition_col``, which must not be null. Only the partition sizes are sorted, and the rows are not shuffled as
    long as the offsets can be broadcast. ``df`` is read twice, so it should be materialized.
    """
    spark = df.sparkSession
    sizes = materialize(
        df.groupBy(partition_col).agg(F.count("*").alias("_size")), "part-sizes"
    )
    n_partitions, n_rows = sizes.agg(F.count("*"), F.sum("_size")).first()

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("_size").over(window) - col("_size")

    chunk_no = floor(col("_rank") / limit(spark, "minSliceRows"))
    partitions = with_row_position(
        sizes, [], [partition_col], "_rank", n_partitions
    ).withColumn("_run", chunk_no)
    chunks = partitions.groupBy("_run").agg(F.sum("_size").alias("_size"))
    chunks = chunks.select(
        "_run", count_preceding_rows(Window.orderBy("_run")).alias("_start")
    )
    offset = col("_start") + count_preceding_rows(
        Window.partitionBy("_run").orderBy(partition_col)
    )
    offsets = partitions.join(chunks, "_run").select(
        partition_col, offset.alias("_start")
    )
    if n_partitions * BYTES_PER_KEY <= limit(spark, "maxBroadcastBytes"):
        offsets = broadcast(offsets)
    return (
        df.join(offsets, partition_col)
        .withColumn(position_col, col("_start") + local_position)
        .drop("_start"),
        n_rows or 0,
    )


def apply_sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    position_col: str,
    transform: WindowTransform,
    *,
    before: int = 0,
    after: int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the window columns computed by ``transform`` and each row's zero-based position in its group.

    ``transform`` receives the DataFrame and its window spec, and may read up to ``before`` preceding and
    ``after`` following rows. ``order_cols`` must be unique within a group. ``df`` is read more than once,
    so it should be materialized or cheap to recompute. Pass an approximate ``n_rows`` to skip counting it.
    """
    boundaries = _compute_slice_boundaries(
        df, group_cols, order_cols, max(before, after), n_rows
    )
    if not boundaries:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return transform(df, window).withColumn(
            position_col, row_number().over(window).cast("bigint") - 1
        )

    original_rows = _with_slice_no(
        df, [*group_cols, *order_cols], boundaries
    ).withColumn("_own", lit(1))
    slice_no = col("_slice")
    sliced_rows = original_rows.filter(_in_sliced_group(df, group_cols, boundaries))
    rows_with_next_slice = sliced_rows.filter(
        _in_boundary_group(df, group_cols, boundaries, slice_no)
    )
    rows_with_prev_slice = sliced_rows.filter(
        _in_boundary_group(df, group_cols, boundaries, slice_no - 1)
    )

    slice_window = Window.partitionBy(*group_cols, "_slice")
    window = slice_window.orderBy(*order_cols)
    padded = original_rows
    if before:
        descending_window = slice_window.orderBy(*map(desc, order_cols))
        padded = padded.unionByName(
            _replicate_boundary_rows(
                rows_with_next_slice, descending_window, before, slice_no + 1
            )
        )
    if after:
        padded = padded.unionByName(
            _replicate_boundary_rows(rows_with_prev_slice, window, after, slice_no - 1)
        )

    # The offsets table has one row per slice boundary, so at most about MAX_SLICES rows.
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        rows_with_next_slice.groupBy(*group_cols, "_slice")
        .count()
        .select(
            struct(*group_cols, (slice_no + 1).alias("_slice")).alias("_part"),
            cumulative_count.alias("_offset"),
        )
    )
    row_number_in_slice = F.sum("_own").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    windowed = (
        transform(padded, window)
        .withColumn(position_col, row_number_in_slice - 1)
        .filter(col("_own") == 1)
    )
    return (
        windowed.withColumn("_part", struct(*group_cols, "_slice"))
        .join(broadcast(offsets), "_part", "left")
        .withColumn(position_col, col(position_col) + coalesce("_offset", lit(0)))
        .drop("_part", "_offset", "_slice", "_own")
    )


def _compute_slice_boundaries(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    max_frame_offset: int,
    n_rows: int | None,
) -> list[dict]:
    """Return the sorted keys at which large groups start a new slice, or an empty list if all groups are small."""
    n_rows = df.count() if n_rows is None else n_rows
    rows_per_slice = max(
        limit(df.sparkSession, "minSliceRows"), math.ceil(n_rows / MAX_SLICES)
    )
    if n_rows <= rows_per_slice:
        return []
    # A slice spans ``stride`` sampled rows, so a frame never extends beyond the adjacent slice.
    stride = max(min(SAMPLES_PER_SLICE, rows_per_slice), max_frame_offset)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) - 1
    boundaries = (
        df.select(*group_cols, *order_cols)
        .sample(min(1.0, stride / rows_per_slice), seed=0)
        .withColumn("_rank", rank)
        .filter((col("_rank") > 0) & (col("_rank") % stride == 0))
        .agg(to_json(sort_array(collect_list(struct(*group_cols, *order_cols)))))
    )
    return json.loads(boundaries.first()[0])


def _boundaries_literal(
    df: DataFrame, col_names: Sequence[str], boundaries: list[dict]
) -> Column:
    values = [
        {name: boundary.get(name) for name in col_names} for boundary in boundaries
    ]
    return json_constant(json.dumps(values), ArrayType(df.select(*col_names).schema))


def _with_slice_no(
    df: DataFrame, key_cols: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's key, using a binary search in generated code."""
    search_df = df.withColumns({"_key": struct(*key_cols), "_node": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = _boundaries_literal(
            df, key_cols, boundaries[(1 << bit) - 1 :: 2 << bit]
        )
        branch = when(get(pivots, "_node") <= col("_key"), 1).otherwise(0)
        search_df = search_df.withColumn("_node", 2 * col("_node") + branch)
    return with_column_evaluated_once(search_df, "_slice", col("_node")).drop(
        "_key", "_node"
    )


def _in_sliced_group(
    df: DataFrame, group_cols: Sequence[str], boundaries: list[dict]
) -> Column:
    """Build a simple predicate that all rows of sliced groups satisfy, so the extra scans can skip other groups."""
    condition = lit(True)
    for name, dtype in df.select(*group_cols).dtypes:
        if dtype in ("string", "int", "bigint"):
            condition &= is_in_values(
                name, {boundary.get(name) for boundary in boundaries}
            )
    return condition


def _in_boundary_group(
    df: DataFrame,
    group_cols: Sequence[str],
    boundaries: list[dict],
    boundary_index: Column,
) -> Column:
    if not group_cols:
        return boundary_index.between(0, len(boundaries) - 1)
    return get(
        _boundaries_literal(df, group_cols, boundaries), boundary_index
    ) == struct(*group_cols)


def _replicate_boundary_rows(
    df: DataFrame, window: WindowSpec, count: int, target_slice: Column
) -> DataFrame:
    """Copy each slice's first ``count`` rows by ``window`` to ``target_slice``; Spark selects them before the shuffle."""
    boundary_rows = df.withColumn("_rank", row_number().over(window)).filter(
        col("_rank") <= count
    )
    return boundary_rows.drop("_rank").withColumns(
        {"_slice": target_slice, "_own": lit(0)}
    )
