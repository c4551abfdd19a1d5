"""Tests that sliced windows match standard windows without sending a skewed group to a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    lit,
    row_number,
    when,
)

from basketcast.operators.windows import with_row_position, apply_sliced_window


@pytest.fixture
def rows(spark):
    """Return two skewed groups, a null group and many small groups, with ties and nulls in the first sort column."""
    row_id = col("id")
    small_group = (row_id % 97).cast("string")
    group = (
        when(row_id < 600, "hot")
        .when(row_id < 900, 'qu"oted')
        .when(row_id >= 1_000, small_group)
    )
    day = when(row_id % 11 != 0, date_add(lit("2025-01-01"), (row_id % 3).cast("int")))
    return spark.range(1_500, numPartitions=3).select(
        group.alias("group"), day.alias("day"), F.hash("id").alias("key")
    )


def with_neighbours(rows, window):
    return rows.withColumn(
        "around", collect_list("key").over(window.rowsBetween(-40, 2))
    )


@pytest.mark.parametrize("slice_rows", [1, 100, 10_000])
@pytest.mark.parametrize("group", [["group"], []], ids=["grouped", "whole table"])
def test_sliced_window_matches_standard_window_for_any_slice_size(
    rows, set_limits, slice_rows, group
):
    set_limits(minSliceRows=slice_rows)
    window = Window.partitionBy(*group).orderBy("day", "key")
    expected = with_neighbours(rows, window).withColumn(
        "position", row_number().over(window) - 1
    )
    actual = apply_sliced_window(
        rows, group, ["day", "key"], "position", with_neighbours, before=40, after=2
    )
    assert sorted(actual.collect(), key=lambda row: row.key) == sorted(
        expected.collect(), key=lambda row: row.key
    )


def test_skewed_group_is_split_across_window_partitions(rows, set_limits):
    def with_partition_size(rows, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumn("size", count("*").over(unbounded_window))

    set_limits(minSliceRows=50)
    sizes_df = apply_sliced_window(
        rows, ["group"], ["day", "key"], "position", with_partition_size
    )
    assert sizes_df.agg(F.max("size")).first()[0] <= 100


def test_empty_input_returns_no_rows(rows):
    assert (
        with_row_position(rows.limit(0), ["group"], ["key"], "position").collect() == []
    )
