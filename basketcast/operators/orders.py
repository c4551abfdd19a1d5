"""Aggregate cleaned lines into orders and run data quality checks on the result.

An order consists of the lines that share ``ORDER_KEY`` and, if that column is present, ``split``.
Lines without an order id are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketcast.columns import ORDER_KEY, with_split_key
from basketcast.functions.baskets import basket_measures
from basketcast.operators.joins import join_group_summary
from basketcast.session import materialize

# Maximum difference between the mean actual and declared line counts per order before a load is flagged.
SKU_TOLERANCE = 0.1

_LINE_VALUE_COLUMNS = ("line_seq", "product_code", "quantity", "unit", "declared_skus")
_DATE_SORT_COLUMNS = ("order_date", "order_id", "customer_id")


def select_order_lines(lines_df: DataFrame) -> DataFrame:
    """Select only the rows and columns needed to build orders."""
    return lines_df.filter(col("order_id").isNotNull()).select(
        *with_split_key(lines_df, *ORDER_KEY), *_LINE_VALUE_COLUMNS
    )


def aggregate_orders(lines_df: DataFrame) -> DataFrame:
    """Return one row per order, with its lines as parallel arrays sorted by ``line_seq``."""
    return aggregate_mergeable_orders(lines_df).drop("line_seqs")


def aggregate_mergeable_orders(
    lines_df: DataFrame, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``aggregate_orders``, but keep ``line_seqs`` so that late-arriving lines can be merged in sequence.

    Each column in ``max_cols`` is aggregated to its maximum over the order's lines.
    """
    sorted_lines = sort_array(collect_list(struct(*_LINE_VALUE_COLUMNS)))
    baskets_df = _group_by_order(lines_df).agg(
        sorted_lines.alias("lines"), *(F.max(name).alias(name) for name in max_cols)
    )
    orders_df = baskets_df.select(
        *with_split_key(lines_df, *ORDER_KEY),
        col("lines.line_seq").alias("line_seqs"),
        col("lines.product_code").alias("products"),
        col("lines.quantity").alias("quantities"),
        col("lines.unit").alias("units"),
        col("lines")[0]["declared_skus"].alias("declared_skus"),
        *max_cols,
    )
    with_measures_df = with_basket_measures(orders_df)
    return with_measures_df.select(*with_measures_df.drop(*max_cols).columns, *max_cols)


def merge_lines_into_orders(
    orders_df: DataFrame,
    lines_df: DataFrame,
    max_cols: Sequence[str] = (),
    by_date: bool = False,
) -> DataFrame:
    """Merge ``lines_df`` into the output of ``aggregate_mergeable_orders``, extending orders and adding new ones.

    With ``by_date``, the single shuffle also range-partitions by date. Both inputs are then read twice.
    """
    zipped_lines = arrays_zip(
        col("line_seqs").alias("line_seq"),
        col("products").alias("product_code"),
        col("quantities").alias("quantity"),
        col("units").alias("unit"),
    )
    existing_lines_df = orders_df.select(
        *ORDER_KEY, "declared_skus", *max_cols, inline(zipped_lines)
    )
    all_lines_df = existing_lines_df.unionByName(
        lines_df.select(*existing_lines_df.columns)
    )
    return aggregate_mergeable_orders(
        (
            all_lines_df.repartitionByRange(*_DATE_SORT_COLUMNS)
            if by_date
            else all_lines_df
        ),
        max_cols,
    )


def with_basket_measures(orders_df: DataFrame) -> DataFrame:
    """Add ``num_skus`` and ``total_qty``."""
    return orders_df.withColumns(basket_measures(col("products"), col("quantities")))


def aggregate_order_totals(lines_df: DataFrame) -> DataFrame:
    """Like ``aggregate_orders``, but without the array columns, which makes the aggregation much cheaper."""
    return _group_by_order(lines_df).agg(
        count("*").alias("num_skus"),
        min_by("declared_skus", "line_seq").alias("declared_skus"),
        F.sum("quantity").alias("total_qty"),
    )


def order_profile(orders_df: DataFrame) -> DataFrame:
    """Compute the order count, mean order sizes and an actual vs. declared line count mismatch flag per split."""
    return orders_df.groupBy("split").agg(*order_profile_metrics(lit(True)))


def order_profile_metrics(condition: Column) -> list[Column]:
    """Return the ``order_profile`` aggregate expressions for the orders that satisfy ``condition``."""
    actual_skus, declared_skus, quantity = (
        when(condition, col(name))
        for name in ("num_skus", "declared_skus", "total_qty")
    )
    # Subtract sums rather than means so that rounding cannot flag a difference exactly at the tolerance.
    mean_difference = try_divide(
        F.abs(F.sum(actual_skus) - F.sum(declared_skus)), count_if(condition)
    )
    return [
        count_if(condition).alias("n_orders"),
        avg(actual_skus).alias("mean_num_skus"),
        avg(declared_skus).alias("mean_declared_skus"),
        avg(quantity).alias("mean_total_qty"),
        (mean_difference > SKU_TOLERANCE).alias("sku_mismatch"),
    ]


def find_mismatched_orders(orders_df: DataFrame) -> DataFrame:
    """Return the orders whose actual and declared line counts differ, with the mismatch type as ``finding``."""
    difference = col("num_skus") - col("declared_skus")
    mismatch_type = (
        when(col("declared_skus") <= 0, "undeclared")
        .when(difference < 0, "lines_missing")
        .otherwise("lines_extra")
    )
    return orders_df.filter(difference != 0).select(
        *with_split_key(orders_df, *ORDER_KEY),
        "num_skus",
        "declared_skus",
        difference.alias("line_difference"),
        mismatch_type.alias("finding"),
    )


def find_fragmented_order_ids(orders_df: DataFrame) -> DataFrame:
    """Return the order ids shared by multiple orders, with the distinct count of each key column."""
    order_keys_df = materialize(
        orders_df.select("split", *ORDER_KEY, "num_skus"), "order-keys"
    )
    # Multiple distinct counts expand the rows, so compute them only for the few duplicate ids.
    duplicate_ids_df = materialize(
        order_keys_df.groupBy("order_id").count().filter(col("count") > 1),
        "recurring-ids",
    )
    fragments_df = join_group_summary(
        order_keys_df, duplicate_ids_df, ["order_id"], "count"
    )
    return fragments_df.groupBy("order_id").agg(
        count("*").alias("n_orders"),
        F.sum("num_skus").alias("n_lines"),
        count_distinct("split").alias("n_splits"),
        count_distinct("customer_id").alias("n_customers"),
        count_distinct("employee_id").alias("n_employees"),
        count_distinct("route_id").alias("n_routes"),
        count_distinct("order_date").alias("n_dates"),
    )


def _group_by_order(lines_df: DataFrame) -> GroupedData:
    # The order id comes first in the grouping key because sorting is fastest when the first column distinguishes rows.
    return lines_df.filter(col("order_id").isNotNull()).groupBy(
        *ORDER_KEY, *with_split_key(lines_df)
    )
