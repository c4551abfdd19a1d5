"""Compute training dataset size statistics from orders without building the dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    size,
    try_divide,
)

from basketcast.columns import UNLISTED_NO
from basketcast.functions.baskets import array_sum
from basketcast.operators.vocabulary import extract_order_codes, filter_valid_codes
from basketcast.settings import DATA_DEFAULTS, DataSettings


def dataset_summary(
    orders: DataFrame, settings: DataSettings = DATA_DEFAULTS
) -> DataFrame:
    """Return order, customer, sample and batch counts per split, along with the vocabulary size."""
    n_codes = (
        filter_valid_codes(extract_order_codes(orders, settings.history_len))
        .agg(count("*"))
        .scalar()
    )
    return (
        _count_orders_per_customer(orders)
        .groupBy("split")
        .agg(
            F.sum("count").alias("n_orders"),
            count("*").alias("n_customers"),
            *_sample_yield_metrics(lit(settings.history_len))
        )
        .withColumn("n_batches", ceil(col("n_samples") / settings.batch_size))
        .withColumn("vocab_size", n_codes + UNLISTED_NO + 1)
    )


def sweep_history_lengths(orders: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count eligible customers and samples for each split and candidate history length."""
    return (
        _count_orders_per_customer(orders)
        .withColumn("history_len", explode(lit(list(lengths))))
        .groupBy("split", "history_len")
        .agg(
            *_sample_yield_metrics(col("history_len")), count("*").alias("n_customers")
        )
        .withColumn("customer_share", col("n_eligible") / col("n_customers"))
        .drop("n_customers")
    )


def truncation_report(orders: DataFrame, slots: int = DATA_DEFAULTS.slots) -> DataFrame:
    """Report, per split, the lines and quantity lost by truncating baskets to ``slots`` and the share of padding."""
    basket_size = size("quantities")
    n_truncated_lines = greatest(basket_size - slots, lit(0))
    truncated_quantity = F.sum(
        array_sum(F.slice("quantities", slots + 1, n_truncated_lines))
    )
    return orders.groupBy("split").agg(
        count("*").alias("n_orders"),
        F.sum(basket_size).alias("n_lines"),
        count_if(basket_size > slots).alias("n_truncated"),
        F.sum(n_truncated_lines).alias("n_lines_cut"),
        truncated_quantity.alias("quantity_cut"),
        try_divide(truncated_quantity, F.sum(array_sum("quantities"))).alias(
            "quantity_cut_share"
        ),
        (avg(greatest(slots - basket_size, lit(0))) / slots).alias("padding_share"),
    )


def _count_orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("split", "customer_id").count()


def _sample_yield_metrics(history_len: Column) -> list[Column]:
    n_windows = col("count") - history_len
    return [
        count_if(n_windows > 0).alias("n_eligible"),
        F.sum(greatest(n_windows, lit(0))).alias("n_samples"),
    ]
