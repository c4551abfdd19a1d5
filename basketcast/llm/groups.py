"""Grouped DataFrame operations that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    max_by,
    spark_partition_id,
    struct,
)

from basketcast.llm.expressions import columns_except
from basketcast.operators.joins import salt
from basketcast.session import materialize


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key according to the ``order_by`` columns.

    In the common case of unique keys, this costs one scan of the key column and the full rows are not shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    max_row = max_by(struct(*columns_except(df.columns, ())), struct(*order_by))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **values: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without shuffling a whole group to one task.

    Values are partially aggregated before the shuffle and joined back with a salted join. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", salt(salt_by))
    agg_exprs = [value.alias(name) for name, value in values.items()]
    aggregates_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return salted_df.join(
        aggregates_df.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def with_running_total(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[str], *keys: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within non-null ``keys``. ``order_by`` must be unique per group.

    Rows are range-partitioned, and each partition's local cumulative sum is offset by the totals of earlier partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_cols = [*keys, "_range"]
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_before", cumulative_total - col("_total"))
    )
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_before") + F.sum(value).over(local_window)
    return partitioned_df.join(offsets_df, partition_cols).select(
        *df.columns, running_total.alias(output_col)
    )
