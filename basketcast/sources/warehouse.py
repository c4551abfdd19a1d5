"""Build order lines from normalised warehouse tables instead of a flat export."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, lit, row_number, struct

from basketcast.columns import UNKNOWN
from basketcast.functions.scores import is_finite
from basketcast.session import limit

# Estimated size of one row of the part table in a broadcast hash table.
BYTES_PER_PART = 128


def build_warehouse_lines(
    lineitem_df: DataFrame, orders_df: DataFrame, part_df: DataFrame
) -> DataFrame:
    """Build clean order lines from line items with a matching part, a dated order and a finite, positive quantity.

    A product is identified by brand and type. The warehouse has no employees, routes, units or declared
    line counts. Its line numbers are not unique, so ``line_seq`` renumbers the lines within each order.

    Joins are sized by row count because compressed file size is a poor estimate of in-memory size.
    """
    spark = lineitem_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(lineitem_df.count() / limit(spark, "joinedRowsPerTask")), n_cores
    )
    can_broadcast = part_df.count() * BYTES_PER_PART <= limit(
        spark, "maxBroadcastBytes"
    )
    product_code = coalesce(concat("p_brand", lit("/"), "p_type"), lit(UNKNOWN))
    products_df = part_df.select(
        col("p_partkey").alias("l_partkey"), "p_brand", "p_type"
    )
    headers_df = orders_df.filter(col("o_orderdate").isNotNull()).select(
        col("o_orderkey").alias("l_orderkey"),
        coalesce(col("o_custkey").cast("string"), lit(UNKNOWN)).alias("customer_id"),
        col("o_orderdate").cast("date").alias("order_date"),
    )
    valid_items_df = lineitem_df.filter(
        (col("l_quantity") > 0) & is_finite(col("l_quantity"))
    )
    line_no = row_number().over(
        Window.partitionBy("l_orderkey").orderBy(
            "l_linenumber", "l_partkey", "l_quantity"
        )
    )
    return (
        valid_items_df.join(
            products_df.hint("broadcast" if can_broadcast else "merge"), "l_partkey"
        )
        .repartition(n_partitions, "l_orderkey")
        # A join directly after the repartition would raise a low partition count to the session default.
        .withColumn("product_code", product_code)
        .join(headers_df.hint("merge"), "l_orderkey")
        .select(
            struct("l_orderkey", line_no.alias("line_no")).alias("line_seq"),
            col("l_orderkey").alias("order_id"),
            "customer_id",
            "order_date",
            "product_code",
            col("l_quantity").cast("double").alias("quantity"),
            *(lit(UNKNOWN).alias(name) for name in ("employee_id", "route_id", "unit")),
            lit(0.0).alias("declared_skus"),
        )
    )
