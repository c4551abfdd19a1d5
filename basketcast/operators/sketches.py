"""Single-pass approximate aggregations for datasets that are too large to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
)

from basketcast.columns import MEASURES, UNKNOWN
from basketcast.functions.days import month_start

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14
# With this many counters, the error in a product's count is below 0.05% of the total line count.
MAX_TRACKED_PRODUCTS = 10_000


def approx_active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and order IDs per month, plus an 'all' total from the merged monthly HLL sketches."""
    monthly_sketches = lines.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", DISTINCT_REGISTER_BITS).alias("customers"),
        hll_sketch_agg("order_id", DISTINCT_REGISTER_BITS).alias("order_ids"),
    )
    periods = array(
        substring(col("month").cast("string"), 1, len("yyyy-mm")), lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("order_ids")).alias("approx_order_ids"),
        )
    )


def approx_size_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of both order measures and of the order count per customer, for each split."""
    per_order = orders.unpivot("split", list(MEASURES), "measure_name", "value")
    per_customer = (
        orders.groupBy("split", "customer_id")
        .agg(
            lit("orders_per_customer").alias("measure_name"),
            count("*").cast("double").alias("value"),
        )
        .drop("customer_id")
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        per_order.unionByName(per_customer)
        .groupBy("split", "measure_name")
        .agg(
            count("*").alias("n_values"),
            lit(list(percentiles)).alias("percent_no"),
            quantiles.alias("approx_value"),
        )
        .select(
            "split",
            "measure_name",
            "n_values",
            inline(arrays_zip("percent_no", "approx_value")),
        )
        .select("split", "measure_name", "percent_no", "n_values", "approx_value")
    )


def approx_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all products on at least ``min_share`` of the lines. May include false positives just below that share."""
    # Lower the threshold by the sketch's error bound so products exactly at min_share are not missed.
    adjusted_min_share = min_share - 4 / MAX_TRACKED_PRODUCTS
    if adjusted_min_share < 4 / MAX_TRACKED_PRODUCTS:
        raise ValueError(f"min_share must be at least {8 / MAX_TRACKED_PRODUCTS}")
    k = int(1 / adjusted_min_share) + 1
    top_k = expr(f"approx_top_k(product_code, {k}, {MAX_TRACKED_PRODUCTS})")
    return (
        lines.agg(top_k.alias("top"), count("*").alias("n_lines"))
        .select(inline("top").alias("product_code", "approx_lines"), "n_lines")
        .filter(
            (col("product_code") != UNKNOWN)
            & (col("approx_lines") >= col("n_lines") * adjusted_min_share)
        )
    )
