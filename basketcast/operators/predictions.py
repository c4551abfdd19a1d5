"""Convert raw model output into ranked products and forecasts in original units.

A prediction has ``logits``, one per product number, and the three scaled estimates in ``PREDICTION_TO_TARGET``.
The built-in models also output ``top_products``; ``with_top_k`` adds that column for any other model.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    date_add,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
)

from basketcast.columns import PREDICTION_TO_TARGET, ORDER_SORT
from basketcast.functions.days import inverse_log_days, week_start
from basketcast.functions.scores import (
    all_finite,
    is_finite,
    kth_highest,
    rank_products_above,
)
from basketcast.operators.projection import with_column_evaluated_once
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary

# Deduplication key: logged predictions that match on these columns are duplicates caused by retries.
SCORE_KEY = ("sample_id", "model_name")
FORECAST_TOP_K = 5
FORECAST_SCHEMA = (
    "customer_id string, last_hist_date date, top_products array<string>, "
    "num_skus double, total_qty double, wait_days double, expected_date date"
)


def drop_invalid_predictions(scores_df: DataFrame) -> DataFrame:
    """Drop predictions that contain a null, NaN or infinite value."""
    checks = [
        *(is_finite(col(name)) for name in PREDICTION_TO_TARGET),
        all_finite(col("logits")),
    ]
    return scores_df.filter(functools.reduce(operator.and_, checks))


def with_top_k(predictions_df: DataFrame, k: int) -> DataFrame:
    """Add ``top_products``, the top ``k`` product numbers by descending logit, breaking ties by lowest number."""
    # Sorting plain logits to find the few candidates is many times faster than sorting (logit, index) pairs.
    logits = col("logits")
    with_threshold_df = with_column_evaluated_once(
        predictions_df, "_bar", kth_highest(logits, k)
    )
    return with_threshold_df.withColumn(
        "top_products", F.slice(rank_products_above(logits, col("_bar")), 1, k)
    ).drop("_bar")


def top_products(
    scores_df: DataFrame, vocabulary: Vocabulary, k: int = 10
) -> DataFrame:
    """Return one row for each of the top ``k`` products of every distinct, valid prediction."""

    def with_logit(product_no: Column) -> Column:
        return struct(
            product_no.alias("product_no"),
            get("logits", product_no.cast("int")).cast("double").alias("logit"),
        )

    top_entries = transform("top_products", with_logit).alias("best")
    ranked_df = with_top_k(drop_invalid_predictions(scores_df), k).select(
        *SCORE_KEY, top_entries
    )
    # Deduplicate after ranking so that only k entries are shuffled instead of all logits.
    entries_df = ranked_df.dropDuplicates(list(SCORE_KEY)).select(
        *SCORE_KEY, posexplode("best").alias("place", "entry")
    )
    return vocabulary.decode(entries_df, product_code=col("entry.product_no")).select(
        *SCORE_KEY,
        (col("place") + 1).alias("rank_no"),
        "entry.product_no",
        "product_code",
        "entry.logit",
    )


def with_unscaled_estimates(predictions_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the estimates in original units as ``num_skus``, ``total_qty`` and ``wait_days``, clipped at 0."""
    unscaled_columns = {
        "num_skus": scaler.unscale("num_skus", col("pred_num_skus")),
        "total_qty": scaler.unscale("total_qty", col("pred_total_qty")),
        "wait_days": inverse_log_days(col("pred_days")),
    }
    return predictions_df.withColumns(
        {name: greatest(value, lit(0.0)) for name, value in unscaled_columns.items()}
    )


def build_forecasts(
    predictions_df: DataFrame,
    vocabulary: Vocabulary,
    scaler: Scaler,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Forecast each customer's next order: its most likely first products, its size and its expected date."""
    forecasts_df = with_unscaled_estimates(predictions_df, scaler).select(
        "customer_id",
        *carry,
        "last_hist_date",
        "top_products",
        "num_skus",
        "total_qty",
        "wait_days",
        _expected_date().alias("expected_date"),
    )
    return vocabulary.decode(
        forecasts_df, top_products=F.slice("top_products", 1, FORECAST_TOP_K)
    )


def with_outcomes(
    forecasts_df: DataFrame, new_orders_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add each customer's first new order on or after ``last_hist_date`` and the forecast's accuracy, or nulls if none.

    ``is_hit`` is true if the order's first product is in ``top_products``; an out-of-vocabulary product counts as
    '<UNK>'. ``days_late`` is negative for an order placed earlier than expected.
    """
    order = struct(
        *ORDER_SORT, "num_skus", "total_qty", get("products", 0).alias("opener")
    )
    # Only a day's first order can be an outcome, so pre-aggregating limits the join to one row per customer and day.
    daily_first_orders_df = new_orders_df.groupBy("customer_id", "order_date").agg(
        F.min(order).alias("actual")
    )
    cutoffs_df = forecasts_df.select("customer_id", "last_hist_date")
    candidates_df = daily_first_orders_df.join(cutoffs_df, "customer_id").filter(
        "order_date >= last_hist_date"
    )
    outcomes_df = candidates_df.groupBy("customer_id").agg(
        F.min("actual").alias("actual")
    )
    outcomes_df = vocabulary.decode(
        vocabulary.encode(outcomes_df, opener=col("actual.opener")),
        opener=col("opener"),
    )
    return forecasts_df.join(outcomes_df, "customer_id", "left").select(
        *forecasts_df.columns,
        col("actual.order_id").alias("actual_order_id"),
        col("actual.order_date").alias("actual_date"),
        col("actual.num_skus").alias("actual_num_skus"),
        col("actual.total_qty").alias("actual_total_qty"),
        array_contains("top_products", col("opener")).alias("is_hit"),
        datediff("actual.order_date", "expected_date").alias("days_late"),
    )


def aggregate_route_demand(predictions_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Aggregate the expected orders, lines and quantity per sales route and week."""
    return (
        with_unscaled_estimates(predictions_df, scaler)
        .groupBy("route_id", week_start(_expected_date()).alias("week_start"))
        .agg(
            count("*").alias("n_customers"),
            F.sum("num_skus").alias("expected_lines"),
            F.sum("total_qty").alias("expected_qty"),
        )
    )


def _expected_date() -> Column:
    return date_add("last_hist_date", F.round("wait_days").try_cast("int"))
