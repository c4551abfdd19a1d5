"""Walk-forward backtesting: measure how a model retrained before each period would have performed in that period."""

import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, desc, trunc, when

from basketcast.columns import TEST, TRAIN, UNLISTED_NO, with_split_key
from basketcast.models.bundle import Bundle
from basketcast.models.linear import Recipe, build_examples, fit_linear_models
from basketcast.operators.evaluation import hit_rates, with_remaining_losses
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.scaling import Scaler, fit_scaler
from basketcast.operators.sequences import (
    build_sliding_windows,
    rescale_sequences,
    select_series_columns,
)
from basketcast.operators.vocabulary import (
    Vocabulary,
    extract_order_codes,
    fit_vocabulary,
)
from basketcast.session import (
    materialize,
    create_small_df,
    repartition_for_parallelism,
    temporary_tables,
)
from basketcast.settings import DATA_DEFAULTS, DataSettings
from basketcast.sources.tables import VersionedTable, read_table

PERIODS = ("year", "quarter", "month", "week")
_METRICS_SCHEMA = (
    "n_train bigint, n_test bigint, vocab_size bigint, n_unknown_labels bigint, baseline_rate_5 double, "
    "total_loss double, hit_rate_5 double, hit_rate_10 double"
)


@temporary_tables()
def backtest_retraining(
    spark: SparkSession,
    orders_path: str,
    output: str,
    period: str = "quarter",
    recipe: Recipe = Recipe(),
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Write the ``backtest`` table, with one row for each calendar period that has sequences, except the first.

    A customer's orders form one series, regardless of split. For each period, the scaler is fitted on all earlier
    orders, and the vocabulary and linear models on the sequences that end before the period. The models are evaluated
    on the sequences that end within it, against a baseline that predicts the five most frequent training labels, and
    saved to ``bundles/<period start date>``. Sequences are built once and rescaled for each period.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    orders = with_basket_measures(select_series_columns(read_table(spark, orders_path)))
    tie_breakers = {name: f"former_{name}" for name in with_split_key(orders)}
    orders = orders.withColumnsRenamed(tie_breakers)
    unscaled = build_sliding_windows(
        orders,
        Scaler.unfitted(),
        settings.history_len,
        carry=list(tie_breakers.values()),
    )
    sequences = materialize(
        unscaled.withColumn("period_start", trunc("target_date", period)), "sequences"
    )

    rows, n_train = [], 0
    for start, n_test in sorted(sequences.groupBy("period_start").count().collect()):
        if n_train:
            metrics = _retrain_and_evaluate(
                orders, sequences, start, f"{output}/bundles/{start}", recipe, settings
            )
            rows.append(
                {
                    f"{period}_start": start,
                    "n_train": n_train,
                    "n_test": n_test,
                    **metrics,
                }
            )
        n_train += n_test
    return VersionedTable(spark, f"{output}/backtest").replace(
        create_small_df(spark, rows, f"{period}_start date, {_METRICS_SCHEMA}")
    )


@temporary_tables()
def _retrain_and_evaluate(
    orders: DataFrame,
    sequences: DataFrame,
    start: datetime.date,
    path: str,
    recipe: Recipe,
    settings: DataSettings,
) -> dict[str, Any]:
    def assign_split(date_col: str) -> Column:
        return when(col(date_col) < start, TRAIN).otherwise(TEST)

    split_orders = orders.withColumn("split", assign_split("order_date"))
    scaler = Scaler.from_table(fit_scaler(split_orders))
    vocabulary = Vocabulary(
        materialize(
            fit_vocabulary(extract_order_codes(split_orders, settings.history_len)),
            "vocabulary",
        )
    )
    split_sequences = repartition_for_parallelism(
        sequences.filter(col("period_start") <= start)
    ).withColumn("split", assign_split("target_date"))
    # Fitting reads the train features once and evaluation reads the test features once, so materializing would not help.
    examples = build_examples(
        rescale_sequences(split_sequences, scaler), vocabulary, [recipe], settings.slots
    )
    (model,) = fit_linear_models(examples, vocabulary.size, [recipe])
    Bundle(model, vocabulary, scaler, settings).save(orders.sparkSession, path)

    train, test = (examples.filter(col("split") == split) for split in (TRAIN, TEST))
    top_labels = (
        train.groupBy("label_no").count().orderBy(desc("count"), "label_no").take(5)
    )
    metrics = with_remaining_losses(
        test.withColumns(model.judged(col("label_no")))
    ).agg(
        count_if(col("label_no") == UNLISTED_NO).alias("n_unknown_labels"),
        avg(
            col("label_no").isin([row.label_no for row in top_labels]).cast("int")
        ).alias("baseline_rate_5"),
        avg("total_loss").alias("total_loss"),
        *hit_rates(),
    )
    return {"vocab_size": vocabulary.size, **metrics.first().asDict()}
