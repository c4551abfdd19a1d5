"""Retraining job: continue training the deployed model, and promote the result only if it performs better."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, col, count, count_if

from basketcast.columns import UNLISTED_NO, VAL, require_columns
from basketcast.models.bundle import Bundle
from basketcast.models.habit import HabitModel
from basketcast.operators.samples import with_label
from basketcast.operators.sequences import build_sequences, select_series_columns
from basketcast.operators.vocabulary import extract_order_codes, extend_vocabulary
from basketcast.plans.forecasting import repartition_by_window_chunks
from basketcast.plans.preparation import PreparedTables
from basketcast.plans.training import train_model
from basketcast.session import create_small_df, temporary_tables
from basketcast.settings import TrainSettings
from basketcast.sources.tables import VersionedTable, get_table_fingerprint, read_table

log = logging.getLogger(__name__)

MODEL_COMPARISON_SCHEMA = (
    "split string, n_samples bigint, n_new_labels bigint, former_top5 double, retrained_top5 double, "
    "n_won bigint, n_lost bigint, promoted boolean"
)


@temporary_tables()
def retrain_bundle(
    spark: SparkSession,
    bundle_path: str,
    orders_path: str,
    output: str,
    resume: bool = False,
) -> DataFrame:
    """Continue training a saved habit model on newer split orders, and write a model comparison to ``contest``.

    The bundle's scaler and settings are reused. New products in the train orders are appended to the vocabulary, so
    the learned weights remain valid. The retrained model is ``promoted`` to the latest version at ``bundle_path`` only
    if it gains more top-5 validation hits than it loses. Without train sequences, the bundle is unchanged and the
    result is empty.
    """
    current = Bundle.load(spark, bundle_path)
    tables = PreparedTables(spark, output)
    if not isinstance(current.model, HabitModel) or current.scaler is None:
        raise ValueError(f"{bundle_path} holds no habit model with a scaler")
    if bundle_path.rstrip("/") == f"{output.rstrip('/')}/bundle":
        raise ValueError(
            "choose another output folder, or the retrained model would replace the bundle untested"
        )
    orders = select_series_columns(read_table(spark, orders_path))
    data_settings = current.settings
    require_columns(orders, ["split"], "orders")

    lineage = {
        "inputs": [
            get_table_fingerprint(spark, path) for path in (bundle_path, orders_path)
        ]
    }
    scaler = current.scaler
    codes = extract_order_codes(orders, data_settings.history_len)
    sequences = tables.sequences.ensure(
        lambda: build_sequences(orders, scaler, data_settings.history_len),
        lineage,
        resume,
    )
    tables.vocabulary.ensure(
        lambda: extend_vocabulary(current.vocabulary.table, codes), lineage, resume
    )
    paths = (tables.sequences.path, tables.vocabulary.path)
    train_settings = TrainSettings(**current.fit_settings)
    retrained = train_model(
        spark,
        *paths,
        None,
        output,
        train_settings,
        data_settings,
        resume,
        bundle_path=bundle_path,
    ).bundle

    split_metrics = (
        compare_retrained_model(
            repartition_by_window_chunks(sequences), current, retrained
        )
        .toArrow()
        .to_pylist()
        if retrained
        else []
    )
    promoted = any(
        row["split"] == VAL and row["n_won"] > row["n_lost"] for row in split_metrics
    )
    if promoted:
        retrained.save(spark, bundle_path)
    log.info(
        "the model at %s %s",
        bundle_path,
        "was replaced" if promoted else "stays in use",
    )
    comparison = create_small_df(
        spark,
        [row | {"promoted": promoted} for row in split_metrics],
        MODEL_COMPARISON_SCHEMA,
    )
    return VersionedTable(spark, f"{output}/contest").replace(comparison)


def compare_retrained_model(
    sequences: DataFrame, current: Bundle, retrained: Bundle
) -> DataFrame:
    """Compute both models' top-5 hit rates and the hits gained and lost by retraining, per split and in one scan.

    The retrained vocabulary must extend the current one; ``n_new_labels`` counts samples labelled with an added product.
    Predicting '<UNK>' does not count as a hit, because that would favour the model with the smaller vocabulary.
    """
    labelled = with_label(sequences, retrained.vocabulary)
    label = col("label_no")
    current_predictions = current.rank(labelled).select(
        *labelled.columns, col("top_products").alias("former_products")
    )

    def is_top5_hit(products_col: str) -> Column:
        return (label != UNLISTED_NO) & array_contains(
            F.slice(products_col, 1, 5), label
        )

    current_hit = is_top5_hit("former_products")
    retrained_hit = is_top5_hit("top_products")
    return (
        retrained.rank(current_predictions)
        .groupBy("split")
        .agg(
            count("*").alias("n_samples"),
            count_if(label >= current.vocabulary.size).alias("n_new_labels"),
            avg(current_hit.cast("int")).alias("former_top5"),
            avg(retrained_hit.cast("int")).alias("retrained_top5"),
            count_if(retrained_hit & ~current_hit).alias("n_won"),
            count_if(current_hit & ~retrained_hit).alias("n_lost"),
        )
    )
