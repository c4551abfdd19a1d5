"""Hyperparameter selection on held-out customers, using MLlib's cross-validation."""

import dataclasses
from collections.abc import Sequence

from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, size

from basketcast.columns import PREDICTION_TO_TARGET, TRAIN, VAL
from basketcast.models.stages import NextOrderEvaluator, NextOrderEstimator
from basketcast.operators.scaling import Scaler
from basketcast.session import create_small_df, temporary_tables
from basketcast.sources.tables import VersionedTable, read_table

SLOT_COUNTS = (3, 10)
N_FOLDS = 3
CANDIDATE_SCHEMA = "slots int, mean_top5 double, std_top5 double, chosen boolean"

# CrossValidator caches every input column once per fold, so pass only the required ones.
_READ_COLUMNS = (
    "fold",
    "split",
    "hist_products",
    "hist_total_qty",
    "target_products",
    *PREDICTION_TO_TARGET.values(),
)


@temporary_tables()
def cross_validate_slots(
    spark: SparkSession,
    sequences_path: str,
    scaler_path: str,
    output: str,
    slot_counts: Sequence[int] = SLOT_COUNTS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate the number of lines per basket that the linear models use, and write the ``candidates`` table.

    Customers are hashed into folds. Models are fitted on the other folds' train sequences and evaluated on each fold's
    validation sequences, which prevents both customer and temporal leakage. The test split is never read. The first
    candidate with the best mean top-5 hit rate is refitted on all train sequences and saved as ``bundle``. If any fold
    lacks train or validation sequences, the table is empty and no bundle is saved.
    """
    fold = (crc32(coalesce("customer_id", lit(""))) % n_folds).cast("int")
    sequences = (
        read_table(spark, sequences_path)
        .filter(col("split").isin(TRAIN, VAL))
        .withColumn("fold", fold)
    )
    table = VersionedTable(spark, f"{output}/candidates")
    if sequences.select("fold", "split").distinct().count() < 2 * n_folds:
        return table.replace(create_small_df(spark, [], CANDIDATE_SCHEMA))

    estimator = NextOrderEstimator(ranked=True)
    grid = ParamGridBuilder().addGrid(estimator.slots, slot_counts).build()
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=NextOrderEvaluator(),
        numFolds=n_folds,
        foldCol="fold",
    ).fit(sequences.select(*_READ_COLUMNS))

    bundle = cv_model.bestModel.bundle
    scaler = Scaler.from_table(read_table(spark, scaler_path))
    best_settings = dataclasses.replace(
        bundle.settings, history_len=sequences.select(size("hist_total_qty")).first()[0]
    )
    dataclasses.replace(bundle, scaler=scaler, settings=best_settings).save(
        spark, f"{output}/bundle"
    )
    rows = [
        {
            "slots": slots,
            "mean_top5": mean,
            "std_top5": std,
            "chosen": slots == best_settings.slots,
        }
        for slots, mean, std in zip(
            slot_counts, cv_model.avgMetrics, cv_model.stdMetrics, strict=True
        )
    ]
    return table.replace(create_small_df(spark, rows, CANDIDATE_SCHEMA))
