"""Streaming job that monitors the quality of deployed models."""

import datetime
import functools
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from basketcast.columns import PREDICTION_TO_TARGET
from basketcast.functions.days import week_start
from basketcast.operators.evaluation import hit_rates, judge
from basketcast.operators.joins import KeySet
from basketcast.operators.predictions import SCORE_KEY, drop_invalid_predictions
from basketcast.operators.samples import with_label
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import materialize
from basketcast.sources.keyed import KeyedTable
from basketcast.sources.tables import VersionedTable, get_table_fingerprint, read_table
from basketcast.streaming.running import TriggerInterval, MicroBatch, start
from basketcast.streaming.state import deduplicate_by_key

WEEK_KEY = ("model_name", "week_start")
MEAN_METRICS = ("total_loss", "hit_rate_5", "hit_rate_10")


def monitor_models(
    scores_df: DataFrame,
    sequences_path: str,
    vocabulary_path: str,
    output: str,
    interval: TriggerInterval = None,
    dedup_window: datetime.timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``weekly_metrics`` with each model's loss and hit rates, grouped by the week of the predicted order.

    Ground truth is encoded once into ``labels`` and rebuilt only if the job starts with different sequences or a
    different vocabulary. Each batch looks up and shuffles only the labels for its own samples.
    Retries can duplicate a prediction at any later time, so the state store retains every processed key by default.
    A stream first started with ``dedup_window`` retains only recent keys and requires that setting on every restart.
    """
    spark = scores_df.sparkSession
    labels_table = KeyedTable(spark, f"{output}/labels", ["sample_id"])
    metrics_table = VersionedTable(spark, f"{output}/weekly_metrics")

    def build_labels() -> DataFrame:
        labelled_df = with_label(
            read_table(spark, sequences_path),
            Vocabulary(read_table(spark, vocabulary_path)),
        )
        week = week_start("target_date").alias("week_start")
        return labelled_df.select(
            "sample_id", "label_no", *PREDICTION_TO_TARGET.values(), week
        )

    input_fingerprints = [
        get_table_fingerprint(spark, path) for path in (sequences_path, vocabulary_path)
    ]
    labels_df = labels_table.ensure(
        build_labels, {"inputs": input_fingerprints}, reuse=True
    )

    def update_metrics(predictions_df: DataFrame, **batch_metadata: Any) -> None:
        evaluated_df = judge(
            predictions_df.join(
                KeySet(predictions_df.select("sample_id")).matching(labels_df),
                "sample_id",
            )
        )
        metrics = (
            count("*").alias("n_samples"),
            avg("total_loss").alias("total_loss"),
            *hit_rates(),
        )
        delta_df = evaluated_df.groupBy(*WEEK_KEY).agg(*metrics)
        metrics_table.replace(
            (
                _merge_weekly_metrics(delta_df.unionByName(metrics_table.read()))
                if metrics_table.exists()
                else delta_df
            ),
            **batch_metadata,
        )

    def process_batch(predictions_df: DataFrame, batch: MicroBatch) -> None:
        # State is updated only when the batch is evaluated, so materialize it even if it was already committed.
        batch.apply_once(
            metrics_table,
            functools.partial(
                update_metrics, materialize(predictions_df, "predictions", spark)
            ),
        )

    valid_df = drop_invalid_predictions(scores_df).select(
        *SCORE_KEY, "logits", *PREDICTION_TO_TARGET
    )
    return start(
        deduplicate_by_key(valid_df, SCORE_KEY, dedup_window),
        output,
        process_batch,
        interval,
    )


def _merge_weekly_metrics(metrics_df: DataFrame) -> DataFrame:
    n_samples = F.sum("n_samples")
    weighted_means = [
        (F.sum(col(name) * col("n_samples")) / n_samples).alias(name)
        for name in MEAN_METRICS
    ]
    return metrics_df.groupBy(*WEEK_KEY).agg(
        n_samples.alias("n_samples"), *weighted_means
    )
