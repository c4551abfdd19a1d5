"""Operators for the training metrics log, which is keyed by ``run_id`` and ``epoch_no`` and may contain duplicates."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    nanvl,
    sort_array,
    struct,
    when,
)

from basketcast.operators.windows import apply_sliced_window
from basketcast.settings import TRAIN_DEFAULTS

METRICS = (
    "train_loss",
    "val_loss",
    "train_top5",
    "val_top5",
    "train_top10",
    "val_top10",
    "learning_rate",
)
EPOCH_KEY = ["run_id", "epoch_no"]


def select_best_epochs(
    metrics_log: DataFrame, patience: int = TRAIN_DEFAULTS.patience
) -> DataFrame:
    """Apply early stopping to each run and return its best epoch and stopping epoch.

    An epoch is an improvement when its ``val_top5`` exceeds 0 and all earlier values. A run stops after
    ``patience`` consecutive epochs without improvement. Until then, the best value is never more than
    ``patience`` epochs old, so bounded window frames suffice and long runs can be processed in slices.
    """

    def with_early_stopping_state(df: DataFrame, window: WindowSpec) -> DataFrame:
        score = coalesce(nanvl("val_top5", lit(0.0)), lit(0.0))
        previous_best = greatest(
            F.max(score).over(window.rowsBetween(-patience, -1)), lit(0.0)
        )
        flagged = df.withColumn(
            "gain",
            when(score > previous_best, struct("epoch_no", "val_top5", "val_loss")),
        )
        return flagged.withColumns(
            {
                "best": last("gain", ignorenulls=True).over(
                    window.rowsBetween(-patience, 0)
                ),
                "idle": count_if(col("gain").isNull()).over(
                    window.rowsBetween(1 - patience, 0)
                ),
            }
        )

    epochs = metrics_log.select(*EPOCH_KEY, "val_top5", "val_loss").dropDuplicates(
        EPOCH_KEY
    )
    epoch_states = apply_sliced_window(
        epochs,
        ["run_id"],
        ["epoch_no"],
        "position",
        with_early_stopping_state,
        before=2 * patience,
        n_rows=metrics_log.count(),
    )
    should_stop = col("idle") == patience
    state = struct("epoch_no", "best", should_stop.alias("stalled"))
    final_state = coalesce(
        min_by(state, when(should_stop, col("epoch_no"))), max_by(state, "epoch_no")
    )
    return (
        epoch_states.groupBy("run_id")
        .agg(final_state.alias("ending"))
        .select(
            "run_id",
            col("ending.best.epoch_no").alias("best_epoch"),
            coalesce("ending.best.val_top5", lit(0.0)).alias("best_val_top5"),
            col("ending.best.val_loss").alias("best_val_loss"),
            col("ending.epoch_no").alias("last_epoch"),
            col("ending.stalled").alias("stopped_early"),
        )
    )


def collect_metric_lists(metrics_log: DataFrame) -> DataFrame:
    """Return one row per run with ``epoch_nos`` and an aligned array for each metric, preserving nulls."""
    sorted_epochs = sort_array(collect_list(struct("epoch_no", *METRICS)))
    return (
        metrics_log.dropDuplicates(EPOCH_KEY)
        .groupBy("run_id")
        .agg(sorted_epochs.alias("epochs"))
        .select(
            "run_id",
            col("epochs.epoch_no").alias("epoch_nos"),
            *(f"epochs.{name}" for name in METRICS),
        )
    )
