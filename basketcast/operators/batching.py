"""Sample indexing and batching, in a fixed order for evaluation and shuffled per epoch for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from basketcast.operators.windows import with_row_position
from basketcast.settings import DATA_DEFAULTS, TRAIN_DEFAULTS

BATCH_SIZE = DATA_DEFAULTS.batch_size
SAMPLE_SORT_COLUMNS = ("customer_id", "seq_no")


def build_sample_index(sequences: DataFrame) -> DataFrame:
    """Return each sample's position within its split, along with its customer, employee, route and dates."""
    index_df = sequences.select(
        "sample_id",
        "split",
        *SAMPLE_SORT_COLUMNS,
        "employee_id",
        "route_id",
        col("last_hist_date").alias("last_date"),
        "target_date",
    )
    return with_row_position(
        index_df, ["split"], SAMPLE_SORT_COLUMNS, "sample_pos"
    ).select(
        "sample_id",
        "split",
        "sample_pos",
        "customer_id",
        "employee_id",
        "route_id",
        "last_date",
        "target_date",
    )


def assign_batches(
    samples: DataFrame,
    group_cols: Sequence[str] = ("split",),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add ``sample_pos`` and ``batch_no``, ordered by customer and window; a group's last batch may be partial."""
    return _with_batch_no(
        with_row_position(samples, group_cols, SAMPLE_SORT_COLUMNS, "sample_pos"),
        batch_size,
    )


def pack_batches(
    samples: DataFrame, batch_size: int = BATCH_SIZE, **array_cols: str
) -> DataFrame:
    """Return one row per split and batch. Each ``name=column`` keyword collects a column into an array in batch order."""
    projected_df = samples.select(
        *dict.fromkeys(["split", *SAMPLE_SORT_COLUMNS, *array_cols.values()])
    )
    sorted_samples = sort_array(
        collect_list(struct("sample_pos", *array_cols.values()))
    )
    return (
        assign_batches(projected_df, batch_size=batch_size)
        .groupBy("split", "batch_no")
        .agg(count("*").alias("n_samples"), sorted_samples.alias("members"))
        .withColumns(
            {name: col("members")[column] for name, column in array_cols.items()}
        )
        .drop("members")
    )


def shuffle_batches(
    samples: DataFrame,
    epochs: Sequence[int],
    key_cols: Sequence[str] = ("sample_id",),
    batch_size: int = BATCH_SIZE,
    seed: int = TRAIN_DEFAULTS.seed,
) -> DataFrame:
    """Assign a shuffled position and batch in every epoch to each sample, identified by ``key_cols``.

    Samples are ordered by a hash of the seed, epoch and key, so the order is independent of
    partitioning and deterministic across task retries.
    """
    hashed_df = samples.select(
        explode(lit(list(epochs))).alias("epoch_no"), *key_cols
    ).withColumn("draw", xxhash64(lit(seed), "epoch_no", *key_cols))
    return _with_batch_no(
        with_row_position(
            hashed_df, ["epoch_no"], ["draw", *key_cols], "sample_pos"
        ).drop("draw"),
        batch_size,
    )


def _with_batch_no(indexed_df: DataFrame, batch_size: int) -> DataFrame:
    return indexed_df.withColumn("batch_no", expr(f"sample_pos div {batch_size:d}"))
