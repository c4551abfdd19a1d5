"""Queries that run the streaming jobs on batched, out-of-order input, restarting the job after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from basketcast.columns import TRAIN
from basketcast.models.bundle import Bundle
from basketcast.models.linear import Recipe
from basketcast.operators.cleaning import select_required
from basketcast.operators.sequences import select_series_columns
from basketcast.plans.fitting import fit_bundle
from basketcast.queries.data_folder import (
    load,
    load_stored_bundle,
    load_stored_scaler,
    table_path,
)
from basketcast.session import new_work_dir, repartition_for_parallelism
from basketcast.sources.exports import unpack_exports
from basketcast.sources.tables import read_table
from basketcast.streaming.lines import (
    start_daily_audit,
    ingest_exports,
    start_order_rollup,
)
from basketcast.streaming.monitoring import monitor_models
from basketcast.streaming.orders import (
    follow_sequences,
    maintain_forecasts,
    maintain_sequences,
    refresh_forecasts,
)
from basketcast.streaming.running import DEFAULT_NUM_BATCHES, replay


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest export files from a landing directory and return the cleaned lines."""
    exports_df = load(spark, data_dir, "order_exports")
    landing_dir = new_work_dir(spark, "inbox")
    output_dir = new_work_dir(spark, "ingested")
    # Derive the batch from the file ID alone so that the assignment does not depend on how each scan is partitioned.
    batch_col = width_bucket(
        F.hash("file_id"), lit(-(2**31)), lit(2**31), DEFAULT_NUM_BATCHES
    )
    for batch_no in range(1, DEFAULT_NUM_BATCHES + 1):
        unpack_exports(exports_df.filter(batch_col == batch_no), landing_dir)
        ingest_exports(spark, landing_dir, output_dir).awaitTermination()
    return read_table(spark, f"{output_dir}/clean_lines")


def stream_daily_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the final audit counts per order date."""
    output_dir = new_work_dir(spark, "audit")
    replay(
        _load_raw_lines(spark, data_dir),
        lambda lines_df: start_daily_audit(lines_df, output_dir),
    )
    return read_table(spark, f"{output_dir}/daily_audit")


def stream_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the resulting order table."""
    output_dir = new_work_dir(spark, "rollup")
    replay(
        _load_raw_lines(spark, data_dir),
        lambda lines_df: start_order_rollup(lines_df, output_dir),
    )
    return read_table(spark, f"{output_dir}/orders").drop("line_seqs")


def stream_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored orders and return the resulting sequence table."""
    scaler = load_stored_scaler(spark, data_dir)
    output_dir = new_work_dir(spark, "sequences")
    replay(
        _load_orders(spark, data_dir),
        lambda orders_df: maintain_sequences(orders_df, scaler, output_dir),
    )
    return read_table(spark, f"{output_dir}/sequences")


def stream_sequences_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_sequences``, but replay chronological batches and build sequences from per-series streaming state."""
    scaler = load_stored_scaler(spark, data_dir)
    output_dir = new_work_dir(spark, "sequences")
    replay(
        _load_orders(spark, data_dir),
        lambda orders_df: follow_sequences(orders_df, scaler, output_dir),
        dated_by="order_date",
    )
    return read_table(spark, f"{output_dir}/sequences")


def stream_next_order_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored orders and return the stored network's forecast for each customer."""
    bundle = load_stored_bundle(spark, data_dir)
    output_dir = new_work_dir(spark, "forecasts")
    replay(
        _load_orders(spark, data_dir),
        lambda orders_df: maintain_forecasts(orders_df, bundle, output_dir),
    )
    return read_table(spark, f"{output_dir}/forecasts")


def stream_forecasts_after_model_change(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream forecasts, then refresh them from the stream's state with linear models if training sequences exist."""
    network_bundle = load_stored_bundle(spark, data_dir)
    output_dir = new_work_dir(spark, "forecasts")
    replay(
        _load_orders(spark, data_dir),
        lambda orders_df: maintain_forecasts(orders_df, network_bundle, output_dir),
    )
    train_df = repartition_for_parallelism(
        load(spark, data_dir, "stored_sequences").filter(col("split") == TRAIN),
        "sample_id",
    )
    if not train_df.isEmpty():
        fit_bundle(
            train_df,
            network_bundle.vocabulary,
            network_bundle.scaler,
            f"{output_dir}/bundle",
            Recipe(),
        )
        refresh_forecasts(spark, Bundle.load(spark, f"{output_dir}/bundle"), output_dir)
    return read_table(spark, f"{output_dir}/forecasts")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all predictions and return each model's weekly loss and hit rates."""
    input_paths = [
        table_path(data_dir, name) for name in ("stored_sequences", "product_vocab")
    ]
    output_dir = new_work_dir(spark, "monitor")
    replay(
        load(spark, data_dir, "model_scores"),
        lambda scores_df: monitor_models(scores_df, *input_paths, output_dir),
    )
    return read_table(spark, f"{output_dir}/weekly_metrics")


def _load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_required(load(spark, data_dir, "order_lines"))


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_series_columns(load(spark, data_dir, "stored_orders"))
