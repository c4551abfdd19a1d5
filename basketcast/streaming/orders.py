"""Streaming jobs on orders. Orders are sequenced by order date, regardless of how late they arrive."""

import functools
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from basketcast.columns import ORDER_SORT, with_split_key
from basketcast.models.bundle import Bundle
from basketcast.operators.joins import KeySet
from basketcast.operators.predictions import build_forecasts
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import (
    HISTORY_LEN,
    build_sequences,
    build_incremental_sequences,
    build_histories_from_recent,
    rebuild_sequences,
    select_series_columns,
)
from basketcast.plans.incremental import sequence_table, upsert_sequences
from basketcast.session import limit, materialize
from basketcast.sources.dated import DatedTable
from basketcast.sources.keyed import KeyedTable
from basketcast.streaming.running import TriggerInterval, MicroBatch, start
from basketcast.streaming.state import track_latest_per_key, read_state_snapshot


def maintain_sequences(
    orders: DataFrame,
    scaler: Scaler,
    output: str,
    history_len: int = HISTORY_LEN,
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Maintain ``sequences``, rebuilding any sequence that a late order falls into or shifts.

    A late order can affect a customer's entire history, which is too large for per-key state. Orders are therefore
    appended to the ``orders`` table, and each batch reads back the history of its own customers.
    """
    orders_table = _get_seen_orders_table(orders.sparkSession, output)
    sequences_table = sequence_table(orders.sparkSession, output)

    def update_sequences(new_orders_df: DataFrame, **batch_metadata: Any) -> None:
        if sequences_table.exists():
            upsert_sequences(
                sequences_table,
                rebuild_sequences(
                    orders_table.read(), new_orders_df, scaler, history_len
                ),
                **batch_metadata,
            )
        else:
            sequences_table.replace(
                build_sequences(orders_table.read(), scaler, history_len),
                **batch_metadata,
            )

    def process_batch(new_orders_df: DataFrame, batch: MicroBatch) -> None:
        batch.apply_once(
            orders_table, functools.partial(orders_table.append, new_orders_df)
        )
        batch.apply_once(
            sequences_table, functools.partial(update_sequences, new_orders_df)
        )

    return start(select_series_columns(orders), output, process_batch, interval)


def follow_sequences(
    orders: DataFrame,
    scaler: Scaler,
    output: str,
    history_len: int = HISTORY_LEN,
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Maintain the same tables as ``maintain_sequences``, optimized for feeds where most orders arrive on time.

    The state store holds each series' length and latest history window. On-time orders are converted to sequences
    and appended without reading existing data files. Only series with late orders are rebuilt from ``orders``.
    """
    spark, orders = orders.sparkSession, select_series_columns(orders)
    orders_table = _get_seen_orders_table(spark, output)
    sequences_table = sequence_table(spark, output)
    if orders_table.exists() and orders_table.notes().get("remembered") != history_len:
        raise ValueError(
            f"the stream in {output} does not remember histories of {history_len}; use a new output"
        )
    series_key = with_split_key(orders, "customer_id")
    # The state layout is fixed when the stream first starts. If none is recorded, it is one entry per series.
    n_entries = (
        orders_table.notes().get("state_entries")
        if orders_table.exists()
        else limit(spark, "stateEntries")
    )

    def update_sequences(
        prior_state_df: DataFrame, new_orders_df: DataFrame, **batch_metadata: Any
    ) -> None:
        new_sequences_df, late_df = build_incremental_sequences(
            prior_state_df, new_orders_df, scaler, history_len
        )
        if late_df.isEmpty():
            sequences_table.append(new_sequences_df, **batch_metadata)
        else:
            upsert_sequences(
                sequences_table,
                rebuild_sequences(orders_table.read(), late_df, scaler, history_len),
                new_sequences_df,
                **batch_metadata,
            )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # State is updated only when the batch is evaluated, so materialize it even if it was already committed.
        batch_df = materialize(batch_df, "orders-and-series", spark)
        new_orders_df = batch_df.filter("n_rows IS NULL").select(*orders.columns)
        prior_state_df = batch_df.filter("n_rows IS NOT NULL").select(
            *series_key, col("n_rows").alias("n_orders"), "recent"
        )
        batch.apply_once(
            orders_table,
            functools.partial(
                orders_table.append,
                new_orders_df,
                remembered=history_len,
                state_entries=n_entries,
            ),
        )
        batch.apply_once(
            sequences_table,
            functools.partial(update_sequences, prior_state_df, new_orders_df),
        )

    state_df = track_latest_per_key(
        orders,
        series_key,
        ORDER_SORT,
        history_len,
        before_batch=True,
        n_entries=n_entries,
    )
    return start(
        state_df.unionByName(orders, allowMissingColumns=True),
        output,
        process_batch,
        interval,
        mode="update",
    )


def maintain_forecasts(
    orders: DataFrame, bundle: Bundle, output: str, interval: TriggerInterval = None
) -> StreamingQuery:
    """Update ``forecasts`` for customers with new orders.

    The state store holds each customer's order count and at most one history window. It also identifies the period
    containing the customer's previous forecast, so forecasts for long-inactive customers are never rewritten.
    Only a restart with a different model recomputes all forecasts first, via ``refresh_forecasts``.
    """
    spark = orders.sparkSession
    history_len = bundle.settings.history_len
    refresh_forecasts(spark, bundle, output)
    forecasts_table = _get_forecast_table(spark, output)

    def upsert_forecasts(customers_df: DataFrame, **batch_metadata: Any) -> None:
        histories_df = build_histories_from_recent(
            customers_df, bundle.scaler, history_len
        )
        forecasts_df = _compute_forecasts(histories_df, bundle)
        if forecasts_table.exists():
            affected_dates = explode(array("newest_before", "last_hist_date")).alias(
                "last_hist_date"
            )
            forecasts_table.upsert(
                forecasts_df,
                KeySet(histories_df.select("customer_id", affected_dates)),
                **batch_metadata,
            )
        else:
            forecasts_table.replace(
                forecasts_df,
                model=bundle.edition,
                remembered=history_len,
                **batch_metadata,
            )

    def process_batch(customers_df: DataFrame, batch: MicroBatch) -> None:
        # State is updated only when the batch is evaluated, so materialize it even if it was already committed.
        batch.apply_once(
            forecasts_table,
            functools.partial(
                upsert_forecasts, materialize(customers_df, "customers", spark)
            ),
        )

    sort_cols = [*ORDER_SORT, *with_split_key(orders)]
    state_df = track_latest_per_key(
        select_series_columns(orders), "customer_id", sort_cols, history_len
    )
    return start(
        state_df.withColumnRenamed("n_rows", "n_orders"),
        output,
        process_batch,
        interval,
        mode="update",
    )


def refresh_forecasts(spark: SparkSession, bundle: Bundle, output: str) -> bool:
    """Recompute all ``forecasts`` of a stopped ``maintain_forecasts`` job if the model changed; return whether it did.

    Histories are read from the state store, so no orders are scanned. If the stream stopped mid-batch, the table is
    rolled back to match the state before that batch, and the batch is reprocessed on restart.
    """
    forecasts_table = _get_forecast_table(spark, output)
    history_len = bundle.settings.history_len
    if forecasts_table.notes().get("remembered", history_len) != history_len:
        raise ValueError(
            f"the stream in {output} does not remember histories of {history_len}; use a new output"
        )
    if (
        not forecasts_table.exists()
        or forecasts_table.notes().get("model") == bundle.edition
    ):
        return False
    batch = MicroBatch.last_finished(spark, output)
    if batch.batch_id < 0:
        forecasts_df = forecasts_table.read().limit(0)
    else:
        customers_df = read_state_snapshot(batch).withColumnRenamed(
            "n_rows", "n_orders"
        )
        forecasts_df = _compute_forecasts(
            build_histories_from_recent(customers_df, bundle.scaler, history_len),
            bundle,
        )
    forecasts_table.replace(
        forecasts_df,
        model=bundle.edition,
        remembered=history_len,
        **batch.stamp_for(forecasts_table),
    )
    return True


def _get_seen_orders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the orders table, with each batch sorted by customer so rebuilding a few series reads few row groups."""
    return KeyedTable(
        spark, f"{output}/orders", ["customer_id", *ORDER_SORT], ["customer_id"]
    )


def _get_forecast_table(spark: SparkSession, output: str) -> DatedTable:
    return DatedTable(spark, f"{output}/forecasts", "last_hist_date")


def _compute_forecasts(histories_df: DataFrame, bundle: Bundle) -> DataFrame:
    return build_forecasts(
        bundle.rank(histories_df), bundle.vocabulary, bundle.scaler, carry=["n_orders"]
    )
