"""Tests for streaming state: reading it as a table, reusing it with a new model, and TTL expiration."""

import dataclasses
import datetime
import functools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, dayofyear, lit

from basketcast import DataSettings
from basketcast.cli import main
from basketcast.models.bundle import Bundle
from basketcast.operators.predictions import build_forecasts
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences, build_histories_from_recent
from basketcast.queries import models, streams
from basketcast.queries.data_folder import load, load_stored_bundle, table_path
from basketcast.queries.sequences_sql import LATEST_CUSTOMER_HISTORIES
from basketcast.queries.streams_sql import STREAM_MODEL_MONITOR, STREAM_SEQUENCES
from basketcast.session import create_small_df
from basketcast.sources.tables import read_table
from basketcast.streaming.orders import (
    follow_sequences,
    maintain_forecasts,
    maintain_sequences,
    refresh_forecasts,
)
from basketcast.streaming.running import MicroBatch, start, read_parquet_stream
from basketcast.streaming.state import deduplicate_by_key, read_state_snapshot
from tests.support import (
    ORDER_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    day,
    random_orders,
    collect_dicts,
    write_parquet,
    unreadable,
    work_done,
)


def write_to_input_stream(df, tmp_path):
    """Write a DataFrame to the input directory and return a stream over that directory."""
    input_dir = tmp_path / "inbox"
    write_parquet(df, input_dir / str(len(list(input_dir.glob("*")))))
    return read_parquet_stream(df.sparkSession, str(input_dir), df.schema)


def test_new_model_forecasts_all_customers_from_state(spark, tiny_data):
    refreshed_df = streams.stream_forecasts_after_model_change(spark, tiny_data).drop(
        "n_orders"
    )
    expected = collect_dicts(models.forecast_with_fitted_bundle(spark, tiny_data))
    assert expected
    assert_same_rows(refreshed_df, expected)


@pytest.mark.parametrize("n_finished", [0, 1])
def test_crashed_stream_resumes_with_new_model(
    spark, tiny_data, tmp_path, monkeypatch, n_finished
):
    old_bundle = load_stored_bundle(spark, tiny_data)
    new_bundle = Bundle(
        old_bundle.model,
        old_bundle.vocabulary,
        Scaler({"num_skus": (2.0, 1.0), "total_qty": (9.0, 4.0)}),
    )
    orders = create_small_df(spark, random_orders(300, seed=1), ORDER_SCHEMA)
    is_early = lit(n_finished > 0) & (
        (col("customer_id") == "C1") | (dayofyear("order_date") < 30)
    )
    job = functools.partial(maintain_forecasts, output=str(tmp_path))
    apply_once = MicroBatch.apply_once

    def apply_and_crash(*args):
        apply_once(*args)
        raise InterruptedError("made-up crash")

    if n_finished:
        job(
            write_to_input_stream(orders.filter(is_early), tmp_path), old_bundle
        ).awaitTermination()
    stream = write_to_input_stream(orders.filter(~is_early), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(MicroBatch, "apply_once", apply_and_crash)
        job(stream, old_bundle).awaitTermination()
    job(stream, new_bundle).awaitTermination()

    expected = build_forecasts(
        new_bundle.predict_next(orders), new_bundle.vocabulary, new_bundle.scaler
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/forecasts").drop("n_orders"), expected
    )
    with pytest.raises(ValueError, match="does not remember histories of 20"):
        job(
            stream,
            dataclasses.replace(new_bundle, settings=DataSettings(history_len=20)),
        )


def test_state_holds_latest_histories_and_refresh_does_not_read_orders(
    spark, tiny_data, tmp_path, set_options
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    set_options({"spark.sql.streaming.stateStore.providerClass": provider})
    bundle = load_stored_bundle(spark, tiny_data)
    bundle.save(spark, f"{tmp_path}/bundle")
    write_to_input_stream(load(spark, tiny_data, "stored_orders"), tmp_path)
    main(f"follow-forecasts {tmp_path}/bundle {tmp_path}/inbox {tmp_path}".split())

    state_df = read_state_snapshot(MicroBatch.last_finished(spark, str(tmp_path))).drop(
        "n_rows"
    )
    assert_matches_sql(
        build_histories_from_recent(state_df, bundle.scaler),
        tiny_data,
        LATEST_CUSTOMER_HISTORIES,
    )
    forecasts_before = collect_dicts(read_table(spark, f"{tmp_path}/forecasts"))
    assert not refresh_forecasts(
        spark, Bundle.load(spark, f"{tmp_path}/bundle"), str(tmp_path)
    )
    bundle.save(spark, f"{tmp_path}/bundle")
    with unreadable([tmp_path / "inbox" / "0"]):
        assert refresh_forecasts(
            spark, Bundle.load(spark, f"{tmp_path}/bundle"), str(tmp_path)
        )
    assert_same_rows(read_table(spark, f"{tmp_path}/forecasts"), forecasts_before)


@pytest.mark.parametrize(
    ("milliseconds", "expected", "n_keys"),
    [(1, [0, 0, 1, 2], 1), (3_600_000, [0, 1, 2], 3)],
)
def test_deduplication_keys_expire_only_after_ttl(
    spark, tmp_path, milliseconds, expected, n_keys
):
    output_rows = []
    for ids in ([0, 1, 1], [2], [0]):
        stream = write_to_input_stream(
            create_small_df(spark, [{"id": row_id} for row_id in ids], "id long"),
            tmp_path,
        )
        deduplicated_df = deduplicate_by_key(
            stream, ["id"], datetime.timedelta(milliseconds=milliseconds)
        )
        start(
            deduplicated_df,
            str(tmp_path),
            lambda batch_df, _: output_rows.extend(batch_df.collect()),
            None,
        ).awaitTermination()
    assert sorted(output_rows) == [*zip(expected)]
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == n_keys
    )


def test_monitor_deduplicates_retries_within_ttl(spark, tiny_data, tmp_path):
    paths = " ".join(
        table_path(tiny_data, name) for name in ("stored_sequences", "product_vocab")
    )
    scores = load(spark, tiny_data, "model_scores")
    for batch_df in (scores.filter("sample_id % 2 = 0"), scores):
        write_to_input_stream(batch_df, tmp_path)
        main(
            f"monitor {tmp_path}/inbox {paths} {tmp_path} --retries-within 3600".split()
        )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/weekly_metrics"), tiny_data, STREAM_MODEL_MONITOR
    )


def test_follow_sequences_cli_matches_sql(spark, tiny_data, tmp_path):
    write_to_input_stream(load(spark, tiny_data, "stored_orders"), tmp_path)
    main(
        f"follow-sequences {table_path(tiny_data, 'scaler_state')} {tmp_path}/inbox {tmp_path}".split()
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/sequences"), tiny_data, STREAM_SEQUENCES
    )


@pytest.mark.parametrize("job", [maintain_sequences, follow_sequences])
def test_late_orders_read_few_row_groups_of_stored_orders(
    spark, tmp_path, set_limits, job
):
    set_limits(lookupGroupRows=100)
    base_order = random_orders(1, seed=1)[0]
    scaler = Scaler.unfitted()
    late_customers = range(0, 60_000, 5_000)

    def make_orders(customers, *days):
        rows = [
            base_order | {"customer_id": f"C{i}", "order_date": day(day_no)}
            for i in customers
            for day_no in days
        ]
        return create_small_df(spark, rows, ORDER_SCHEMA)

    on_time_df = make_orders(range(60_000), 5).union(make_orders(late_customers, 6, 7))
    job(
        write_to_input_stream(on_time_df, tmp_path), scaler, str(tmp_path), 2
    ).awaitTermination()
    stream = write_to_input_stream(make_orders(late_customers, 1), tmp_path)
    with work_done(spark, tmp_path) as metrics:
        job(stream, scaler, str(tmp_path), 2).awaitTermination()

    assert metrics["rows_read"] < 10_000
    expected = build_sequences(make_orders(late_customers, 1, 5, 6, 7), scaler, 2)
    assert_same_rows(read_table(spark, f"{tmp_path}/sequences"), expected)


def test_series_share_state_entries_and_entry_count_persists_across_restart(
    spark, tmp_path, set_limits
):
    base_order = random_orders(1, seed=1)[0]
    scaler = Scaler.unfitted()
    rows = [
        base_order | {"customer_id": f"C{i}", "order_date": day(d)}
        for i in range(40)
        for d in range(1, 3 + i % 5)
    ]
    orders = create_small_df(spark, rows, ORDER_SCHEMA)
    for n_entries, in_batch in (
        (3, col("order_date") < day(4)),
        (7, col("order_date") >= day(4)),
    ):
        set_limits(stateEntries=n_entries)
        follow_sequences(
            write_to_input_stream(orders.filter(in_batch), tmp_path),
            scaler,
            str(tmp_path),
            2,
        ).awaitTermination()
    assert_same_rows(
        read_table(spark, f"{tmp_path}/sequences"), build_sequences(orders, scaler, 2)
    )
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 3
