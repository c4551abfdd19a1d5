"""Tests that streaming jobs match the batch operators, even after a crash partway through a micro-batch."""

import datetime
import functools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, when

from basketcast.operators.cleaning import clean_lines, daily_audit
from basketcast.operators.orders import aggregate_orders
from basketcast.operators.predictions import build_forecasts
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.queries.data_folder import load, load_stored_bundle, table_path
from basketcast.queries.streams_sql import STREAM_MODEL_MONITOR
from basketcast.session import create_small_df
from basketcast.sources.tables import VersionedTable, VersionStore, read_table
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
)
from basketcast.streaming.running import replay, start, read_parquet_stream
from basketcast.streaming.state import deduplicate_by_key, track_latest_per_key
from tests.support import (
    ORDER_SCHEMA,
    DEFAULT_LINE,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_export_csv,
    random_line_overrides,
    random_orders,
    make_raw_lines,
    write_parquet,
    unreadable,
    work_done,
)


@pytest.fixture
def with_crashes(monkeypatch):
    """Wrap a job so each run crashes after a table commit, before Spark commits the batch, and then restarts."""
    finish = VersionStore.finish

    def finish_and_crash(*args):
        finish(*args)
        raise InterruptedError("made-up crash")

    def wrap(start_job):
        def crash_and_restart(*args):
            expected_errors = StreamingQueryException, InterruptedError
            with monkeypatch.context() as patch, pytest.raises(
                expected_errors, match="made-up crash"
            ):
                patch.setattr(VersionStore, "finish", finish_and_crash)
                start_job(*args).awaitTermination()
            return start_job(*args)

        return crash_and_restart

    return wrap


def get_file_statuses(table):
    return sorted(
        (row.path.rpartition("/")[2], row.accepted)
        for row in table.receipts().collect()
    )


def test_order_rollup_matches_batch(spark, tmp_path, with_crashes):
    raw_df = make_raw_lines(spark, random_line_overrides(120, seed=4))
    replay(
        raw_df,
        with_crashes(lambda lines: start_order_rollup(lines, str(tmp_path))),
        deliveries=2,
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/orders").drop("line_seqs"),
        aggregate_orders(clean_lines(raw_df)),
    )


def test_daily_audit_matches_batch(spark, tmp_path, with_crashes):
    raw_df = make_raw_lines(
        spark, [{"order_date": "1/1/2200"}, *random_line_overrides(120, seed=4)]
    )
    replay(
        raw_df,
        with_crashes(lambda lines: start_daily_audit(lines, str(tmp_path))),
        deliveries=2,
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/daily_audit"), daily_audit(raw_df))


def test_sequences_match_batch(spark, tmp_path, with_crashes, set_limits):
    set_limits(minSliceRows=20)
    orders = create_small_df(spark, random_orders(120, seed=4), ORDER_SCHEMA)
    scaler = Scaler.unfitted()
    replay(
        orders,
        with_crashes(
            lambda stream: maintain_sequences(stream, scaler, str(tmp_path), 4)
        ),
        deliveries=2,
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/sequences"), build_sequences(orders, scaler, 4)
    )


def test_forecasts_match_batch(spark, tiny_data, tmp_path, with_crashes):
    orders = load(spark, tiny_data, "stored_orders")
    bundle = load_stored_bundle(spark, tiny_data)
    replay(
        orders,
        with_crashes(lambda stream: maintain_forecasts(stream, bundle, str(tmp_path))),
    )
    counts = orders.groupBy("customer_id").agg(count("*").alias("n_orders"))
    expected = build_forecasts(
        bundle.predict_next(orders), bundle.vocabulary, bundle.scaler
    ).join(counts, "customer_id")
    assert_same_rows(read_table(spark, f"{tmp_path}/forecasts"), expected)
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .select("value.groupState.*")
    )
    assert state_df.agg(F.sum("n_rows"), F.max(size("recent"))).first() == (
        orders.count(),
        15,
    )


def test_model_monitor_matches_sql(spark, tiny_data, tmp_path, with_crashes):
    scores = load(spark, tiny_data, "model_scores")
    paths = [
        table_path(tiny_data, name) for name in ("stored_sequences", "product_vocab")
    ]
    job = with_crashes(lambda stream: monitor_models(stream, *paths, str(tmp_path)))
    replay(scores.union(scores), job, deliveries=2)
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/weekly_metrics"), tiny_data, STREAM_MODEL_MONITOR
    )


def test_ingestion_processes_each_file_once_and_skips_rejected_files(
    spark, tmp_path, with_crashes
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    table = VersionedTable(spark, f"{tmp_path}/clean_lines")
    query = ingest_exports(
        spark, str(input_dir), str(tmp_path), datetime.timedelta(milliseconds=50)
    )
    assert table.read().isEmpty()
    (tmp_path / "7.csv").write_text(make_export_csv([{}, {"quantity": "0"}, {}]))
    (tmp_path / "7.csv").rename(input_dir / "7.csv")
    query.processAllAvailable()
    query.stop()

    (input_dir / "readme.txt").write_text("not an export")
    (input_dir / "2.csv").write_text("no,such,header\n")
    (input_dir / "3.csv").write_text(make_export_csv([{}]))
    with_crashes(ingest_exports)(
        spark, str(input_dir), str(tmp_path)
    ).awaitTermination()
    assert sorted(table.read().select("file_id", "record_no").collect()) == [
        (3, 1),
        (7, 1),
        (7, 3),
    ]
    assert get_file_statuses(table) == [
        ("2.csv", False),
        ("3.csv", True),
        ("7.csv", True),
        ("readme.txt", False),
    ]


def test_ingestion_handles_empty_files_duplicate_ids_and_new_checkpoint(
    spark, tmp_path, caplog, set_options
):
    set_options({"spark.sql.streaming.fileSource.log.compactInterval": 2})
    input_dir = tmp_path / "inbox"
    table = VersionedTable(spark, f"{tmp_path}/clean_lines")
    input_dir.mkdir()

    def write_and_ingest(n_lines_by_name):
        for name, n_lines in n_lines_by_name.items():
            (input_dir / name).write_text(
                make_export_csv([{}] * n_lines) if n_lines else ""
            )
        ingest_exports(spark, str(input_dir), str(tmp_path)).awaitTermination()

    write_and_ingest({"7.csv": 1, "7_twin.csv": 2})
    write_and_ingest({"8.csv": 0})
    assert "export 8 refused: it lacks customer_id" in caplog.text
    assert "export 7 refused: its number is taken" in caplog.text
    (tmp_path / "checkpoint").rename(tmp_path / "former-checkpoint")
    write_and_ingest({"7_again.csv": 2, "8_mended.csv": 1, "9.csv": 1})

    assert sorted(table.read().select("file_id", "record_no").collect()) == [
        (7, 1),
        (8, 1),
        (9, 1),
    ]
    assert [name for name, accepted in get_file_statuses(table) if not accepted] == [
        "7_again.csv",
        "7_twin.csv",
        "8.csv",
    ]


def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path):
    replay(
        make_raw_lines(spark, [{}]),
        lambda lines: start_order_rollup(lines, str(tmp_path)),
        deliveries=1,
    )
    (tmp_path / "checkpoint").rename(tmp_path / "former-checkpoint")
    with pytest.raises(StreamingQueryException, match="filled from another checkpoint"):
        replay(
            make_raw_lines(spark, [{"order_id": "O2"}]),
            lambda lines: start_order_rollup(lines, str(tmp_path)),
            deliveries=1,
        )


def write_input_and_run_job(df, tmp_path, start_job):
    input_dir = tmp_path / "inbox"
    write_parquet(df, input_dir / str(len(list(input_dir.glob("*")))))
    start_job(
        read_parquet_stream(df.sparkSession, str(input_dir), df.schema)
    ).awaitTermination()


def test_order_rollup_reads_only_affected_period(spark, tmp_path):
    def run_batch(*overrides):
        write_input_and_run_job(
            make_raw_lines(spark, overrides),
            tmp_path,
            lambda lines: start_order_rollup(lines, str(tmp_path)),
        )

    run_batch({"order_date": "1/1/2025"}, {"order_date": "1/6/2025"})
    table = VersionedTable(spark, f"{tmp_path}/orders")
    with unreadable(table.folders()[:1]):
        run_batch({"order_date": "1/6/2025", "product_code": "B"})
    assert sorted(row.products for row in table.read().collect()) == [["A"], ["B", "A"]]


def test_follow_sequences_reads_stored_files_only_for_late_orders(
    spark, tmp_path, with_crashes, set_limits
):
    set_limits(minSliceRows=20)
    orders = create_small_df(spark, random_orders(200, seed=4), ORDER_SCHEMA)
    scaler = Scaler.unfitted()
    job = functools.partial(
        follow_sequences, scaler=scaler, output=str(tmp_path), history_len=4
    )
    orders_table, sequences_table = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("orders", "sequences")
    )
    is_late = col("customer_id").isin("WALK-IN", "C1") & col("order_id").endswith("7")
    order_date = col("order_date")
    batch_no = (
        when(is_late | (order_date > day(45)), 3)
        .when(order_date > day(15), 2)
        .otherwise(1)
    )

    write_input_and_run_job(orders.filter(batch_no == 1), tmp_path, job)
    with unreadable(orders_table.folders() + sequences_table.folders()):
        write_input_and_run_job(
            orders.filter(batch_no == 2), tmp_path, with_crashes(job)
        )
    assert_same_rows(
        sequences_table.read(), build_sequences(orders.filter(batch_no < 3), scaler, 4)
    )
    write_input_and_run_job(orders.filter(batch_no == 3), tmp_path, job)
    assert_same_rows(sequences_table.read(), build_sequences(orders, scaler, 4))
    with pytest.raises(ValueError, match="does not remember histories of 5"):
        write_input_and_run_job(orders, tmp_path, functools.partial(job, history_len=5))


def test_updated_forecast_moves_to_new_period_and_idle_customers_are_untouched(
    spark, tiny_data, tmp_path
):
    bundle = load_stored_bundle(spark, tiny_data)
    base_order = random_orders(1, seed=1)[0]

    def run_batch(*orders):
        rows = [
            base_order | {"customer_id": customer, "order_date": day(day_no)}
            for customer, day_no in orders
        ]
        job = functools.partial(maintain_forecasts, bundle=bundle, output=str(tmp_path))
        write_input_and_run_job(
            create_small_df(spark, rows, ORDER_SCHEMA), tmp_path, job
        )

    run_batch(
        *(
            (customer, last_day - age)
            for customer, last_day in (("idle", 20), ("active", 120))
            for age in range(15)
        )
    )
    table = VersionedTable(spark, f"{tmp_path}/forecasts")
    with unreadable(table.folders()[:1]):
        run_batch(("active", 220), ("active", 1), ("new", 220))
    actual = table.read().select("customer_id", "n_orders", "last_hist_date")
    assert sorted(actual.collect()) == [("active", 17, day(220)), ("idle", 15, day(20))]


@pytest.mark.parametrize(
    "provider", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_latest_rows_of_hot_key_are_selected_before_shuffle(
    spark, tmp_path, set_options, provider
):
    provider = f"org.apache.spark.sql.execution.streaming.state.{provider}"
    set_options({"spark.sql.streaming.stateStore.providerClass": provider})
    results = {}

    def start_job(stream):
        def collect_batch(df, _):
            results.update(
                {
                    row.key: (row.n_rows, [*map(tuple, row.recent)], row.newest_before)
                    for row in df.collect()
                }
            )

        return start(
            track_latest_per_key(stream, "key", ["at"], 2),
            str(tmp_path),
            collect_batch,
            None,
            mode="update",
        )

    input_df = spark.range(50_000).selectExpr(
        "if(id < 3, NULL, 'busy') AS key", "nullif(id, 2) AS at", "array(id) AS more"
    )
    with work_done(spark, tmp_path) as metrics:
        write_input_and_run_job(input_df, tmp_path, start_job)
    assert metrics["rows_shuffled"] < 50
    write_input_and_run_job(input_df.filter("at = 7"), tmp_path, start_job)
    assert results == {
        None: (3, [(0, [0]), (1, [1])], None),
        "busy": (49_998, [(49_998, [49_998]), (49_999, [49_999])], 49_999),
    }


def test_duplicates_are_dropped_before_shuffle_and_across_batches(spark, tmp_path):
    output_rows = []

    def start_job(stream):
        return start(
            deduplicate_by_key(stream, ["id"]),
            str(tmp_path),
            lambda df, _: output_rows.extend(df.collect()),
            None,
        )

    with work_done(spark, tmp_path) as metrics:
        write_input_and_run_job(
            spark.range(50_000).selectExpr("least(id, 2) AS id"), tmp_path, start_job
        )
    write_input_and_run_job(spark.range(4), tmp_path, start_job)
    assert metrics["rows_shuffled"] < 50
    assert sorted(output_rows) == [*zip(range(4))]


@pytest.mark.parametrize("n_lines", [0, 9])
def test_input_without_valid_lines_creates_empty_table(spark, tmp_path, n_lines):
    replay(
        make_raw_lines(spark, [{"order_id": None}] * n_lines),
        lambda lines: start_order_rollup(lines, str(tmp_path)),
    )
    assert read_table(spark, f"{tmp_path}/orders").isEmpty()


def test_ingesting_many_small_files_avoids_one_task_per_file(spark, tmp_path):
    input_dir, n_files = tmp_path / "inbox", 300
    input_dir.mkdir()
    for file_id in range(n_files):
        (input_dir / f"{file_id}.csv").write_text(make_export_csv([{}]))
    with work_done(spark, tmp_path) as metrics:
        query = ingest_exports(spark, str(input_dir), f"{tmp_path}/output")
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.awaitTermination()
    assert metrics["tasks"] < n_files / 3
    assert sorted(
        row.file_id
        for row in read_table(spark, f"{tmp_path}/output/clean_lines").collect()
    ) == [*range(300)]


def test_batch_too_large_to_broadcast_shuffles_each_line_once(
    spark, tmp_path, set_limits, set_options
):
    set_limits(maxBroadcastBytes=1_000)
    set_options({"spark.sql.autoBroadcastJoinThreshold": -1})
    overrides = {
        "line_seq": "id",
        "order_id": "'O' || id % 9000",
        "order_date": "'1/' || (id % 3 + 1) || '/2025'",
    }
    defaults = {name: lit(value) for name, value in DEFAULT_LINE.items()}
    raw_df = spark.range(10_000).withColumns(
        defaults | {name: expr(value) for name, value in overrides.items()}
    )
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    write_parquet(raw_df.filter("id >= 5000"), input_dir / "first")
    start_order_rollup(
        read_parquet_stream(spark, str(input_dir)), output_dir
    ).awaitTermination()
    write_parquet(raw_df.filter("id < 5000"), input_dir / "late")
    with work_done(spark, tmp_path) as metrics:
        start_order_rollup(
            read_parquet_stream(spark, str(input_dir)), output_dir
        ).awaitTermination()
    assert metrics["rows_shuffled"] < 10_100
    assert_same_rows(
        read_table(spark, f"{output_dir}/orders").drop("line_seqs"),
        aggregate_orders(clean_lines(raw_df)),
    )
