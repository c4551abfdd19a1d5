"""Test data builders, and assertions that ignore row order and floating-point rounding."""

import contextlib
import csv
import datetime
import functools
import io
import json
import math
import pathlib
import random
import tempfile
from unittest import mock

import duckdb
import pyarrow as pa

from basketcast.columns import LINE_FIELDS, REQUIRED_HEADERS
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import create_small_df
from basketcast.sources.tables import VersionStore

RAW_SCHEMA = "line_seq bigint, " + ", ".join(f"{name} string" for name in LINE_FIELDS)
ORDER_SCHEMA = (
    "split string, order_id string, customer_id string, employee_id string, route_id string, order_date date, "
    "products array<string>, quantities array<double>"
)
DEFAULT_LINE = dict(
    zip(
        LINE_FIELDS,
        "C1,E1,R1,North,Old Town,05/03/2025,O1,A,Tea,Drink,box,1,1".split(","),
    )
)


def day(day_of_year):
    """Return the date for a 1-based day of the year 2025."""
    return datetime.date(2024, 12, 31) + datetime.timedelta(day_of_year)


def make_raw_lines(spark, overrides):
    """Build a DataFrame with one raw line per dict of overrides, applied to ``DEFAULT_LINE``."""
    rows = [
        {"line_seq": seq, **DEFAULT_LINE, **override}
        for seq, override in enumerate(overrides, start=1)
    ]
    return create_small_df(spark, rows, RAW_SCHEMA)


def random_line_overrides(count, seed):
    """Generate overrides for ``make_raw_lines`` or ``make_export_csv``.

    The data includes multi-line orders, one hot customer key and some invalid values.
    """
    rng = random.Random(seed)
    order_numbers = [rng.randrange(60) for _ in range(count)]
    return [
        {
            "order_id": rng.choices([f"O{order_no}", ""], [20, 1])[0],
            "customer_id": "WALK-IN" if order_no % 3 == 0 else f"C{order_no % 4}",
            "order_date": rng.choices([f"{order_no % 23 + 1}/1/2025", "soon"], [20, 1])[
                0
            ],
            "product_code": rng.choice("ABCDEFG"),
            "quantity": str(rng.randrange(12)),
            "declared_skus": str(rng.randrange(4)),
        }
        for order_no in order_numbers
    ]


def make_export_csv(overrides):
    """Return export CSV text with one line per dict of overrides, applied to ``DEFAULT_LINE``."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            REQUIRED_HEADERS.values(),
            *((DEFAULT_LINE | override).values() for override in overrides),
        ]
    )
    return buffer.getvalue()


def random_orders(count, seed):
    """Generate skewed ``ORDER_SCHEMA`` rows: about half belong to one customer, and many share a date."""
    rng = random.Random(seed)
    sizes = [rng.choice([1, 1, 2, 3, 12]) for _ in range(count)]
    return [
        {
            "split": rng.choice(["train", "train", "val"]),
            "order_id": f"O{order_no}",
            "customer_id": rng.choice(["WALK-IN", f"C{rng.randrange(5)}"]),
            "employee_id": rng.choice(["E1", "E2"]),
            "route_id": rng.choice(["R1", "UNKNOWN"]),
            "order_date": day(rng.choice([7, rng.randrange(1, 60)])),
            "products": rng.choices(["A", "B", "C", "a", "UNKNOWN"], k=size),
            "quantities": [float(rng.randrange(1, 9)) for _ in range(size)],
        }
        for order_no, size in enumerate(sizes)
    ]


def make_vocabulary(spark, *codes):
    """Build a vocabulary that indexes the product codes from 2, after ``<PAD>`` and ``<UNK>``."""
    rows = [
        {"product_code": code, "product_no": i}
        for i, code in enumerate(["<PAD>", "<UNK>", *codes])
    ]
    return Vocabulary(
        create_small_df(spark, rows, "product_code string, product_no bigint")
    )


def write_parquet(df, path):
    """Write a DataFrame as plain Parquet and return the path."""
    df.write.parquet(str(path))
    return str(path)


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def interrupt_before_commit(path):
    """Return a patch that interrupts a job after it writes the table at ``path`` but before it commits."""
    original_finish = VersionStore.finish

    def finish_or_raise(store, *args):
        if store.path == path:
            raise InterruptedError("made-up stop")
        original_finish(store, *args)

    return mock.patch.object(VersionStore, "finish", finish_or_raise)


@contextlib.contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files in ``folders`` so that any attempt to read them fails."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in pathlib.Path(folder).glob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


@contextlib.contextmanager
def work_done(spark, tmp_path):
    """Yield a dict that is filled on exit with the block's task count, input and shuffle metrics from the event log."""
    log_dir = pathlib.Path(tempfile.mkdtemp(dir=tmp_path))
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = {}
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics["tasks"] = len(tasks)
    metrics["bytes_shuffled"] = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics["rows_read"] = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics["rows_shuffled"] = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def popularity_baseline_hit_rate(samples, split):
    """Return the fraction of the split's labels that are among the five most frequent training labels."""
    top_labels = samples.label_no[samples.split == "train"].value_counts().index[:5]
    return samples.label_no[samples.split == split].isin(top_labels).mean()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


@functools.cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for file in pathlib.Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    return pa.table(_connect_duckdb(data_dir).sql(sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual.schema) == _get_column_types(expected.schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts contain the same rows, ignoring order and rounding."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert left.keys() == right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, _row_sort_key(left)


def _get_column_types(schema):
    def format_type(data_type):
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in schema]


def _row_sort_key(row):
    return [
        repr(value)
        for _, value in sorted(row.items())
        if not isinstance(value, float | list)
    ]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
