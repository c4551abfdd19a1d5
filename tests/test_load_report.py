"""Tests that the load report matches the standalone profiles without extra passes over the data."""

from unittest import mock

import pytest
from pyspark.sql import Observation

from basketcast import DataSettings
from basketcast.operators.cleaning import cleaning_audit
from basketcast.operators.orders import order_profile
from basketcast.operators.splitting import clean_and_split, split_profile
from basketcast.plans import load_report
from basketcast.plans.preparation import PreparedTables, prepare_orders
from basketcast.session import materialize
from tests.support import (
    assert_same_rows,
    random_line_overrides,
    make_raw_lines,
    write_parquet,
)

LINES = [
    *random_line_overrides(90, seed=5),
    {"customer_id": "never has an id", "order_id": "N/A", "order_date": "2/1/2025"},
]


def prepare_orders_and_report(spark, raw_df, tmp_path):
    orders = prepare_orders(
        spark, write_parquet(raw_df, tmp_path / "lines"), str(tmp_path)
    )
    return orders, PreparedTables(spark, str(tmp_path)).load_report.read()


def test_observed_metrics_match_profiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load_report, "cleaning_audit", None)
    raw_df = make_raw_lines(spark, LINES)
    orders, report = prepare_orders_and_report(spark, raw_df, tmp_path)
    for expected in (
        split_profile(clean_and_split(raw_df)),
        order_profile(orders),
        cleaning_audit(raw_df),
    ):
        assert_same_rows(report.select(*expected.columns).distinct(), expected)


@pytest.mark.parametrize("n_lines", [0, 5])
def test_report_for_load_with_no_orders(spark, tmp_path, n_lines):
    _, report = prepare_orders_and_report(
        spark, make_raw_lines(spark, [{"order_id": None}] * n_lines), tmp_path
    )
    assert report.select("n_customers", "n_orders", "n_kept").collect() == [
        (1, 0, 5)
    ] * min(n_lines, 3)


def test_metrics_double_counted_by_task_retries_are_recomputed(spark):
    raw_df = make_raw_lines(spark, LINES)
    load = load_report.ObservedLoad(raw_df, DataSettings())
    original_get = Observation.get.fget
    orders = materialize(load.orders(), "orders")

    def get_double_counted_metrics(observation):
        metrics = original_get(observation)
        return (
            {name: 2 * value for name, value in metrics.items()}
            if "n_loaded" in metrics
            else metrics
        )

    with mock.patch.object(Observation, "get", property(get_double_counted_metrics)):
        report = load.report(orders)
        expected = cleaning_audit(raw_df)
    assert_same_rows(report.select(*expected.columns).distinct(), expected)
