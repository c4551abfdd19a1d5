"""Tests that the retraining backtest reports exact sample counts, beats the baseline and has no look-ahead leakage."""

import datetime
from unittest import mock

import pytest

from basketcast import DataSettings
from basketcast.models import linear
from basketcast.models.bundle import Bundle
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences, rescale_sequences
from basketcast.plans.backtest import backtest_retraining
from basketcast.queries import models
from basketcast.queries.models_sql import QUARTERLY_SAMPLE_COUNTS
from basketcast.session import create_small_df
from tests.support import (
    ORDER_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    random_orders,
    write_parquet,
)


def test_quarterly_backtest_matches_sql_counts_and_beats_baseline(spark, data):
    report = models.backtest_quarterly_retraining(spark, data)
    assert_matches_sql(
        report.drop("total_loss", "hit_rate_5", "hit_rate_10"),
        data,
        QUARTERLY_SAMPLE_COUNTS,
    )
    quarters_with_enough_data = report.filter("n_train >= 1000").collect()
    assert quarters_with_enough_data and all(
        row.hit_rate_10 >= row.hit_rate_5 >= row.baseline_rate_5 + 0.1
        for row in quarters_with_enough_data
    )


def test_held_out_period_does_not_leak_into_training(spark, tmp_path):
    february = datetime.date(2025, 2, 1)
    rows = random_orders(120, seed=3)
    bundles = []
    overrides = {"products": ["unseen"], "quantities": [1e6]}
    for name, orders in (
        ("a", rows),
        (
            "b",
            [row | overrides if row["order_date"] >= february else row for row in rows],
        ),
    ):
        path = write_parquet(
            create_small_df(spark, orders, ORDER_SCHEMA), tmp_path / name / "orders"
        )
        report = backtest_retraining(
            spark,
            path,
            f"{tmp_path}/{name}",
            "month",
            settings=DataSettings(history_len=3),
        )
        bundles.append(Bundle.load(spark, f"{tmp_path}/{name}/bundles/{february}"))
    (month,) = report.collect()
    assert (month.month_start, month.n_unknown_labels) == (february, month.n_test)
    assert_same_rows(bundles[0].vocabulary.table, bundles[1].vocabulary.table)
    assert bundles[0].scaler.statistics["total_qty"] == pytest.approx(
        bundles[1].scaler.statistics["total_qty"]
    )
    assert bundles[0].model.chooser.habit_weights == pytest.approx(
        bundles[1].model.chooser.habit_weights
    )
    assert bundles[0].model.ranges["pred_total_qty"] == pytest.approx(
        bundles[1].model.ranges["pred_total_qty"]
    )


def test_rescaling_matches_building_sequences_with_new_scaler(spark):
    orders = create_small_df(spark, random_orders(60, seed=3), ORDER_SCHEMA)
    scaler = Scaler({"num_skus": (2.0, 3.0), "total_qty": (5.0, 7.0)})
    rescaled = rescale_sequences(build_sequences(orders, Scaler.unfitted(), 3), scaler)
    assert_same_rows(rescaled, build_sequences(orders, scaler, 3))


def test_period_features_are_materialized_only_as_training_blocks(spark, tmp_path):
    path = write_parquet(
        create_small_df(spark, random_orders(120, seed=3), ORDER_SCHEMA),
        tmp_path / "orders",
    )
    with mock.patch.object(
        linear, "materialize", wraps=linear.materialize
    ) as materialize_spy:
        backtest_retraining(
            spark, path, str(tmp_path), "month", settings=DataSettings(history_len=3)
        )
    assert [call.args[0].columns for call in materialize_spy.call_args_list] == [
        ["block", "outline"]
    ]
