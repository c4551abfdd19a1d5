"""Tests for sequences and latest histories against a pure-Python reference implementation."""

import itertools
import math

import pytest
from pyspark.sql.functions import col, concat, transform

from basketcast import DataSettings
from basketcast.columns import MEASURES, ORDER_SORT
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.samples import samples_from_orders, to_fixed_shape
from basketcast.operators.scaling import Scaler, fit_scaler
from basketcast.operators.sequences import (
    build_sequences,
    latest_histories,
    rebuild_sequences,
)
from basketcast.operators.vocabulary import extract_order_codes, extract_sequence_codes
from basketcast.session import create_small_df
from tests.support import (
    ORDER_SCHEMA,
    assert_same_rows,
    day,
    random_orders,
    make_vocabulary,
)

ORDERS = random_orders(150, seed=3)
SCALER = Scaler({"num_skus": (2.0, 3.0), "total_qty": (10.0, 7.0)})


@pytest.fixture
def orders(spark):
    return create_small_df(spark, ORDERS, ORDER_SCHEMA)


def iter_series(*key_cols):
    sorted_orders = sorted(
        ORDERS,
        key=lambda order: [order[name] for name in (*key_cols, *ORDER_SORT, "split")],
    )
    for key, series in itertools.groupby(
        sorted_orders, lambda order: {name: order[name] for name in key_cols}
    ):
        yield key, list(series)


def describe(history):
    gaps = [
        (later["order_date"] - earlier["order_date"]).days
        for earlier, later in itertools.pairwise(history)
    ]
    return {
        "employee_id": history[0]["employee_id"],
        "route_id": history[0]["route_id"],
        "hist_products": [order["products"] for order in history],
        "hist_quantities": [order["quantities"] for order in history],
        "hist_total_qty": [
            (sum(order["quantities"]) - 10) / (7 + 1e-8) for order in history
        ],
        "hist_num_skus": [
            (len(order["products"]) - 2) / (3 + 1e-8) for order in history
        ],
        "hist_days_between": [math.log1p(gap) for gap in [0, *gaps]],
        "last_hist_date": history[-1]["order_date"],
    }


def expected_sequences(history_len):
    for key, series in iter_series("split", "customer_id"):
        for start in range(len(series) - history_len):
            features = describe(series[start : start + history_len + 1])
            target = {
                f"target_{name}": features[f"hist_{name}"][-1]
                for name in ("products", "quantities", *MEASURES)
            }
            target |= {
                "days_until_next": features["hist_days_between"][-1],
                "target_date": features["last_hist_date"],
            }
            yield key | {"seq_no": start} | describe(
                series[start : start + history_len]
            ) | target


@pytest.mark.parametrize(
    ("length", "slice_rows"), [(1, 1_000), (4, 1_000), (4, 5), (15, 5), (200, 1_000)]
)
def test_sequences_are_sliding_windows_over_orders(
    orders, set_limits, length, slice_rows
):
    set_limits(minSliceRows=slice_rows)
    assert_same_rows(
        build_sequences(orders, SCALER, length), list(expected_sequences(length))
    )


@pytest.mark.parametrize("slice_rows", [5, 1_000])
def test_rebuild_returns_only_sequences_from_first_changed_date(
    orders, set_limits, slice_rows
):
    set_limits(minSliceRows=slice_rows)
    changed_df = orders.filter(
        (col("customer_id") == "WALK-IN") & (col("order_date") >= day(30))
    )
    customer_sequences = [
        row for row in expected_sequences(4) if row["customer_id"] == "WALK-IN"
    ]
    affected_sequences = [
        row for row in customer_sequences if row["target_date"] >= day(30)
    ]
    assert affected_sequences
    assert_same_rows(
        rebuild_sequences(orders, changed_df, SCALER, 4), affected_sequences
    )


def test_latest_histories_use_most_recent_orders_across_splits(orders):
    expected = [
        key | describe(series[-15:])
        for key, series in iter_series("customer_id")
        if len(series) >= 15
    ]
    assert 1 < len(expected) < 6
    assert_same_rows(latest_histories(orders, SCALER), expected)


def test_codes_and_samples_from_orders_match_those_from_sequences(spark, orders):
    orders = orders.withColumn(
        "products", transform("products", lambda code: concat(code, col("customer_id")))
    )
    sequences_df = build_sequences(orders, SCALER, 10)
    vocabulary = make_vocabulary(spark, "AWALK-IN", "BC1")
    assert_same_rows(
        extract_order_codes(orders, 10), extract_sequence_codes(sequences_df)
    )
    samples_df = samples_from_orders(
        orders, SCALER, vocabulary, DataSettings(history_len=10, slots=3)
    )
    assert_same_rows(samples_df, to_fixed_shape(sequences_df, vocabulary, slots=3))


@pytest.mark.parametrize(("n_orders", "mean_lines"), [(0, 0.0), (1, 2.0)])
def test_scaler_uses_defaults_for_undefined_statistics(spark, n_orders, mean_lines):
    order = ORDERS[0] | {
        "split": "train",
        "products": ["A", "A"],
        "quantities": [1.0, 1.0],
    }
    orders_df = create_small_df(
        spark, [order] * n_orders + [order | {"split": "val"}], ORDER_SCHEMA
    )
    scaler = Scaler.from_table(fit_scaler(with_basket_measures(orders_df)))
    assert scaler.statistics == {
        "num_skus": (mean_lines, 1.0),
        "total_qty": (mean_lines, 1.0),
    }
