"""Tests for attention network scoring and forecasting against a single-sample reference implementation."""

import collections
import datetime
import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketcast.models.network import Network
from basketcast.models.partial_sums import FAN_IN, TreeAggregator
from basketcast.queries import models
from basketcast.queries.data_folder import load
from basketcast.queries.exports_sql import MERGE_EXPORTS_INTO_ORDERS
from basketcast.queries.samples_sql import ENCODE_FIXED_SHAPE_SAMPLES
from basketcast.queries.sequences_sql import LATEST_CUSTOMER_HISTORIES
from tests.support import assert_same_rows, run_sql, make_vocabulary


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def softmax(x):
    return np.exp(x) / np.exp(x).sum()


class ReferenceAttentionNetwork:
    """NumPy reference implementation of the attention network's forward pass for a single history."""

    def __init__(self, rows):
        layers = collections.defaultdict(list)
        for row in sorted(rows, key=lambda row: row["row_no"]):
            layers[row["layer_name"]].append([*row["weights"], row["bias"]])
        self.layers = {name: np.array(layer) for name, layer in layers.items()}

    def layer(self, name, x):
        return self.layers[name] @ np.append(x, 1) if name in self.layers else x

    def block(self, name, x):
        hidden = self.layer(f"{name}.fc1", x)
        out = self.layer(f"{name}.fc2", np.where(hidden > 0, hidden, np.expm1(hidden)))
        pre_norm = out * sigmoid(self.layer(f"{name}.gate", out)) + self.layer(
            f"{name}.skip", x
        )
        scale, shift = self.layers[f"{name}.norm"].T
        return (pre_norm - pre_norm.mean()) / math.sqrt(
            pre_norm.var() + 1e-5
        ) * scale + shift

    def __call__(self, baskets, total_quantities):
        hidden = np.zeros(128)
        cell = np.zeros(128)
        states = []
        for basket, total_qty in zip(baskets, np.float32(total_quantities)):
            basket_vec = self.block(
                "basket", self.layers["embedding"][basket[:10], :-1].sum(0) / 10
            )
            qty_vec = self.block("amount", self.layer("encoder", float(total_qty)))
            lstm_input = softmax(self.layer("mix", [basket_vec, qty_vec])) @ [
                basket_vec,
                qty_vec,
            ]
            gates = (
                self.layer("lstm.input", lstm_input) + self.layer("lstm.state", hidden)
            ).reshape(4, -1)
            cell = sigmoid(gates[1]) * cell + sigmoid(gates[0]) * np.tanh(gates[2])
            hidden = sigmoid(gates[3]) * np.tanh(cell)
            states.append(hidden)
        query, key, value = (
            np.array(
                [self.layer(f"attention.{name}", state) for state in states]
            ).reshape(-1, 4, 32)
            for name in ("query", "key", "value")
        )
        heads = [
            softmax(key[:, i] @ query[-1, i] / math.sqrt(32)) @ value[:, i]
            for i in range(4)
        ]
        context = self.block(
            "fuse",
            np.append(hidden, self.block("enrich", self.layer("attention.out", heads))),
        )
        logits, *estimates = (
            self.layer(f"{name}.out", self.layer(f"{name}.hidden", context).clip(0))
            for name in ("products", "skus", "qty", "days")
        )
        return logits.tolist(), *(
            max(float(estimate[0]), 0.0) for estimate in estimates
        )


@pytest.fixture(scope="module")
def by_hand(tiny_data):
    return ReferenceAttentionNetwork(
        run_sql(tiny_data, "FROM network_weights").to_pylist()
    )


def test_scores_and_metrics_match_reference(spark, tiny_data, by_hand):
    samples = run_sql(tiny_data, ENCODE_FIXED_SHAPE_SAMPLES).to_pylist()
    outputs = [
        by_hand(sample["hist_products"], sample["hist_total_qty"]) for sample in samples
    ]
    scored_df = models.score_with_stored_network(spark, tiny_data)
    expected = [
        dict(zip(scored_df.columns, (sample["sample_id"], *output)))
        for sample, output in zip(samples, outputs)
    ]
    assert_same_rows(scored_df, expected)

    metrics_by_split = collections.defaultdict(list)
    for sample, (logits, skus, qty, days) in zip(samples, outputs):
        qty_error = abs(qty - sample["target_total_qty"])
        losses = [
            -math.log(softmax(logits)[sample["label_no"]]),
            qty_error**2 / 2 if qty_error <= 1 else qty_error - 0.5,
            (skus - sample["target_num_skus"]) ** 2,
            (days - sample["days_until_next"]) ** 2,
        ]
        rank = (
            np.argsort(np.negative(logits), stable=True)
            .tolist()
            .index(sample["label_no"])
        )
        metrics_by_split[sample["split"]].append(
            [*losses, np.dot(losses, [5, 2, 1, 0.5]), rank < 5, rank < 10]
        )
    metric_names = "n_samples product_loss quantity_loss skus_loss days_loss total_loss hit_rate_5 hit_rate_10".split()
    report_df = models.evaluate_stored_network(spark, tiny_data)
    assert report_df.columns == ["split", *metric_names]
    actual = {split: values for split, *values in report_df.collect()}
    assert actual == {
        split: pytest.approx([len(rows), *np.mean(rows, 0)])
        for split, rows in metrics_by_split.items()
    }


def test_forecasts_and_route_demand_match_reference(spark, tiny_data, by_hand):
    codes = run_sql(tiny_data, "FROM product_vocab ORDER BY product_no")[
        "product_code"
    ].to_pylist()
    code_to_index = {code: i for i, code in enumerate(codes)}
    sku_stats, qty_stats = run_sql(
        tiny_data, "FROM scaler_state ORDER BY measure_name"
    ).to_pylist()
    forecasts = []
    demand = collections.defaultdict(lambda: np.zeros(3))
    for history in run_sql(tiny_data, LATEST_CUSTOMER_HISTORIES).to_pylist():
        baskets = [
            [code_to_index.get(code, 1) for code in basket]
            for basket in history["hist_products"]
        ]
        logits, skus, qty, days = by_hand(baskets, history["hist_total_qty"])
        expected_date = history["last_hist_date"] + datetime.timedelta(
            math.floor(math.expm1(days) + 0.5)
        )
        forecast = {
            "customer_id": history["customer_id"],
            "last_hist_date": history["last_hist_date"],
            "top_products": [codes[i] for i in np.argsort(logits)[:-6:-1]],
            "num_skus": skus * sku_stats["std_value"] + sku_stats["mean_value"],
            "total_qty": qty * qty_stats["std_value"] + qty_stats["mean_value"],
            "wait_days": math.expm1(days),
            "expected_date": expected_date,
        }
        forecasts.append(forecast)
        week_start = expected_date - datetime.timedelta(expected_date.weekday())
        demand[history["route_id"], week_start] += [
            1,
            forecast["num_skus"],
            forecast["total_qty"],
        ]

    assert_same_rows(models.forecast_next_orders(spark, tiny_data), forecasts)
    actual = {
        row[:2]: list(row[2:])
        for row in models.route_demand_forecast(spark, tiny_data).collect()
    }
    assert actual == {key: pytest.approx(sums.tolist()) for key, sums in demand.items()}


def test_rejects_invalid_networks(spark, tiny_data, set_limits):
    weights_df = load(spark, tiny_data, "network_weights")
    with pytest.raises(
        ValueError, match="knows 245 products but the vocabulary lists 3"
    ):
        Network.from_table(weights_df).predict(
            load(spark, tiny_data, "stored_sequences"), make_vocabulary(spark, "A")
        )
    with pytest.raises(ValueError, match="wrong shape: mix"):
        Network.from_table(weights_df.filter(col("layer_name") != "mix"))
    set_limits(maxModelWeights=1_000)
    with pytest.raises(ValueError, match="maxModelWeights"):
        Network.from_table(weights_df)


def test_tree_aggregator_merges_many_partitions_on_executors(spark):
    def compute_partial_sums(batches):
        return (
            [np.array(len(batch)), np.bincount(batch["id"].to_numpy() % 2, minlength=2)]
            for batch in batches
        )

    count, parity_counts = TreeAggregator(
        spark.range(25, numPartitions=FAN_IN + 3)
    ).total(compute_partial_sums)
    assert (count, parity_counts.tolist()) == (25, [13, 12])
    assert TreeAggregator(spark.range(0)).total(compute_partial_sums) is None


def test_large_sums_are_collected_to_driver_as_one_row(spark):
    df = spark.range(4, numPartitions=4)
    with mock.patch.object(
        type(df), "toArrow", autospec=True, side_effect=type(df).toArrow
    ) as to_arrow_spy:
        (total,) = TreeAggregator(df).total(
            lambda batches: ([np.ones(3)] for _ in batches), large=True
        )
    assert (total.tolist(), to_arrow_spy.call_args.args[0].count()) == ([4, 4, 4], 1)


def test_forecasts_are_compared_with_actual_next_orders(spark, data):
    results = {
        row.customer_id: row
        for row in models.check_forecasts_against_new_orders(spark, data).collect()
    }
    known_codes = set(run_sql(data, "FROM product_vocab")["product_code"].to_pylist())
    old_orders = collections.defaultdict(list)
    new_orders = collections.defaultdict(list)
    sorted_orders_sql = f"FROM ({MERGE_EXPORTS_INTO_ORDERS}) ORDER BY order_date, order_id, employee_id, route_id"
    for order in run_sql(data, sorted_orders_sql).to_pylist():
        (new_orders if order["change_kind"] == "inserted" else old_orders)[
            order["customer_id"]
        ].append(order)

    assert results.keys() == {
        customer for customer, orders in old_orders.items() if len(orders) >= 15
    }
    assert {row.is_hit for row in results.values()} == {True, False, None}
    for customer, row in results.items():
        assert row.last_hist_date == old_orders[customer][-1]["order_date"]
        expected = [None] * 6
        if next_order := next(
            (
                order
                for order in new_orders[customer]
                if order["order_date"] >= row.last_hist_date
            ),
            None,
        ):
            first_product = (
                next_order["products"][0]
                if next_order["products"][0] in known_codes
                else "<UNK>"
            )
            expected = [
                next_order[name]
                for name in ("order_id", "order_date", "num_skus", "total_qty")
            ]
            expected += [
                first_product in row.top_products,
                (next_order["order_date"] - row.expected_date).days,
            ]
        assert list(row[7:]) == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        ]
