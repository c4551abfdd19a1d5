"""Tests for retraining a stored model on new products and promoting it only if it performs better."""

import numpy as np
import pyarrow as pa
import pytest

from basketcast import DataSettings, TrainSettings
from basketcast.models.bundle import Bundle
from basketcast.models.heads import PredictionHeads
from basketcast.models.partial_sums import matrix_to_lists
from basketcast.plans.preparation import prepare_sequences
from basketcast.plans.retraining import retrain_bundle
from basketcast.plans.training import train_model
from basketcast.session import create_small_df
from basketcast.sources.tables import get_table_fingerprint, read_table
from tests.support import (
    ORDER_SCHEMA,
    day,
    collect_dicts,
    write_parquet,
    make_vocabulary,
)

DATA_SETTINGS = DataSettings(history_len=3, slots=2)


def make_cyclic_orders(spark, n_products, splits=("train", "train", "val")):
    """Create weekly orders in which each customer cycles through the products in a fixed order."""
    orders = [
        {
            "split": splits[week // 10],
            **dict.fromkeys(["order_id", "employee_id", "route_id"], "any"),
            "customer_id": f"C{customer}",
            "order_date": day(1 + 7 * week),
            "products": [f"P{(customer + week) % n_products}"],
            "quantities": [1.0 + week % 3],
        }
        for customer in range(60)
        for week in range(10 * len(splits))
    ]
    return create_small_df(spark, orders, ORDER_SCHEMA)


@pytest.fixture(scope="module")
def former(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("former"))
    prepare_sequences(
        spark,
        write_parquet(make_cyclic_orders(spark, 20), f"{output_dir}/input"),
        output_dir,
        DATA_SETTINGS,
    )
    paths = (f"{output_dir}/{name}" for name in ("sequences", "vocabulary", "scaler"))
    return train_model(
        spark, *paths, output_dir, TrainSettings(max_epochs=3), DATA_SETTINGS
    ).bundle


@pytest.fixture
def in_use(spark, former, tmp_path):
    former.save(spark, f"{tmp_path}/in_use")
    return f"{tmp_path}/in_use"


def test_unknown_token_probability_is_redistributed_to_new_products():
    rng = np.random.default_rng(1)
    heads = PredictionHeads(n_products=4, n_context=3, n_habits=1, n_sizes=2)
    weights = rng.normal(size=heads.n_weights)
    feature_dims = {"context": 3, "habits": 1, "sizes": 2}
    columns = {
        name: matrix_to_lists(rng.normal(size=(5, dim)))
        for name, dim in feature_dims.items()
    }
    batch = pa.record_batch(columns | {"seen": [[2]] * 5})
    expanded_weights = heads.grown(weights, np.log([0.1, 0.1, 0.2, 0.2, 0.3, 0.1]))

    outputs = heads.predict(weights, batch), PredictionHeads(6, 3, 1, 2).predict(
        expanded_weights, batch
    )

    probs_before, probs_after = (
        np.exp(logits) / np.exp(logits).sum(1, keepdims=True) for logits, _ in outputs
    )
    assert probs_after[:, [0, 2, 3]] == pytest.approx(probs_before[:, [0, 2, 3]])
    assert probs_after[:, [1, 4, 5]] == pytest.approx(
        probs_before[:, [1]] * [0.2, 0.6, 0.2]
    )
    assert np.array_equal(outputs[0][1], outputs[1][1])


def test_promotes_model_that_learns_new_products(spark, former, in_use, tmp_path):
    orders_path = write_parquet(make_cyclic_orders(spark, 30), tmp_path / "orders")

    val_metrics = (
        retrain_bundle(spark, in_use, orders_path, str(tmp_path))
        .filter("split = 'val'")
        .first()
    )

    promoted = Bundle.load(spark, in_use)
    assert (val_metrics.n_samples, val_metrics.n_new_labels, val_metrics.promoted) == (
        420,
        140,
        True,
    )
    assert val_metrics.retrained_top5 > 0.9 > val_metrics.former_top5
    assert set(former.vocabulary.table.collect()) < set(
        promoted.vocabulary.table.collect()
    )
    assert (promoted.scaler.statistics, promoted.settings) == (
        former.scaler.statistics,
        DATA_SETTINGS,
    )

    def get_top5_hits(bundle):
        code_to_index = dict(bundle.vocabulary.table.collect())
        sequences_df = read_table(spark, f"{tmp_path}/sequences")
        rows = collect_dicts(bundle.predict(sequences_df.filter("split = 'val'")))
        hit_rows = (
            row
            for row in rows
            if code_to_index.get(row["target_products"][0]) in row["top_products"][:5]
        )
        return {(row["customer_id"], row["seq_no"]) for row in hit_rows}

    hits_before = get_top5_hits(former)
    hits_after = get_top5_hits(promoted)
    assert (val_metrics.n_won, val_metrics.n_lost) == (
        len(hits_after - hits_before),
        len(hits_before - hits_after),
    )


@pytest.mark.parametrize("split, verdicts", [("train", [False]), ("val", [])])
def test_keeps_current_model_when_train_or_val_split_is_missing(
    spark, in_use, tmp_path, split, verdicts
):
    fingerprint = get_table_fingerprint(spark, in_use)
    orders_path = write_parquet(
        make_cyclic_orders(spark, 30, [split]), tmp_path / "orders"
    )
    assert [
        row.promoted
        for row in retrain_bundle(spark, in_use, orders_path, str(tmp_path)).collect()
    ] == verdicts
    assert get_table_fingerprint(spark, in_use) == fingerprint


def test_rejects_vocabulary_that_reindexes_products(spark, in_use, tmp_path):
    reindexed_path = write_parquet(
        make_vocabulary(spark, *(f"P{i}" for i in range(30))).table,
        tmp_path / "vocabulary",
    )
    with pytest.raises(ValueError, match="must keep the numbers"):
        train_model(
            spark,
            reindexed_path,
            reindexed_path,
            None,
            str(tmp_path),
            bundle_path=in_use,
        )
