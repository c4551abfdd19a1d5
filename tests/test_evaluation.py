"""Tests for losses, ranks and early stopping against hand-computed values and reference implementations."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from basketcast.columns import PREDICTION_TO_TARGET
from basketcast.models.heads import PredictionHeads
from basketcast.models.partial_sums import matrix_to_lists
from basketcast.operators import evaluation, predictions
from basketcast.operators.run_history import (
    METRICS,
    collect_metric_lists,
    select_best_epochs,
)
from basketcast.operators.scaling import Scaler
from basketcast.session import create_small_df
from basketcast.sources.tables import VersionedTable
from tests.support import assert_same_rows, make_vocabulary

NUMERIC_COLUMNS = [*PREDICTION_TO_TARGET, *PREDICTION_TO_TARGET.values()]
PREDICTION_SCHEMA = (
    "sample_id bigint, model_name string, split string, customer_id string, seq_no bigint, "
    "logits array<float>, label_no bigint, "
    + ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)
)
LOG_SCHEMA = "run_id bigint, epoch_no int, " + ", ".join(
    f"{name} double" for name in METRICS
)

# Each case is (logits, label, predictions then targets for SKU count, quantity and days).
# They cover a typical sample, tied logits and a logit large enough to overflow exp().
CASES = [
    ([0, 0, 2, 1], 2, [1, 0, 1, 0, 0.5, 1]),
    ([0, 0, 1, 1], 3, [0, 0, 2, -1, -3, 0]),
    ([1000, 0, 0, 0], 2, [2, 1, 0, 0, 0, 1]),
]


def make_predictions_df(spark, cases):
    defaults = {"model_name": "m", "split": "val", "customer_id": "C1"}
    rows = [
        {
            "sample_id": i,
            "seq_no": i,
            "logits": logits,
            "label_no": label,
            **defaults,
            **dict(zip(NUMERIC_COLUMNS, values)),
        }
        for i, (logits, label, values) in enumerate(cases)
    ]
    return create_small_df(spark, rows, PREDICTION_SCHEMA)


def test_losses_and_ranks(spark):
    evaluated_df = evaluation.judge(make_predictions_df(spark, CASES))
    actual = (
        evaluated_df.orderBy("sample_id")
        .select("label_rank", "product_loss", "quantity_loss", "total_loss")
        .collect()
    )
    expected = [
        (1, 0.493812, 0.125, 3.719059),
        (2, 1.006409, 2.5, 13.032044),
        (3, 1000, 0.5, 5005.5),
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-6)
    assert evaluation.summarize_metrics(
        evaluated_df
    ).first().total_loss == pytest.approx(1674.083701)


def test_partial_last_batch_has_same_weight_as_full_batch(spark):
    df = make_predictions_df(spark, CASES)
    scores = df.select("sample_id", "model_name", "logits", *PREDICTION_TO_TARGET)
    sequences = df.drop(*scores.columns[1:]).withColumn(
        "target_products", array(col("label_no").cast("string"))
    )
    evaluated_df = evaluation.evaluate_logged_predictions(
        scores.union(scores), sequences, make_vocabulary(spark, "2", "3")
    )
    report = evaluation.batch_report(evaluated_df, batch_size=2).first()
    assert (report.n_samples, report.n_batches, report.batch_mean_loss) == (
        3,
        2,
        pytest.approx(2506.937776),
    )


def test_training_metrics_match_evaluation_metrics(spark):
    rng = np.random.default_rng(0)
    logits = rng.integers(-3, 3, (60, 20))
    labels = rng.integers(0, 20, 60)
    numeric_values = rng.normal(0, 2, (60, 6))
    df = make_predictions_df(
        spark, zip(logits.tolist(), labels.tolist(), numeric_values.tolist())
    )
    summary = evaluation.summarize_metrics(evaluation.judge(df)).first()
    columns = {
        "context": logits,
        "seen": logits[:, :0],
        "habits": logits[:, :0],
        "sizes": numeric_values[:, :3],
    }
    columns = {name: matrix_to_lists(values) for name, values in columns.items()}
    batch = pa.record_batch(
        columns
        | {"label_no": labels, "targets": matrix_to_lists(numeric_values[:, 3:])}
    )
    identity_weights = np.concatenate([np.eye(20, 21), [[1, 0]] * 3], axis=None)
    totals = PredictionHeads(n_products=20, n_context=20, n_habits=0, n_sizes=1).tally(
        identity_weights, batch
    )
    assert totals[1:] / totals[0] == pytest.approx(
        [summary.total_loss, summary.hit_rate_5, summary.hit_rate_10]
    )


def test_top_k_breaks_ties_by_lower_product_number(spark):
    rng = random.Random(2)
    all_logits = [
        rng.choices([-1000.0, -0.0, 0.0, 0.5, 3.0], k=rng.choice([0, 1, 4, 30]))
        for _ in range(60)
    ]
    ranked_df = predictions.with_top_k(
        make_predictions_df(spark, [(logits, 0, []) for logits in all_logits]), 10
    )
    expected = [
        sorted(range(len(logits)), key=lambda i: (-logits[i], i))[:10]
        for logits in all_logits
    ]
    assert [
        row.top_products for row in ranked_df.orderBy("sample_id").collect()
    ] == expected


def test_invalid_and_duplicate_predictions_are_dropped(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    invalid_cases = [
        (None, 0, [0, 0, 0]),
        *(([1, x], 0, [0, 0, 0]) for x in invalid_values),
        *(([1, 2], 0, [0, x, 0]) for x in invalid_values),
    ]
    scores = make_predictions_df(spark, [([0, 1, 2], 0, [0, 0, 0]), *invalid_cases])
    top_df = predictions.top_products(scores.union(scores), make_vocabulary(spark))
    assert sorted(row[2:] for row in top_df.collect()) == [
        (1, 2, "<UNK>", 2),
        (2, 1, "<UNK>", 1),
        (3, 0, "<PAD>", 0),
    ]


def test_unscaled_estimates_are_non_negative(spark):
    scores = make_predictions_df(
        spark, [([], 0, [1, -1, math.log1p(6)]), ([], 0, [-9, -9, -9])]
    )
    unscaled_df = predictions.with_unscaled_estimates(
        scores, Scaler({"num_skus": (3.0, 2.0), "total_qty": (30.0, 10.0)})
    )
    actual = (
        unscaled_df.orderBy("sample_id")
        .select("num_skus", "total_qty", "wait_days")
        .collect()
    )
    assert actual == [(5, 20, pytest.approx(6)), (0, 0, 0)]


def reference_early_stopping(rates, patience):
    best_epoch, best_rate, stale_epochs = None, 0.0, 0
    for epoch, rate in rates.items():
        best_epoch, best_rate, stale_epochs = (
            (epoch, rate, 0)
            if rate is not None and rate > best_rate
            else (best_epoch, best_rate, stale_epochs + 1)
        )
        if stale_epochs == patience:
            break
    return (
        best_epoch,
        best_rate,
        best_epoch and float(best_epoch),
        epoch,
        stale_epochs == patience,
    )


@pytest.mark.parametrize(("patience", "slice_rows"), [(1, 10_000), (2, 10_000), (4, 3)])
def test_early_stopping_matches_reference_implementation(
    spark, set_limits, patience, slice_rows
):
    set_limits(minSliceRows=slice_rows)
    rng = random.Random(patience)
    runs = [
        dict(enumerate([0, 0.3, 0.3, 0.4, 0.35, 0.4, 0.9], start=1)),
        dict.fromkeys(range(1, 9), 0.0),
    ]
    for _ in range(60):
        epochs = sorted(rng.sample(range(1, 90), rng.randrange(1, 50)))
        runs.append(
            {
                epoch: rng.choice([None, math.nan, 0.0, *[epoch // 3 / 30] * 6])
                for epoch in epochs
            }
        )
    rows = [
        {"run_id": run_id, "epoch_no": epoch, "val_top5": rate, "val_loss": epoch}
        for run_id, rates in enumerate(runs)
        for epoch, rate in rates.items()
    ]
    best_epochs = select_best_epochs(
        create_small_df(spark, rows + rows[::3], LOG_SCHEMA), patience
    )
    assert sorted(best_epochs.collect()) == [
        (run_id, *reference_early_stopping(rates, patience))
        for run_id, rates in enumerate(runs)
    ]


def test_metric_history_round_trips_through_json(spark, tmp_path):
    values = [None, math.nan, math.inf, 0.1 + 0.2, 5e-324]
    rows = [
        {"run_id": 1, "epoch_no": epoch, "val_loss": value}
        for epoch, value in enumerate(values, start=1)
    ]
    history_df = collect_metric_lists(
        create_small_df(spark, rows[::-1] * 2, LOG_SCHEMA)
    )
    reloaded_df = VersionedTable(spark, str(tmp_path), file_format="json").replace(
        history_df
    )
    assert repr(reloaded_df.first().val_loss) == repr(values)
    assert_same_rows(reloaded_df, history_df)
