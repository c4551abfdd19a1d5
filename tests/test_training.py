"""Tests for distributed full-batch training: convergence, early stopping and reproducible resumption."""

import dataclasses
import logging
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from basketcast import DataSettings, TrainSettings
from basketcast.models.attention import split_weights
from basketcast.models.heads import HeadCurvature, PredictionHeads
from basketcast.models.network import Network
from basketcast.models.partial_sums import TreeAggregator, matrix_to_lists
from basketcast.models.quasi_newton import Memory
from basketcast.models.training import TrainingState, Trainer
from basketcast.operators.run_history import select_best_epochs
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.plans.forecasting import evaluate_bundle
from basketcast.plans.training import train_model
from basketcast.queries import models
from basketcast.queries.data_folder import table_path
from basketcast.queries.samples_sql import LABELLED_SEQUENCES, PREPARE_TRAINING_SAMPLES
from basketcast.session import create_small_df
from basketcast.settings import ATTENTION_SETTINGS
from basketcast.sources.tables import read_table
from tests.support import (
    ORDER_SCHEMA,
    assert_same_rows,
    day,
    popularity_baseline_hit_rate,
    run_sql,
    write_parquet,
    make_vocabulary,
    work_done,
)

DATA_SETTINGS = DataSettings(history_len=3, slots=2)
FAST_TRAIN_SETTINGS = TrainSettings(width=16, max_epochs=4)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return the sequence and vocabulary paths for synthetic orders that cycle through 30 products in order."""
    orders = [
        {
            "split": "train" if week < 24 else "val" if week < 32 else "test",
            **dict.fromkeys(["order_id", "employee_id", "route_id"], "any"),
            "customer_id": f"C{customer}",
            "order_date": day(1 + 7 * week),
            "products": [f"P{(customer + week) % 30}"],
            "quantities": [1.0],
        }
        for customer in range(60)
        for week in range(40)
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    sequences = build_sequences(
        create_small_df(spark, orders, ORDER_SCHEMA),
        Scaler.unfitted(),
        DATA_SETTINGS.history_len,
    )
    vocabulary = make_vocabulary(spark, *(f"P{i}" for i in range(30)))
    return write_parquet(sequences, data_dir / "sequences"), write_parquet(
        vocabulary.table, data_dir / "vocabulary"
    )


@pytest.mark.parametrize("architecture", ["attention", "habit"])
def test_model_learns_synthetic_pattern(spark, planted, tmp_path, architecture):
    settings = dataclasses.replace(FAST_TRAIN_SETTINGS, architecture=architecture)
    run = train_model(spark, *planted, None, str(tmp_path), settings, DATA_SETTINGS)
    report = {
        row.split: row
        for row in evaluate_bundle(spark, run.bundle, planted[0]).collect()
    }
    best_epoch = run.epochs.where("is_best").first()
    assert report["test"].hit_rate_5 > 0.9
    assert (best_epoch.n_train, best_epoch.n_val) == (
        report["train"].n_samples,
        report["val"].n_samples,
    )
    assert best_epoch.val_loss == pytest.approx(report["val"].total_loss, rel=1e-4)
    assert best_epoch.val_top5 == pytest.approx(report["val"].hit_rate_5)


def test_model_is_independent_of_partition_count(spark, planted, tmp_path, set_options):
    runs, n_scans, n_partitions = [], [], []
    for parallelism in (1, 16):
        set_options({"spark.sql.files.minPartitionNum": parallelism})
        set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": 50 * parallelism})
        with mock.patch.object(
            TreeAggregator, "total", autospec=True, side_effect=TreeAggregator.total
        ) as total_spy:
            runs.append(
                train_model(
                    spark,
                    *planted,
                    None,
                    f"{tmp_path}/{parallelism}",
                    FAST_TRAIN_SETTINGS,
                    DATA_SETTINGS,
                )
            )
        n_scans.append(total_spy.call_count)
        n_partitions.append(
            read_table(
                spark, f"{tmp_path}/{parallelism}/examples"
            ).rdd.getNumPartitions()
        )
    assert n_partitions == [1, 4]
    assert n_scans[0] == n_scans[1] <= 2 * FAST_TRAIN_SETTINGS.max_epochs
    assert_same_rows(runs[0].epochs, runs[1].epochs)
    assert np.allclose(
        runs[0].bundle.model.weights, runs[1].bundle.model.weights, atol=1e-6
    )


def test_fine_tuning_updates_only_output_layers(spark, tiny_data, tmp_path):
    *paths, weights_path = (
        table_path(tiny_data, name)
        for name in ("stored_sequences", "product_vocab", "network_weights")
    )
    run = train_model(
        spark,
        *paths,
        None,
        str(tmp_path),
        FAST_TRAIN_SETTINGS,
        weights_path=weights_path,
    )
    pretrained = Network.load(spark, weights_path)
    fine_tuned = run.bundle.model
    before, after = (
        split_weights(network.weights, network.layout)
        for network in (pretrained, fine_tuned)
    )
    changed_layers = {
        name for name in before if not np.array_equal(before[name][0], after[name][0])
    }
    assert changed_layers == {"products.out", "skus.out", "qty.out", "days.out"}
    pretrained_loss = (
        models.evaluate_stored_network(spark, tiny_data)
        .where("split = 'train'")
        .first()
        .total_loss
    )
    assert run.epochs.first().train_loss < pretrained_loss


@pytest.mark.parametrize("n_size_sets", [1, 3])
def test_gradient_matches_finite_differences_and_optimizer_converges(n_size_sets):
    rng = np.random.default_rng(1)
    heads = PredictionHeads(n_products=7, n_context=3, n_habits=2, n_sizes=4)
    widths = {"context": 3, "habits": 3 * 2, "sizes": 4 * n_size_sets, "targets": 3}
    columns = {
        name: matrix_to_lists(rng.normal(0, 2, (80, width)))
        for name, width in widths.items()
    }
    seen_products = matrix_to_lists(rng.random((80, 7)).argsort()[:, :3])
    batch = pa.record_batch(
        columns | {"seen": seen_products, "label_no": rng.integers(0, 7, 80)}
    )
    penalty = np.full(45, 0.01)

    def evaluate(weights):
        metrics, loss, gradient, *curvature = (
            total / 80 for total in heads.derive(weights, batch)
        )
        assert metrics[1] == pytest.approx(loss)
        return (
            loss + penalty @ weights**2 / 2,
            gradient + penalty * weights,
            HeadCurvature(*curvature),
        )

    weights, memory = rng.normal(0, 0.1, heads.n_weights), Memory.empty(heads.n_weights)
    numerical_gradient = [
        (evaluate(weights + eps)[0] - evaluate(weights - eps)[0]) / 2e-6
        for eps in 1e-6 * np.eye(45)
    ]
    assert evaluate(weights)[1] == pytest.approx(numerical_gradient, rel=1e-4)
    for _ in range(20):
        _, gradient, curvature = evaluate(weights)
        step = memory.step(gradient, heads.preconditioner(curvature, penalty))
        weights, memory = weights + step, memory.after(
            step, evaluate(weights + step)[1] - gradient, 8
        )
    assert np.abs(gradient).max() < 1e-6


def test_resumed_run_matches_uninterrupted_run(spark, planted, tmp_path):
    def train(name, **options):
        return train_model(
            spark,
            *planted,
            None,
            f"{tmp_path}/{name}",
            FAST_TRAIN_SETTINGS,
            DATA_SETTINGS,
            **options,
        )

    def step_or_fail(trainer, start):
        if len(trainer.progress.history) == 3:
            raise InterruptedError("made-up failure")
        return original_step(trainer, start)

    uninterrupted = train("straight")
    paused = train("paused", pause_after=3)
    original_step = Trainer._step
    assert (paused.bundle, paused.epochs.count()) == (None, 3)
    with mock.patch.object(Trainer, "_step", step_or_fail), pytest.raises(
        InterruptedError
    ):
        train("resumed")
    restored = train("resumed", resume=True, pause_after=0)
    assert restored.epochs.count() == paused.epochs.where("is_best").first().epoch_no
    resumed = train("resumed", resume=True)
    assert_same_rows(resumed.epochs, uninterrupted.epochs)
    assert np.array_equal(
        resumed.bundle.model.weights, uninterrupted.bundle.model.weights
    )
    assert read_table(spark, f"{tmp_path}/resumed/history").first().epoch_nos == [
        1,
        2,
        3,
        4,
    ]
    assert resumed.bundle.fit_settings == dataclasses.asdict(FAST_TRAIN_SETTINGS)


def test_run_completes_with_pause_interval_below_patience_and_can_be_extended(
    spark, planted, tmp_path
):
    def train(name, patience, **options):
        settings = dataclasses.replace(
            FAST_TRAIN_SETTINGS, max_epochs=20, patience=patience
        )
        with mock.patch.object(
            Trainer, "_step", autospec=True, side_effect=Trainer._step
        ) as step_spy:
            run = train_model(
                spark,
                *planted,
                None,
                f"{tmp_path}/{name}",
                settings,
                DATA_SETTINGS,
                resume=True,
                **options,
            )
        return run, step_spy.call_count

    uninterrupted, n_epochs = train("straight", 3)
    finished = [
        train("slots", 2, pause_after=1)[0].bundle is not None
        for _ in range(n_epochs - 1)
    ]
    assert finished == [False] * (n_epochs - 2) + [True]
    extended, n_steps = train("slots", 3)
    assert n_steps == 1
    assert_same_rows(extended.epochs, uninterrupted.epochs)
    assert np.array_equal(
        extended.bundle.model.weights, uninterrupted.bundle.model.weights
    )
    assert train("slots", 1)[1] == n_epochs - 2


@pytest.mark.parametrize("settings", [TrainSettings(), ATTENTION_SETTINGS])
def test_learning_rate_halves_on_plateau_and_zero_hit_rate_is_not_an_improvement(
    settings,
):
    state = TrainingState(learning_rate=1.0)
    while not state.is_finished(settings):
        assert not state.record({"val_loss": 2.0, "val_top5": 0.0}, settings)
    assert [epoch["learning_rate"] for epoch in state.history] == [1.0] * 6 + [
        0.5
    ] * 6 + [0.25] * 3


@pytest.fixture
def runs_to_the_end(caplog):
    """Assert that training ran all 100 epochs or stopped early after 15 epochs without improvement."""
    caplog.set_level(logging.INFO, "basketcast")
    yield
    messages = "\n".join(record.getMessage() for record in caplog.get_records("call"))
    assert re.search(
        "training ended after (15 epochs without a gain|all 100 epochs)", messages
    )


@pytest.mark.usefixtures("runs_to_the_end")
def test_early_stopping_matches_logged_history(spark, data):
    epochs = models.train_with_early_stopping(spark, data)
    (best_epoch,), n_epochs = epochs.where("is_best").collect(), epochs.count()
    assert sorted(row.epoch_no for row in epochs.collect()) == list(
        range(1, n_epochs + 1)
    )
    summary = select_best_epochs(epochs.withColumn("run_id", lit(1))).first()
    assert (summary.best_epoch, summary.last_epoch, summary.stopped_early) == (
        best_epoch.epoch_no,
        n_epochs,
        True,
    )
    assert (
        best_epoch.val_top5
        >= popularity_baseline_hit_rate(
            run_sql(data, LABELLED_SEQUENCES).to_pandas(), "val"
        )
        + 0.1
    )


@pytest.mark.usefixtures("runs_to_the_end")
def test_attention_network_beats_popularity_baseline(spark, data):
    (best_epoch,) = (
        models.train_attention_network(spark, data).where("is_best").collect()
    )
    assert (
        best_epoch.val_top5
        >= popularity_baseline_hit_rate(
            run_sql(data, LABELLED_SEQUENCES).to_pandas(), "val"
        )
        + 0.1
    )


@pytest.mark.usefixtures("runs_to_the_end")
def test_end_to_end_training_from_raw_lines(spark, data):
    predictions = models.train_next_order_end_to_end(spark, data).toArrow()
    ground_truth_cols = predictions.column_names[:7]
    expected = run_sql(data, PREPARE_TRAINING_SAMPLES).select(ground_truth_cols)
    assert_same_rows(
        predictions.select(ground_truth_cols).to_pylist(), expected.to_pylist()
    )
    hits = [
        row["label_no"] in row["top_products"][:5]
        for row in predictions.to_pylist()
        if row["split"] == "val"
    ]
    assert (
        np.mean(hits)
        >= popularity_baseline_hit_rate(predictions.to_pandas(), "val") + 0.05
    )


def test_additional_epochs_scan_few_blocks_and_count_all_samples(
    spark, planted, tmp_path
):
    rows_read = []
    for n_epochs in (1, 4):
        settings = dataclasses.replace(FAST_TRAIN_SETTINGS, max_epochs=n_epochs)
        with work_done(spark, tmp_path) as metrics:
            run = train_model(
                spark, *planted, None, f"{tmp_path}/{n_epochs}", settings, DATA_SETTINGS
            )
        rows_read.append(metrics["rows_read"])
        assert (
            run.epochs.select("n_train", "n_val").collect()
            == [(60 * 21, 60 * 5)] * n_epochs
        )
    assert rows_read[1] - rows_read[0] < 100
