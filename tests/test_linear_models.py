"""Tests that the linear models converge to their optimum and beat simple baselines on held-out samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketcast.columns import PREDICTION_TO_TARGET
from basketcast.functions.scores import cross_entropy
from basketcast.models import newton
from basketcast.models.bundle import Bundle
from basketcast.models.choice import (
    Chooser,
    build_choice_problem,
    compute_label_log_priors,
)
from basketcast.models.linear import Recipe, fit_linear_models, materialize_examples
from basketcast.models.regression import fit_huber_regression
from basketcast.plans.fitting import fit_bundle
from basketcast.queries import models
from basketcast.queries.data_folder import (
    load,
    load_stored_scaler,
    load_stored_vocabulary,
)
from basketcast.queries.samples_sql import LABELLED_SEQUENCES
from basketcast.queries.sequences_sql import LATEST_CUSTOMER_HISTORIES
from basketcast.session import create_small_df
from tests.support import assert_same_rows, popularity_baseline_hit_rate, run_sql


def huber(error):
    return np.where(np.abs(error) <= 1, error**2 / 2, np.abs(error) - 0.5).mean()


def min_huber_loss(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    sqrt_weights = np.ones(len(y))
    for _ in range(500):
        error = x @ np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0] - y
        sqrt_weights = np.maximum(np.abs(error), 1) ** -0.5
    return huber(error)


def test_classifier_beats_popularity_baseline(spark, data):
    ranked = models.fit_first_product_classifier(spark, data).toPandas()
    products = np.stack(ranked.top_products)
    probabilities = np.stack(ranked.top_probabilities)
    assert (
        len(ranked)
        == ranked.sample_id.nunique()
        == len(run_sql(data, "SELECT 1 FROM stored_sequences"))
    )
    assert all(len(set(row)) == 10 for row in products)
    assert (
        (probabilities > 0).all()
        and (np.diff(probabilities) <= 0).all()
        and (probabilities.sum(1) <= 1).all()
    )
    hits = (products[:, :5] == ranked.label_no.to_numpy()[:, None]).any(1)
    for split in ("val", "test"):
        assert (
            hits[ranked.split == split].mean()
            >= popularity_baseline_hit_rate(ranked, split) + 0.1
        )


def test_regressors_beat_train_mean_baseline(spark, large_data):
    predictions = models.fit_size_and_wait_regressors(spark, large_data).toPandas()
    train, val = (predictions[predictions.split == split] for split in ("train", "val"))
    assert len(train) >= 10_000
    for pred_col, target_col in PREDICTION_TO_TARGET.items():
        max_loss_ratio = 1 if pred_col == "pred_num_skus" else 0.9
        loss = (
            huber
            if pred_col == "pred_total_qty"
            else lambda error: np.square(error).mean()
        )
        assert loss(val[pred_col] - val[target_col]) < max_loss_ratio * loss(
            train[target_col].mean() - val[target_col]
        ), pred_col


def test_autoregression_minimizes_huber_loss(spark, data):
    fitted = models.fit_quantity_autoregression(spark, data).first()
    train = run_sql(
        data,
        "SELECT hist_total_qty, target_total_qty FROM stored_sequences WHERE split = 'train'",
    )
    x, y = (np.array(column.to_pylist()) for column in train.columns)
    assert fitted.n_train == len(y)
    assert fitted.train_loss == pytest.approx(
        huber(fitted.intercept + x @ fitted.coefficients - y)
    )
    assert fitted.train_loss == pytest.approx(min_huber_loss(x, y), rel=1e-5)


@pytest.mark.parametrize(("n_rows", "noise"), [(1, 1), (3, 1), (60, 0), (60, 300)])
def test_huber_regression_handles_few_rows_collinear_features_and_outliers(
    spark, n_rows, noise
):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, 3))[:, [0, 0, 1, 2]]
    y = x @ [1, 2, 3, 4] + 5 + noise * rng.standard_cauchy(n_rows)
    df = create_small_df(
        spark,
        [{"x": a, "y": b} for a, b in zip(x.tolist(), y.tolist())],
        "x array<double>, y double",
    )
    model = fit_huber_regression(df, "x", "y")
    assert (
        huber(model.intercept + x @ model.coefficients - y)
        <= min_huber_loss(x, y) * 1.0001 + 1e-9
    )


def test_sparse_loss_and_top_k_match_dense_computation(spark, tiny_data):
    vocabulary = load_stored_vocabulary(spark, tiny_data)
    spec = Recipe(estimates=False)
    examples = materialize_examples(
        load(spark, tiny_data, "stored_sequences"), vocabulary, [spec]
    )
    (model,) = fit_linear_models(examples, vocabulary.size, [spec])
    weights = np.array([model.chooser.share_weight, *model.chooser.habit_weights])
    problem = build_choice_problem(
        "seen", spec.habits, len(weights) - 1, np.array(model.chooser.log_shares), 0.0
    )
    sparse_loss = sum(
        problem.terms(batch, weights)[0] for batch in examples.toArrow().to_batches()
    )
    predictions = model.apply(examples)
    assert sparse_loss == pytest.approx(
        predictions.agg(F.sum(cross_entropy(col("logits"), col("label_no")))).first()[0]
    )
    for row in predictions.collect():
        assert (
            row.top_products
            == np.argsort(np.negative(row.logits), stable=True)[:10].tolist()
        )
        assert row.top_probabilities == pytest.approx(
            np.exp(row.logits)[row.top_products] / np.exp(row.logits).sum()
        )


def test_bundle_round_trips_and_fits_on_train_split_only(spark, tiny_data, tmp_path):
    sequences = load(spark, tiny_data, "stored_sequences")
    spec = Recipe("full")
    preprocessors = load_stored_vocabulary(spark, tiny_data), load_stored_scaler(
        spark, tiny_data
    )
    expected_df = fit_bundle(sequences, *preprocessors, str(tmp_path), spec)
    fit_bundle(sequences.where("split = 'train'"), *preprocessors, str(tmp_path), spec)
    bundle = Bundle.load(spark, str(tmp_path))
    assert bundle.scaler == preprocessors[1]
    assert_same_rows(
        *(
            df.select("sample_id", "logits", *PREDICTION_TO_TARGET)
            for df in (bundle.predict(sequences), expected_df)
        )
    )


def test_tuning_evaluates_only_first_best_candidate_on_test_split(spark, data):
    candidates = models.tune_weight_decay(spark, data).toPandas()
    assert candidates.weight_decay.tolist() == [1e-5, 1e-4, 1e-3, 1e-2]
    assert candidates.index[candidates.chosen].tolist() == [
        candidates.val_top5.idxmax()
    ]
    assert (candidates.test_top5.notna() == candidates.chosen).all()
    assert (candidates.val_top10 >= candidates.val_top5).all() and (
        candidates.val_top5 > 0.5
    ).all()


def test_order_interval_features_reduce_days_loss(spark, large_data):
    results = {
        row.input_set: row
        for row in models.compare_input_sets(spark, large_data).collect()
    }
    assert results["full"].days_loss < results["basic"].days_loss
    labels = run_sql(
        large_data, f"SELECT split, label_no FROM ({LABELLED_SEQUENCES})"
    ).to_pandas()
    for row in results.values():
        assert (
            row.n_train >= 10_000
            and row.hit_rate_5 >= popularity_baseline_hit_rate(labels, "val") + 0.1
        )


def test_fit_raises_when_not_converged(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        models.fit_quantity_autoregression(spark, tiny_data)


def test_ranking_scales_to_one_million_products(spark):
    labels = spark.range(3).select(lit(999_999).alias("label_no"))
    chooser = Chooser.from_weights(
        compute_label_log_priors(labels, 1_000_000), np.array([0.0, 1.0])
    )
    top_k = chooser.best(col("seen"), col("habits"), 4)
    history = spark.sql(
        "SELECT array(500000, 0) AS seen, array(array(9d), array(-1d)) AS habits"
    )
    assert history.select(top_k["product_no"]).first()[0] == [500_000, 999_999, 1, 2]


def test_fitted_bundle_forecasts_every_customer_with_full_history(spark, tiny_data):
    forecasts = models.forecast_with_fitted_bundle(spark, tiny_data)
    expected = run_sql(
        tiny_data,
        f"SELECT customer_id, last_hist_date FROM ({LATEST_CUSTOMER_HISTORIES})",
    )
    assert_same_rows(forecasts.select(*expected.column_names), expected.to_pylist())
    for row in forecasts.collect():
        assert len(set(row.top_products)) == 5
        assert min(row.num_skus, row.total_qty, row.wait_days) >= 0
        assert (row.expected_date - row.last_hist_date).days == int(row.wait_days + 0.5)
