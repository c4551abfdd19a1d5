"""Tests that the custom ML pipeline stages can be fitted, tuned, saved and loaded like built-in MLlib stages."""

import math
import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression

from basketcast import DataSettings
from basketcast.cli import main
from basketcast.models.bundle import Bundle
from basketcast.models.linear import Recipe
from basketcast.models.stages import (
    HistoryVectorizer,
    NextOrderEvaluator,
    NextOrderEstimator,
    NextOrderModel,
    SequenceBuilder,
    bundle_to_stages,
)
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.operators.vocabulary import Vocabulary
from basketcast.plans.fitting import fit_bundle
from basketcast.plans.preparation import PreparedTables, prepare_sequences
from basketcast.queries import models
from basketcast.queries.data_folder import load, load_stored_bundle, table_path
from basketcast.session import create_small_df
from basketcast.sources.tables import read_table
from tests.support import (
    ORDER_SCHEMA,
    assert_same_rows,
    day,
    random_orders,
    collect_dicts,
    write_parquet,
)


def test_reloaded_pipeline_matches_fit_bundle_predictions(spark, tiny_data, tmp_path):
    sequences_df = prepare_sequences(
        spark, table_path(tiny_data, "stored_orders"), str(tmp_path)
    )
    vocabulary = Vocabulary(PreparedTables(spark, str(tmp_path)).vocabulary.read())
    expected_df = fit_bundle(
        sequences_df, vocabulary, None, f"{tmp_path}/bundle", Recipe()
    )
    predictions = collect_dicts(models.predict_with_reloaded_pipeline(spark, tiny_data))
    assert all(math.isfinite(row.pop("rival_days")) for row in predictions)
    assert_same_rows(predictions, expected_df.select(*predictions[0]))


def test_network_pipeline_matches_bundle_scores_and_forecasts(
    spark, tiny_data, tmp_path
):
    bundle = load_stored_bundle(spark, tiny_data)
    orders_df = load(spark, tiny_data, "stored_orders")
    PipelineModel(bundle_to_stages(bundle)).save(f"{tmp_path}/pipeline")
    model = PipelineModel.load(f"{tmp_path}/pipeline")
    assert_same_rows(
        model.transform(orders_df),
        bundle.predict(build_sequences(orders_df, bundle.scaler)),
    )
    assert_same_rows(
        model.transform(orders_df, {model.stages[0].latestOnly: True}),
        bundle.predict_next(orders_df),
    )


def test_pipeline_persists_params_accepts_overrides_and_fits_on_train_only(
    spark, tmp_path
):
    rows = random_orders(80, seed=1)
    holdout_rows = [
        row | {"products": ["unseen"], "quantities": [1e6]}
        for row in rows
        if row["split"] != "train"
    ]
    train_rows = [row for row in rows if row["split"] == "train"]
    estimator = LogisticRegression(labelCol="label_no", maxIter=2)
    Pipeline(
        stages=[SequenceBuilder(historyLen=2), HistoryVectorizer(slots=3), estimator]
    ).save(f"{tmp_path}/recipe")
    pipeline = Pipeline.load(f"{tmp_path}/recipe")

    model = pipeline.fit(
        create_small_df(spark, train_rows + holdout_rows, ORDER_SCHEMA),
        {pipeline.getStages()[0].historyLen: 3},
    )
    sequence_builder, vectorizer, classifier = model.stages
    assert (vectorizer.getOrDefault("slots"), vectorizer.vocabulary.size) == (3, 6)
    assert (classifier.numClasses, classifier.numFeatures) == (6, 3 * 6 + 3)
    train_scaler = (
        SequenceBuilder()
        .fit(create_small_df(spark, train_rows, ORDER_SCHEMA).drop("split"))
        .scaler
    )
    assert math.isclose(
        sequence_builder.scaler.statistics["total_qty"][0],
        train_scaler.statistics["total_qty"][0],
    )
    assert sequence_builder.scaler != Scaler.unfitted()


def test_reloaded_evaluator_matches_evaluation_job_val_metrics(
    spark, tiny_data, tmp_path
):
    model = NextOrderModel.of(load_stored_bundle(spark, tiny_data)).setParams(
        ranked=True
    )
    predictions_df = model.transform(load(spark, tiny_data, "stored_sequences"))
    NextOrderEvaluator(metricName="total_loss").save(f"{tmp_path}/evaluator")
    loss_evaluator = NextOrderEvaluator.load(f"{tmp_path}/evaluator")
    hit_evaluator = NextOrderEvaluator()
    expected = (
        models.evaluate_stored_network(spark, tiny_data).filter("split = 'val'").first()
    )
    assert (
        loss_evaluator.evaluate(predictions_df),
        loss_evaluator.isLargerBetter(),
    ) == (pytest.approx(expected.total_loss), False)
    assert (hit_evaluator.evaluate(predictions_df), hit_evaluator.isLargerBetter()) == (
        pytest.approx(expected.hit_rate_5),
        True,
    )
    with pytest.raises(ValueError, match="no val sequences"):
        hit_evaluator.evaluate(predictions_df.filter("split = 'train'"))


def test_cross_validation_selects_two_slots_when_second_item_is_predictive(
    spark, tiny_data, tmp_path
):
    rng = random.Random(1)
    base_order = random_orders(1, seed=1)[0]
    orders = []
    for customer in range(40):
        codes = [f"P{rng.randrange(40)}" for _ in range(25)]
        for week in range(24):
            basket = {
                "products": codes[week : week + 2],
                "quantities": [1.0, 1.0],
                "order_date": day(1 + 7 * week),
            }
            orders.append(
                base_order
                | basket
                | {
                    "customer_id": f"C{customer}",
                    "split": "train" if week < 16 else "val",
                }
            )
    sequences_path = write_parquet(
        build_sequences(
            create_small_df(spark, orders, ORDER_SCHEMA), Scaler.unfitted(), 2
        ),
        tmp_path / "in",
    )

    main(
        f"cross-validate {sequences_path} {table_path(tiny_data, 'scaler_state')} {tmp_path} --slots 1 2 --folds 2".split()
    )

    one_slot, two_slots = sorted(read_table(spark, f"{tmp_path}/candidates").collect())
    assert (one_slot.chosen, two_slots.chosen) == (False, True)
    assert one_slot.mean_top5 < 0.3 and two_slots.mean_top5 > 0.9
    assert Bundle.load(spark, f"{tmp_path}/bundle").settings == DataSettings(
        history_len=2, slots=2
    )


def test_default_estimator_does_not_require_unused_columns(spark):
    sequences_df = build_sequences(
        create_small_df(spark, random_orders(80, seed=1), ORDER_SCHEMA),
        Scaler.unfitted(),
        2,
    )
    pruned_df = sequences_df.drop(
        "hist_quantities", "hist_num_skus", "hist_days_between"
    )
    actual_df, expected_df = (
        NextOrderEstimator(ranked=True).fit(df).transform(df)
        for df in (pruned_df, sequences_df)
    )
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
