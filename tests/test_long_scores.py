"""Tests that long-format scores are ranked and evaluated like score arrays, without collecting them into one array."""

import math
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size

from basketcast.functions.scores import cross_entropy, label_rank
from basketcast.operators import long_scores
from basketcast.operators.long_scores import evaluate_long_scores
from basketcast.operators.predictions import with_top_k
from basketcast.session import create_small_df
from tests.support import assert_same_rows, work_done


def make_scores_df(spark, rows):
    records = [
        dict(zip(("sample_id", "model_name", "product_no", "logit"), row))
        for row in rows
    ]
    return create_small_df(
        spark,
        records,
        "sample_id long, model_name string, product_no long, logit float",
    ).repartition(3)


def make_labels_df(spark, *labels):
    rows = [
        {"sample_id": sample_id, "label_no": label}
        for sample_id, label in enumerate(labels)
    ]
    return create_small_df(spark, rows, "sample_id long, label_no long")


def test_evaluate_long_scores_matches_known_values(spark):
    large_id = 10**12
    rows = [
        (0, "a", 5, 0.0),
        (0, "a", large_id, 2.0),
        (0, "a", 3, -0.0),
        (0, "a", 9, 0.0),
        *[(0, "a", 9, 0.0)] * 50,
    ]
    rows += [
        (0, "huge", 5, -1000.0),
        (0, "huge", large_id, 1000.0),
        (1, "a", 4, 1.0),
        (7, "a", 4, 1.0),
    ]
    for model, product_no, logit in [
        ("x", large_id, None),
        ("y", large_id, math.nan),
        ("z", 1, -math.inf),
        ("w", None, 1.0),
    ]:
        rows += [(0, model, 5, 1.0), (0, model, product_no, logit)]
    result_df = evaluate_long_scores(
        make_scores_df(spark, rows), make_labels_df(spark, 5, 6), k=3
    )
    assert sorted(result_df.collect()) == [
        (0, "a", 4, [large_id, 3, 5], 5, 3, pytest.approx(math.log(math.exp(2) + 3))),
        (0, "huge", 2, [large_id, 5], 5, 2, 2000.0),
        (1, "a", 1, [4], 6, None, None),
        (7, "a", 1, [4], None, None, None),
    ]
    assert (
        evaluate_long_scores(
            make_scores_df(spark, []), make_labels_df(spark, 5)
        ).collect()
        == []
    )


def test_multilevel_page_merge_matches_dense_result(spark, monkeypatch):
    monkeypatch.setattr(long_scores, "PAGE_BITS", 3)
    monkeypatch.setattr(long_scores, "MERGE_BITS", 2)
    rng = random.Random(1)
    rows = [
        {"sample_id": i, "model_name": "m", "logits": rng.choices(range(-4, 5), k=300)}
        for i in range(40)
    ]
    dense_df = create_small_df(
        spark, rows, "sample_id long, model_name string, logits array<float>"
    )
    labels_df = make_labels_df(spark, *(rng.randrange(300) for _ in rows))
    logits, label = col("logits"), col("label_no")
    metric_cols = {
        "label_rank": label_rank(logits, label),
        "product_loss": cross_entropy(logits, label),
    }
    expected_df = with_top_k(dense_df.join(labels_df, "sample_id"), 10).withColumns(
        {"n_products": lit(300), **metric_cols}
    )
    long_df = dense_df.select(
        "sample_id", "model_name", posexplode("logits").alias("product_no", "logit")
    ).repartition(5)
    assert_same_rows(
        evaluate_long_scores(long_df, labels_df), expected_df.drop("logits")
    )


def test_large_catalogue_prediction_is_split_into_bounded_pages(spark, monkeypatch):
    monkeypatch.setattr(
        long_scores, "materialize", mock.Mock(wraps=long_scores.materialize)
    )
    scores_df = spark.range(300_000).selectExpr(
        "0L AS sample_id", "'m' AS model_name", "id AS product_no", "1f AS logit"
    )
    (result,) = evaluate_long_scores(
        scores_df, make_labels_df(spark, 123_456)
    ).collect()
    assert result[2:] == (
        300_000,
        list(range(10)),
        123_456,
        123_457,
        pytest.approx(math.log(300_000)),
    )
    pages_df, _ = long_scores.materialize.call_args.args
    assert pages_df.agg(F.max(size("entries"))).first()[0] == 2**long_scores.PAGE_BITS


def test_evaluation_shuffles_less_than_eight_bytes_per_score(
    spark, tmp_path, set_options
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": -1})
    columns = [
        "id div 500 AS sample_id",
        "'m' AS model_name",
        "id % 500 AS product_no",
        "float(sin(id)) AS logit",
    ]
    scores_df = spark.range(200_000).selectExpr(*columns)
    with work_done(spark, tmp_path) as metrics:
        results = evaluate_long_scores(
            scores_df, make_labels_df(spark, *range(400))
        ).collect()
    assert [row.n_products for row in results] == [500] * 400
    assert metrics["bytes_shuffled"] < 8 * 200_000
