"""Tests that rankings computed during inference match those derived from full logit arrays."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from basketcast.functions.scores import cross_entropy, label_rank
from basketcast.models.bundle import Bundle
from basketcast.models.choice import Chooser
from basketcast.models.habit import HabitModel
from basketcast.models.heads import PredictionHeads
from basketcast.models.linear import Recipe, fit_linear_models, materialize_examples
from basketcast.models.partial_sums import matrix_to_lists
from basketcast.models.rankings import select_top_k_products, reduce_logits
from basketcast.operators.evaluation import LOSS_COLUMNS, judge
from basketcast.operators.samples import with_label
from basketcast.queries.data_folder import load, load_stored_bundle
from basketcast.session import create_small_df
from tests.support import assert_same_rows, collect_dicts


def test_reduce_logits_matches_known_values():
    logits = np.array([[0.0, 2.0, 0.0, 0.0], [-1000.0, 1000.0, 1000.0, 0.0]])
    top_products, _, ranks, losses = reduce_logits(
        logits, np.zeros((2, 3)), np.array([2, 0])
    )
    assert top_products.tolist() == [[1, 0, 2, 3], [1, 2, 3, 0]]
    assert ranks.tolist() == [3, 4]
    assert losses == pytest.approx([np.log(np.exp(2) + 3), 2000 + np.log(2)])


@pytest.mark.parametrize("n_products", [1, 10, 11, 300])
def test_top_k_products_match_full_sort(n_products):
    logits = np.random.default_rng(n_products).choice(
        [np.nan, -0.0, 0.0, *range(-9, 9)], (200, n_products)
    )
    assert np.array_equal(
        select_top_k_products(logits), np.argsort(-logits, stable=True)[:, :10]
    )


@pytest.mark.parametrize("kind", ["network", "habit", "linear"])
def test_model_evaluation_matches_evaluation_of_full_logits(spark, tiny_data, kind):
    bundle = load_stored_bundle(spark, tiny_data)
    sequences_df = load(spark, tiny_data, "stored_sequences")
    vocabulary = bundle.vocabulary
    if kind == "habit":
        model = HabitModel(width=4, seed=1)
        heads = model.heads_for(
            model.describe(sequences_df, vocabulary), vocabulary.size
        )
        bundle = Bundle(
            model.with_heads(
                heads, np.random.default_rng(1).normal(size=heads.n_weights)
            ),
            vocabulary,
        )
    elif kind == "linear":
        examples = materialize_examples(sequences_df, vocabulary, [Recipe()])
        bundle = Bundle(
            *fit_linear_models(examples, vocabulary.size, [Recipe()]), vocabulary
        )

    expected = collect_dicts(
        judge(bundle.predict(with_label(sequences_df, vocabulary))).drop(
            "logits", "top_probabilities"
        )
    )

    assert_same_rows(bundle.judge(sequences_df), expected)
    ranking_cols = expected[0].keys() - {"label_no", "label_rank", *LOSS_COLUMNS}
    assert_same_rows(
        bundle.rank(sequences_df),
        [{name: row[name] for name in ranking_cols} for row in expected],
    )


@pytest.mark.parametrize("habit_weight", [0.0, 0.7, -0.7])
def test_choice_model_ranks_label_with_tied_product_frequencies(spark, habit_weight):
    chooser = Chooser(
        np.log(np.array([1, 2, 1, 2, 4, 2, 1, 3]) / 16).tolist(), 0.0, [habit_weight]
    )
    histories = [
        {"seen": seen, "habits": [[float(i % 3)] for i in seen]}
        for seen in ([3], [0, 1, 5], [*range(8)])
    ]
    rows = [
        history | {"label_no": label_no, "case": i}
        for i, history in enumerate(histories)
        for label_no in range(8)
    ]
    df = create_small_df(
        spark,
        rows,
        "`case` int, seen array<bigint>, habits array<array<double>>, label_no bigint",
    )
    features = (col("seen"), col("habits"))
    label = col("label_no")
    logits = col("logits")
    df = df.withColumn("logits", chooser.logits(*features))
    expected_cols = {
        "label_rank": label_rank(logits, label),
        "product_loss": cross_entropy(logits, label),
    }
    assert_same_rows(
        df.withColumns(chooser.judged(*features, label)), df.withColumns(expected_cols)
    )


def test_ranking_does_not_allocate_full_logit_matrix():
    rng = np.random.default_rng(1)
    heads = PredictionHeads(100_000, n_context=2, n_habits=1, n_sizes=2)
    n_samples = 200
    columns = {
        name: matrix_to_lists(rng.normal(size=(n_samples, 2)))
        for name in ("context", "habits", "sizes")
    }
    batch = pa.record_batch(
        columns
        | {
            "seen": matrix_to_lists(np.tile([5, 99_999], (n_samples, 1))),
            "label_no": [7] * 200,
        }
    )
    weights = rng.normal(size=heads.n_weights)
    tracemalloc.start()
    rankings = heads.rank(weights, batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(rankings) == n_samples
    assert peak_bytes < 8 * heads.n_products * n_samples / 10
