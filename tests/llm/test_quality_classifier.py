"""Tests that the quality classifier follows the FTRL update rule, generalises, and is independent of partitioning."""

import collections
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from basketcast.llm import quality_classifier
from basketcast.llm.quality_classifier import (
    FtrlConfig,
    QualityModel,
    extract_features,
    fit_quality_model,
)
from basketcast.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def text_of(number):
    """Generate a sample text, deliberately corrupting every third one with repeated words or symbols."""
    words = generate_text(40, number).split()
    if number % 3:
        return " ".join(words)
    return " ".join(
        f"{word} {word} {word}" if number % 2 else f"{word}$$$" for word in words
    )


def test_unregularised_ftrl_matches_adagrad():
    ftrl = FtrlConfig(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = 0.0
    sum_sq_gradients = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.5, 1)]:
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        sum_sq_gradients += gradient**2
        weight -= 0.3 / (1 + math.sqrt(sum_sq_gradients)) * gradient
        ftrl.update(state, np.array([0]), np.array([value]), label)
        assert ftrl.weights(*state)[0] == pytest.approx(weight)
    assert FtrlConfig(l1=100).weights(*state)[0] == 0


def test_features_are_independent_of_batching():
    texts = ["a b", "b", "", "b a"]
    batched = extract_features(pa.array(texts))
    per_text = [extract_features(pa.array([text])) for text in texts]
    assert batched.features.tolist() == [
        feature for rows in per_text for feature in rows.features
    ]
    assert batched.values.tolist() == [
        value for rows in per_text for value in rows.values
    ]
    assert per_text[0].features.tolist() != per_text[3].features.tolist()


def test_held_out_accuracy_with_multiple_shards_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_EXAMPLES", 100)
    corrupt_tail_text = f"{generate_text(2_000, 1)} {text_of(6) * 3_000}"
    texts = [*map(text_of, range(1, 401)), corrupt_tail_text, *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark, texts, score=["clash"] * len(texts), label=[None] * len(texts)
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id % 3 > 0)}
        for doc_id in [*range(1, 301), 1, 9999]
    ]
    labels += [{"doc_id": None, "quality": 1}, {"doc_id": 301, "quality": None}]
    labels = create_small_df(spark, labels, "doc_id long, quality int")

    model = fit_quality_model(docs_df, labels)

    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_id(
            QualityModel.from_table(model.to_table(spark)).score(docs_df)
        ).items()
    }
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 3 > 0) for doc_id in range(301, 401)
    )
    assert scores[401] < 0.5
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[402] == scores[403] == scores[404]
    )
    assert np.allclose(
        fit_quality_model(docs_df.union(docs_df).repartition(7), labels).weights,
        model.weights,
    )


def test_features_and_scores_match_reference_implementation(spark):
    def get_word_shape(word, is_repeat):
        char_classes = re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", word))
        )
        return (
            is_repeat,
            char_classes[0],
            char_classes[max(len(word) - 2, 0)],
            char_classes[-1],
        )

    text = "The cat the CAT cat sat, on 2 mats. The cat"
    words = text.split()
    lowered = text.lower().split()
    shapes = [
        get_word_shape(word, i > 0 and lowered[i] == lowered[i - 1])
        for i, word in enumerate(words)
    ]
    ngram_counts = collections.Counter(
        [*lowered, *itertools.pairwise(lowered), *shapes, *itertools.pairwise(shapes)]
    )
    row = extract_features(pa.array([text]))
    assert sorted(row.values) == pytest.approx(
        sorted([1, *(math.sqrt(n / len(words)) for n in ngram_counts.values())])
    )

    weights = np.random.default_rng(1).normal(size=quality_classifier.N_FEATURES)
    margin = sum(
        weights[feature] * value for feature, value in zip(row.features, row.values)
    )
    (scored_row,) = QualityModel(weights).score(documents(spark, [text])).collect()
    assert scored_row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_fit_respects_max_examples_and_matches_sequential_training(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_EXAMPLES", 5)
    docs_df = documents(spark, list(map(text_of, range(30))))
    ftrl = FtrlConfig(max_examples=5, rounds=2)
    labelled_df = docs_df.selectExpr(
        "*", "int(doc_id % 3 != 1) AS quality", "xxhash64(doc_id, 0) AS lot"
    )
    state = np.zeros((2, quality_classifier.N_FEATURES))
    for example in labelled_df.orderBy("lot").take(5) * 2:
        ftrl.update(
            state, *extract_features(pa.array([example.text]))[:2], example.quality
        )
    assert np.allclose(
        fit_quality_model(docs_df, labelled_df, ftrl=ftrl).weights, ftrl.weights(*state)
    )
