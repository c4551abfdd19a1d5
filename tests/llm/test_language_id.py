"""Tests for Viterbi decoding and span-level language identification on synthetic languages."""

import collections
import itertools
import math

import numpy as np
import pytest

from basketcast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
)
from basketcast.llm.viterbi import viterbi_decode
from basketcast.llm.words import HASH_MULTIPLIER
from tests.llm.support import collect_by_id, documents, generate_text

SYLLABLES = {
    "aa": "the ing and er st on",
    "bb": "sch ung ein er ch ü",
    "cc": "ou eau que é on ment",
    "dd": "ко на ст ов ли",
}


def generate_language_text(lang, n_words, seed=99):
    return generate_text(n_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES, "aa"]
    texts = [
        *(generate_language_text(lang, 500, seed) for seed, lang in enumerate(langs)),
        generate_language_text("bb", 900),
        None,
    ]
    return fit_language_model(documents(spark, texts, lang=[*langs, None, "ee"]))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(-6, 6, (3, rng.integers(1, 7))).astype(float) for _ in range(200)
    ]
    sequence_ids = np.repeat(np.arange(200), [scores.shape[1] for scores in sequences])
    labels = viterbi_decode(np.hstack(sequences), sequence_ids, 2.0)

    def score_path(scores, path):
        return scores[path, range(len(path))].sum() - 2 * sum(
            a != b for a, b in itertools.pairwise(path)
        )

    for sequence_id, scores in enumerate(sequences):
        paths = itertools.product(range(3), repeat=scores.shape[1])
        assert score_path(scores, labels[sequence_ids == sequence_id]) == max(
            score_path(scores, path) for path in paths
        )


def test_identifies_spans_in_mixed_language_text(spark, model):
    segments = [
        ("bb", generate_language_text("bb", 10).upper()),
        ("cc", generate_language_text("cc", 60)),
        ("dd", "на"),
        ("aa", generate_language_text("aa", 10)),
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in segments)
    loanword_text = (
        f"{generate_language_text('aa', 9)} ou {generate_language_text('aa', 9)}"
    )

    predictions = collect_by_id(
        model.identify(
            documents(
                spark,
                [
                    mixed_text,
                    loanword_text,
                    f"{generate_language_text('aa', 40_000)} {generate_language_text('bb', 120_000)}",
                ],
            )
        )
    )

    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in predictions[1]["spans"]
    ] == segments
    letter_counts = [len(text.replace(" ", "")) for _, text in segments]
    assert (predictions[1]["lang_pred"], predictions[1]["score"]) == (
        "cc",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert predictions[2]["spans"] == [
        {"start": 0, "end": len(loanword_text), "lang": "aa"}
    ]
    assert predictions[3]["lang_pred"] == "bb"


def test_texts_without_letters_or_in_unknown_scripts_score_zero(spark, model):
    assert model.languages[0] == "aa" and sorted(model.languages) == list(SYLLABLES)
    predictions = collect_by_id(
        model.identify(documents(spark, [None, "", "12 ?! 😀", "́", "漢字"]))
    )
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(1, 6)
    ] == [("und", 0)] * 4 + [("aa", 0)]


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    texts = [
        generate_language_text("cc", 20),
        " ".join(generate_language_text(lang, 20) for lang in SYLLABLES),
        None,
        "123",
        "漢字",
    ]
    docs_df = documents(
        spark,
        texts,
        score=list("abcde"),
        row=[None] * 5,
        lang=[None] * 5,
        **{"a.b": list("vwxyz")},
    )
    assert (
        filter_by_language_score(docs_df.union(docs_df), model).collect()
        == docs_df.filter("doc_id = 1").collect() * 2
    )
    assert sorted(
        row.doc_id
        for row in filter_by_language_score(
            docs_df, fit_language_model(docs_df)
        ).collect()
    ) == [1, 2, 5]


def test_merged_partial_models_match_model_fit_on_all_data(spark, tmp_path):
    langs = ["aa", "bb", "bb", "dd"]
    docs_df = documents(
        spark,
        [generate_language_text(lang, 50, seed) for seed, lang in enumerate(langs)],
        lang=langs,
    )
    for predicate in ("doc_id <= 2", "doc_id > 2", "false"):
        fit_language_model(docs_df.filter(predicate)).to_table(spark).write.parquet(
            str(tmp_path), mode="append"
        )

    merged_model = LanguageModel.from_table(spark.read.parquet(str(tmp_path)))
    full_model = fit_language_model(docs_df)

    assert (
        merged_model.languages == full_model.languages
        and merged_model.languages[0] == "bb"
    )
    assert np.array_equal(merged_model.counts, full_model.counts)


def test_fits_300_languages_and_enforces_max_languages(spark):
    texts = [
        "".join(chr(0x4E00 + 3 * lang_idx + offset) for offset in range(3)) * 5
        for lang_idx in range(300)
    ]
    docs_df = documents(spark, texts, lang=[f"l{doc_id}" for doc_id in range(1, 301)])
    assert all(
        row.lang_pred == f"l{row.doc_id}"
        for row in fit_language_model(docs_df).identify(docs_df).collect()
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs_df, max_languages=299)


def test_ties_resolve_to_more_frequent_language(spark, model):
    predictions = model.identify(
        documents(spark, ["конастовли theingster", "theingster конастовли"])
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("aa", 0.5)] * 2


def test_single_word_predictions_match_reference_implementation(spark):
    corpus = {
        lang: generate_language_text(lang, 300, seed)
        for seed, lang in enumerate(["aa", "bb", "cc"])
    }

    def hash_ngrams(text):
        ngrams = (
            f" {word} "[i : i + n]
            for word in text.split()
            for n in (1, 2, 3)
            for i in range(len(word) + 3 - n)
        )
        hashes = (
            sum(
                ord(char) * int(HASH_MULTIPLIER) ** (len(ngram) - i)
                for i, char in enumerate(ngram)
            )
            for ngram in ngrams
        )
        return [value % 2**64 >> 48 for value in hashes]

    counts = {
        lang: collections.Counter(hash_ngrams(text)) for lang, text in corpus.items()
    }
    pooled_counts = sum(counts.values(), collections.Counter())

    def log_likelihood(word, lang):
        ratios = (
            counts[lang][bucket] / counts[lang].total() / (pooled_counts[bucket] + 1)
            for bucket in hash_ngrams(word)
        )
        return sum(
            math.log(0.99 * ratio * (pooled_counts.total() + 2**16) + 0.01)
            for ratio in ratios
        )

    words = generate_text(300, 5, " ".join(SYLLABLES[lang] for lang in corpus)).split()
    fitted_model = fit_language_model(
        documents(spark, corpus.values(), lang=list(corpus))
    )
    predictions = collect_by_id(fitted_model.identify(documents(spark, words)))
    expected = [
        max(corpus, key=lambda lang: log_likelihood(word, lang)) for word in words
    ]
    assert [
        predictions[doc_id]["lang_pred"] for doc_id in sorted(predictions)
    ] == expected
