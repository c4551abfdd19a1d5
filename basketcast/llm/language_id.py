"""Language identification that labels the spans of mixed-language text."""

import collections
import dataclasses
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from basketcast.llm.arrays import unflatten_lists, run_offsets
from basketcast.llm.batches import (
    CHUNK_BYTES,
    Batches,
    ColumnTransform,
    split_batches,
    map_column,
    sanitize_utf8,
)
from basketcast.llm.characters import decode_characters, letter_table
from basketcast.llm.expressions import columns_except
from basketcast.llm.scripts import N_SCRIPTS, script_table, split_words_by_script
from basketcast.llm.viterbi import viterbi_decode
from basketcast.llm.words import HASH_MULTIPLIER

UNDETERMINED = "und"

# Words are scored by hashed character n-grams. Each language stores n-gram counts, then letter counts per script.
MAX_ORDER = 3
GRAM_BITS = 16
N_GRAMS = 1 << GRAM_BITS
NO_GRAM = N_GRAMS
N_COUNTS = N_GRAMS + N_SCRIPTS

# A language is a candidate for a script only if that script makes up more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the pooled n-gram distribution, so that an unseen n-gram never rules out a language.
SMOOTHING = 0.01
EXCLUDED_SCORE = -1e6

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """N-gram and script ``counts`` for each of the ``languages``, sorted by descending letter count."""

    languages: tuple[str, ...]
    counts: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        switch_penalty: float = 6.0,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns plus language predictions based only on the full ``text``.

        A word's script restricts its candidate languages, and its n-grams give each a log-likelihood. Viterbi decoding
        over the words, with ``switch_penalty`` per language change, yields ``spans`` in code points. ``lang_pred`` is
        the language whose spans contain the most letters, and ``score`` is its fraction of all letters. Runs in one
        scan with no shuffle.

        Letters in a script that no language uses count toward no language, and ties go to the more common language.
        Null texts, texts without letters, and all texts if the model has no languages, are ``und`` with score 0. Each
        input row produces one output row. Result columns replace ``keep`` columns of the same name, and empty input
        returns no rows.
        """
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(
            (*self._tables(), script_table(), letter_table())
        )

        def make_transform() -> ColumnTransform:
            return lambda texts: _identify_languages(
                texts, switch_penalty, *broadcast_tables.value
            )

        chunk_size = 8 * CHUNK_BYTES // max(8, len(self.languages))
        return map_column(
            docs, sanitize_utf8("text"), make_transform, RESULT_SCHEMA, keep, chunk_size
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a sparse table with one (``lang``, ``cell``, ``count``) row per nonzero count."""
        rows, cells = np.nonzero(self.counts)
        languages = pa.array(self.languages, pa.string()).take(rows)
        return spark.createDataFrame(
            pa.table(
                {"lang": languages, "cell": cells, "count": self.counts[rows, cells]}
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LanguageModel":
        """Load a model from ``to_table`` output. A union of several such tables gives the model of all their texts."""
        sums = (
            table.groupBy("lang", "cell").agg(F.sum("count").alias("count")).toArrow()
        )
        languages = pc.unique(sums["lang"]).sort()
        counts = np.zeros((len(languages), N_COUNTS))
        counts[
            pc.index_in(sums["lang"], languages).to_numpy(), sums["cell"].to_numpy()
        ] = sums["count"].to_numpy()
        order = np.argsort(-counts[:, N_GRAMS:].sum(axis=1), kind="stable")
        return cls(tuple(languages.take(order).to_pylist()), counts[order])

    def _tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the language names, per-language n-gram scores, and a mask of the scripts each language uses."""
        ngram_counts, letter_counts = np.split(
            self.counts if self.languages else np.zeros((1, N_COUNTS)),
            [N_GRAMS],
            axis=1,
        )
        lang_probs = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        pooled_probs = (ngram_counts.sum(axis=0) + 1) / (ngram_counts.sum() + N_GRAMS)
        # Every character appears in n-grams of all orders, so average the scores across orders instead of summing.
        scores = (
            np.log((1 - SMOOTHING) * lang_probs / pooled_probs + SMOOTHING) / MAX_ORDER
        )
        script_mask = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )
        return (
            pa.array(self.languages or [UNDETERMINED]),
            np.pad(scores.astype(np.float32), ((0, 0), (0, 1))),
            script_mask,
        )


def fit_language_model(docs: DataFrame, max_languages: int = 2_048) -> LanguageModel:
    """Count the n-grams and scripts in the ``text`` of all rows with a ``lang``, pre-aggregating within each task.

    Duplicate rows are counted each time, null texts contribute nothing, and empty input gives a model with no
    languages. Every task holds the model in memory, at 0.25 MB per language, so more than ``max_languages`` distinct
    labels raises a ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_utf8("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages if tasks have the memory"
        )
    tables = docs.sparkSession.sparkContext.broadcast((script_table(), letter_table()))
    schema = "lang string, cell long, count double"
    return LanguageModel.from_table(
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, *tables.value), schema
        )
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which one language accounts for at least ``min_score`` of the letters.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    rows = docs.select(struct(*columns_except(docs.columns, ())).alias("row"), "text")
    predictions = model.identify(rows, keep=["row"])
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _extract_word_features(
    vocabulary: pa.Array, script_lookup: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hashed n-grams, by order and position, and each word's offset, script and letter count.

    Words are lower-cased and padded with a space on each side.
    """
    padded = decode_characters(
        pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    )
    offsets = padded.text_offsets
    codes = padded.codes.astype(np.uint64)
    ngrams = np.empty((MAX_ORDER, len(codes)), np.int64)
    hashes = np.zeros_like(codes)
    for order, row in enumerate(ngrams, start=1):
        hashes = (hashes + np.roll(codes, 1 - order)) * HASH_MULTIPLIER
        row[:] = hashes >> np.uint64(64 - GRAM_BITS)
        row[offsets[1:, None] - np.arange(1, order)] = NO_GRAM
    n_letters = np.add.reduceat(
        is_letter.take(padded.codes), offsets[:-1], dtype=np.int64
    )
    return ngrams, offsets, script_lookup[padded.codes[offsets[:-1] + 1]], n_letters


def _count_ngrams(
    batches: Batches, script_lookup: np.ndarray, is_letter: np.ndarray
) -> Batches:
    totals = collections.defaultdict(lambda: np.zeros(N_COUNTS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text"
            ):
                words = split_words_by_script(chunk["text"], script_lookup)
                word_counts = np.bincount(words.kinds)
                ngrams, offsets, scripts, n_letters = _extract_word_features(
                    words.spellings, script_lookup, is_letter
                )
                weights = np.tile(np.repeat(word_counts, np.diff(offsets)), MAX_ORDER)
                totals[lang][:N_GRAMS] += np.bincount(ngrams.ravel(), weights, N_GRAMS)[
                    :N_GRAMS
                ]
                totals[lang][N_GRAMS:] += np.bincount(
                    scripts, word_counts * n_letters, N_SCRIPTS
                )
    for lang, counts in totals.items():
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(cells)), "cell": cells, "count": counts[cells]}
        )


def _identify_languages(
    texts: pa.Array,
    switch_penalty: float,
    languages: pa.Array,
    ngram_scores: np.ndarray,
    script_mask: np.ndarray,
    script_lookup: np.ndarray,
    is_letter: np.ndarray,
) -> dict:
    words = split_words_by_script(texts, script_lookup)
    ngrams, offsets, scripts, n_letters = _extract_word_features(
        words.spellings, script_lookup, is_letter
    )
    scores = np.add.reduceat(
        sum(ngram_scores.take(row, axis=1) for row in ngrams), offsets[:-1], axis=1
    )
    candidates = script_mask[:, scripts]
    has_candidate = candidates.any(axis=0)
    scores = np.where(candidates, scores, np.float32(EXCLUDED_SCORE) * has_candidate)
    labels = viterbi_decode(
        scores.take(words.kinds, axis=1), words.owners, switch_penalty
    )

    votes = np.bincount(
        words.owners * len(languages) + labels,
        (n_letters * has_candidate)[words.kinds],
        len(texts) * len(languages),
    )
    votes = votes.reshape(len(texts), -1)
    total_letters = np.bincount(words.owners, n_letters[words.kinds], len(texts))
    span_offsets = run_offsets(words.owners, labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    spans = [
        words.starts[first].astype(np.int32),
        words.ends[last].astype(np.int32),
        languages.take(labels[first]),
    ]
    return {
        "lang_pred": pc.if_else(
            total_letters > 0, languages.take(votes.argmax(axis=1)), UNDETERMINED
        ),
        "score": votes.max(axis=1) / np.maximum(total_letters, 1),
        "spans": unflatten_lists(
            pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
            np.searchsorted(words.owners[first], np.arange(len(texts) + 1)),
        ),
    }
