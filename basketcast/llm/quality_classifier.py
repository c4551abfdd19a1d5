"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

import dataclasses
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from basketcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    splitmix64,
)
from basketcast.llm.batches import split_batches, map_column, sanitize_utf8
from basketcast.llm.words import HASH_MULTIPLIER, WordSpans, hash_words, split_words
from basketcast.session import materialize

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
BIAS = 0

# A shard holds about SHARD_EXAMPLES examples, or fewer if they reach SHARD_BYTES; small shards run extra epochs to
# make a similar number of updates per round. Sharding depends only on the data, so the model is independent of
# cluster size.
SHARD_EXAMPLES = 2048
SHARD_BYTES = 8 << 20

# Word-shape lookup table: a-z, A-Z, 0-9 and non-ASCII each map to one representative byte; other bytes are unchanged.
_SHAPE_OF = np.minimum(np.arange(256), 0x80).astype(np.uint64)
for _first, _last in (b"az", b"AZ", b"09"):
    _SHAPE_OF[_first : _last + 1] = _first


@dataclasses.dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, sampled by a hash of their id."""

    max_examples: int = 20_000
    rounds: int = 3
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state``, whose rows are z and n, in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature (2 MB regardless of corpus size)."""

    weights: np.ndarray

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1 based only on the full ``text``.

        Null texts and texts without words are scored on the bias alone. Each input row produces one output row,
        without a shuffle. A ``keep`` column named ``score`` is overwritten, and empty input produces empty output.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> dict:
            rows = extract_features(texts)
            return {
                "score": _sigmoid(
                    np.add.reduceat(
                        broadcast_weights.value[rows.features] * rows.values,
                        rows.offsets[:-1],
                    )
                )
            }

        return map_column(
            docs, sanitize_utf8("text"), lambda: score_batch, "score double", keep
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the nonzero weights as a DataFrame with ``feature`` and ``weight`` columns."""
        nonzero_features = np.flatnonzero(self.weights)
        return spark.createDataFrame(
            pa.table(
                {"feature": nonzero_features, "weight": self.weights[nonzero_features]}
            )
        )

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "QualityModel":
        """Load a model from the output of ``to_table``."""
        arrow_table = weights_df.select("feature", "weight").toArrow()
        weights = np.zeros(N_FEATURES)
        weights[arrow_table["feature"].to_numpy()] = arrow_table["weight"].to_numpy()
        return cls(weights)


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    label: str = "quality",
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model to predict the binary ``label`` of ``labels_df`` from the ``text`` of ``docs``, joined on ``doc_id``.

    In each round, every shard runs FTRL from the same global state, and the resulting states are averaged.

    Null ids, null labels and labels without a matching document are ignored. For duplicate ids, labels are averaged
    and the lexicographically greatest text is used. Null text is treated as empty. With no examples, every score is 0.5.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col(label).isNotNull()
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg(col(label).cast("double")).alias("label")
    )
    sampled_df = (
        valid_labels_df.withColumn("lot", xxhash64("doc_id", lit(ftrl.seed)))
        .orderBy("lot")
        .limit(ftrl.max_examples)
    )
    examples_df = docs.select("doc_id", sanitize_utf8("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    examples_df = materialize(
        examples_df.groupBy("lot", "label").agg(F.max("text").alias("text")), "examples"
    )

    shard_fraction = greatest(
        lit(1 / SHARD_EXAMPLES), octet_length("text") / SHARD_BYTES
    )
    n_shards = math.ceil(
        round(examples_df.agg(F.sum(shard_fraction)).first()[0] or 0, 6)
    )
    state = np.zeros((2, N_FEATURES))
    for _ in range(ftrl.rounds if n_shards else 0):
        state += _run_training_round(examples_df, n_shards, state, ftrl) / n_shards
    return QualityModel(ftrl.weights(*state))


class SparseRows(NamedTuple):
    """A CSR matrix. Row i holds ``values[offsets[i]:offsets[i + 1]]``, indexed by the same slice of ``features``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def extract_features(texts: pa.Array) -> SparseRows:
    """Extract a bias term and the square-root frequencies of hashed word and word-shape unigrams and bigrams."""
    words = split_words(texts)
    hashes = hash_words(split_words(pc.ascii_lower(texts)))
    text_ids = segment_ids(words.counts)
    same_text = text_ids[1:] == text_ids[:-1]
    keys = [np.arange(len(texts)) << FEATURE_BITS | BIAS]
    for unigrams in (
        hashes,
        splitmix64(_word_shapes(words, same_text & (hashes[1:] == hashes[:-1]))),
    ):
        for ngrams, ngram_text_ids in (
            (unigrams, text_ids),
            (
                (unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:])[same_text],
                text_ids[1:][same_text],
            ),
        ):
            features = (ngrams * HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            keys.append(ngram_text_ids << FEATURE_BITS | np.maximum(features, BIAS + 1))
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    rows = keys[key_offsets[:-1]] >> FEATURE_BITS
    features = keys[key_offsets[:-1]] & N_FEATURES - 1
    values = np.where(
        features == BIAS,
        1,
        np.sqrt(np.diff(key_offsets) / np.maximum(words.counts, 1)[rows]),
    )
    return SparseRows(features, values, lengths_to_offsets(np.bincount(rows)))


def _word_shapes(words: WordSpans, repeats_previous: np.ndarray) -> np.ndarray:
    """Encode word shapes, which generalise to unseen words.

    A shape combines the character classes of the first and last two bytes with whether the word repeats the previous one.
    """
    shapes = np.zeros(len(words.starts), np.uint64)
    shapes[1:] = repeats_previous
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _SHAPE_OF[words.data[positions]]
    return shapes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _run_training_round(
    examples_df: DataFrame, n_shards: int, state: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Run one training round and return the sum of the shards' state deltas.

    Deltas are aggregated on the executors, so the driver collects at most one row per feature.
    """
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        batches = [
            (extract_features(chunk["text"]), chunk["label"].to_pylist())
            for chunk in split_batches(shard.sort_by("lot").to_batches(), "text")
        ]
        for rows, labels in batches * max(1, round(SHARD_EXAMPLES / len(shard))):
            for start, end, label in zip(
                rows.offsets[:-1], rows.offsets[1:], labels, strict=True
            ):
                ftrl.update(
                    local_state, rows.features[start:end], rows.values[start:end], label
                )
        z, n = local_state - broadcast_state.value
        return pa.table({"feature": np.arange(N_FEATURES), "z": z, "n": n}).filter(
            z != 0
        )

    shards = examples_df.withColumn("shard", pmod("lot", lit(n_shards))).groupBy(
        "shard"
    )
    sums = (
        shards.applyInArrow(train_shard, "feature long, z double, n double")
        .groupBy("feature")
        .sum("z", "n")
        .toArrow()
    )
    broadcast_state.destroy()
    deltas = np.zeros_like(state)
    deltas[:, sums["feature"].to_numpy()] = (
        sums["sum(z)"].to_numpy(),
        sums["sum(n)"].to_numpy(),
    )
    return deltas
