"""The habit model: four linear prediction heads over order history features computed in Spark.

It captures product popularity, the customer's purchase frequency and recency, and which baskets a product tends to follow.
The last basket is encoded as a low-dimensional random projection, so the weight count is linear in the catalogue size.
"""

import dataclasses
import functools
import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    col,
    element_at,
    greatest,
    lit,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from basketcast.functions.baskets import array_sum
from basketcast.models.features import count_habits, with_purchases
from basketcast.models.heads import (
    FEATURE_TYPES,
    OUTPUT_SCHEMA,
    PredictionHeads,
    as_predictions,
)
from basketcast.models.partial_sums import pack, unpack
from basketcast.models.rankings import RANKING_SCHEMA
from basketcast.operators.projection import with_column_evaluated_once
from basketcast.operators.samples import SLOTS, truncated_history_codes
from basketcast.operators.vocabulary import Vocabulary
from basketcast.sources.files import FileSystem


@dataclass(frozen=True)
class HabitModel:
    """A habit model. ``width`` and ``seed`` define the random projection; training sets ``heads`` and ``weights``."""

    width: int
    seed: int
    heads: PredictionHeads | None = None
    weights: np.ndarray | None = None

    kind = "habit"

    def describe(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
    ) -> DataFrame:
        """Add the feature columns required by the prediction heads."""
        habits = arrow_udf(_flatten_habits, FEATURE_TYPES["habits"])("purchases")
        return (
            self._with_inputs(histories, vocabulary, slots)
            .withColumn("habits", habits)
            .drop("purchases")
        )

    def heads_for(self, examples: DataFrame, n_products: int) -> PredictionHeads:
        """Create prediction heads that match the feature dimensions of ``examples``."""
        n_habits, n_seen, n_sizes = examples.select(
            *map(F.size, ("habits", "seen", "sizes"))
        ).first()
        return PredictionHeads(n_products, self.width, n_habits // n_seen, n_sizes)

    def with_heads(self, heads: PredictionHeads, weights: np.ndarray) -> "HabitModel":
        """Return a copy of the model with the given heads and trained weights."""
        return dataclasses.replace(self, heads=heads, weights=weights)

    def predict(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
    ) -> DataFrame:
        """Add ``logits``, ``top_products`` and the three regression estimates."""

        def predict_batch(
            heads: PredictionHeads, weights: np.ndarray, batch: pa.RecordBatch
        ) -> pa.Array:
            return as_predictions(*heads.predict(weights, batch))

        return self._apply(histories, vocabulary, slots, predict_batch, OUTPUT_SCHEMA)

    def rank(
        self,
        histories: DataFrame,
        label: Column,
        vocabulary: Vocabulary,
        slots: int = SLOTS,
    ) -> DataFrame:
        """Like ``predict``, but add the rank and loss of ``label`` instead of the logits."""
        return self._apply(
            histories,
            vocabulary,
            slots,
            PredictionHeads.rank,
            RANKING_SCHEMA,
            label.alias("label_no"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HabitModel":
        """Load a model written by ``save``."""
        fs = FileSystem(spark, path)
        shape = json.loads(fs.read(f"{path}/shape.json"))
        return cls(
            shape["width"],
            shape["seed"],
            PredictionHeads(*shape["heads"]),
            *unpack(fs.read(f"{path}/weights.npz")),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        fs, heads = FileSystem(spark, path), self.heads
        head_dims = [heads.n_products, heads.n_context, heads.n_habits, heads.n_sizes]
        shape = {"width": self.width, "seed": self.seed, "heads": head_dims}
        fs.create(f"{path}/shape.json", json.dumps(shape).encode())
        fs.create(f"{path}/weights.npz", pack([self.weights]))

    def _apply(
        self,
        histories: DataFrame,
        vocabulary: Vocabulary,
        slots: int,
        score_fn: Callable[[PredictionHeads, np.ndarray, pa.RecordBatch], pa.Array],
        schema: str,
        *extra_cols: Column,
    ) -> DataFrame:
        heads = self.heads
        broadcast_weights = self._shipped_weights

        @arrow_udf(schema)
        def score(inputs: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(inputs)
            return score_fn(
                heads,
                broadcast_weights.value,
                batch.append_column("habits", _flatten_habits(batch["purchases"])),
            )

        inputs = struct("context", "seen", "sizes", "purchases", *extra_cols)
        features_df = with_column_evaluated_once(
            self._with_inputs(histories, vocabulary, slots), "scored", inputs
        )
        return features_df.withColumn("scored", score("scored")).select(
            *histories.columns, "scored.*"
        )

    def _with_inputs(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int
    ) -> DataFrame:
        """Add the feature columns, with ``purchases`` in place of the ``habits`` derived from it."""
        last_basket = element_at(truncated_history_codes(histories, slots), -1)
        purchases_df = with_purchases(
            vocabulary.encode(histories, last_basket=last_basket), vocabulary, slots
        )
        features = {
            "context": self._projected(col("last_basket")),
            "seen": col("seen"),
            # Compress outliers so that a single bulk order cannot skew an estimate.
            "sizes": transform("basic_sizes", lambda size: asinh(size)),
        }
        typed_cols = (
            value.cast(FEATURE_TYPES[name]).alias(name)
            for name, value in features.items()
        )
        return purchases_df.select(*histories.columns, *typed_cols, "purchases")

    @functools.cached_property
    def _shipped_weights(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.weights)

    def _projected(self, basket: Column) -> Column:
        """Hash each product to ``width`` random signs and sum them over the basket, scaled to roughly unit norm."""

        def project_onto_axis(axis: Column) -> Column:
            signs = transform(
                basket, lambda product: signum(xxhash64(product, axis, lit(self.seed)))
            )
            return array_sum(signs) / sqrt(
                self.width * greatest(F.size(basket), lit(1))
            )

        return transform(sequence(lit(1), lit(self.width)), project_onto_axis)


def _flatten_habits(purchases: pa.Array) -> pa.Array:
    """Compute the habit features and flatten them into one float32 list per history."""
    habits = count_habits(purchases)
    offsets = habits.values.offsets.take(habits.offsets.to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(offsets, habits.values.values.cast(pa.float32()))
