"""Attention network model: weight table serialization and distributed inference on order histories."""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, flatten, size, transform

from basketcast.columns import PAD_NO
from basketcast.functions.baskets import pad_basket
from basketcast.models.attention import (
    ESTIMATE_FLOOR,
    OUTPUT_HEADS,
    ForwardPass,
    WeightLayout,
    count_weights,
    build_weight_layout,
    split_weights,
)
from basketcast.models.heads import (
    FEATURE_TYPES,
    OUTPUT_SCHEMA,
    PredictionHeads,
    as_predictions,
)
from basketcast.models.partial_sums import matrix_to_lists, lists_to_matrix
from basketcast.models.rankings import RANKING_SCHEMA, as_rankings, reduce_logits
from basketcast.operators.batching import SAMPLE_SORT_COLUMNS
from basketcast.operators.samples import SLOTS, truncated_history_codes
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import limit

# Samples per forward pass, kept small so that intermediate arrays fit in the CPU cache.
SCORING_BATCH = 64
# Initial LSTM biases (input, forget, candidate and output gates) that make the cell state a slowly decaying sum.
DECAYING_SUM_GATE_BIASES = (-2.0, 3.0, 0.0, 3.0)


@dataclass(frozen=True)
class Network:
    """An attention network with all weights stored in one flat vector.

    The weight table has one row per ``layer_name`` and output ``row_no``, holding ``weights`` and a ``bias``.
    """

    layout: WeightLayout
    weights: np.ndarray

    kind = "network"

    @classmethod
    def from_table(cls, table: DataFrame) -> "Network":
        """Build a network from a weight table; raise if it exceeds the size limit or does not match the layout."""
        check_model_size(
            table.sparkSession, table.agg(F.sum(size("weights") + 1)).first()[0] or 0
        )
        rows = (
            table.select("layer_name", "row_no", "weights", "bias")
            .toArrow()
            .sort_by("row_no")
        )
        layers = {
            name: rows.filter(pc.field("layer_name") == name)
            for name in rows["layer_name"].unique().to_pylist()
        }
        matrices = {
            name: lists_to_matrix(layer["weights"].combine_chunks())
            for name, layer in layers.items()
        }
        shapes = {name: matrix.shape for name, matrix in matrices.items()}

        layout = build_weight_layout(*shapes.get("embedding", (0, 0)))
        if shapes != layout:
            mismatched = sorted(
                name
                for name in {*shapes, *layout}
                if shapes.get(name) != layout.get(name)
            )
            raise ValueError(
                f"these layers are missing, surplus or of the wrong shape: {', '.join(mismatched)}"
            )
        flat_weights = np.empty(count_weights(layout), np.float32)
        for name, (matrix, bias) in split_weights(flat_weights, layout).items():
            matrix[:], bias[:] = matrices[name], layers[name]["bias"].to_numpy()
        return cls(layout, flat_weights)

    @classmethod
    def reservoir(cls, popularity: np.ndarray, width: int, seed: int) -> "Network":
        """Initialize a reservoir network whose hidden layers encode the history, so only output layers need training.

        Half of the units track products, one unit for each of the most popular, and the other half track order totals.
        """
        rng = np.random.default_rng(seed)
        layout = build_weight_layout(len(popularity), width)
        half = width // 2
        check_model_size(SparkSession.active(), count_weights(layout))
        flat_weights = np.zeros(count_weights(layout), np.float32)
        layers = split_weights(flat_weights, layout)
        for name, (matrix, _) in layers.items():
            if name.endswith(".norm"):
                matrix[:] = 1
            elif name in ("fuse.skip", "products.hidden"):
                np.fill_diagonal(matrix, 1)
            elif name.endswith(".hidden"):
                matrix[:] = rng.standard_normal(matrix.shape) / np.sqrt(width)

        embedding = layers["embedding"][0]
        popular_products = np.argsort(-popularity, stable=True)[:half]
        embedding[:, :half] = rng.standard_normal((len(embedding), half)) / np.sqrt(
            width
        )
        embedding[popular_products] = np.eye(len(popular_products), width)
        embedding[PAD_NO] = 0
        layers["encoder"][0][half:, 0], layers["encoder"][1][half:] = (
            rng.standard_normal((2, half))
        )
        np.fill_diagonal(layers["lstm.input"][0][2 * width :], 1)
        layers["lstm.input"][1][:] = np.repeat(DECAYING_SUM_GATE_BIASES, width)
        return cls(layout, flat_weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the network to a weight table; the inverse of ``from_table``."""
        layer_tables = [
            pa.table(
                {
                    "layer_name": [name] * len(bias),
                    "row_no": np.arange(len(bias), dtype=np.int32),
                    "weights": matrix_to_lists(matrix),
                    "bias": bias,
                }
            )
            for name, (matrix, bias) in split_weights(self.weights, self.layout).items()
        ]
        return spark.createDataFrame(pa.concat_tables(layer_tables).combine_chunks())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network written by ``save``."""
        return cls.from_table(spark.read.parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weight table as Parquet to a new directory."""
        self.to_table(spark).write.parquet(path)

    def predict(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
    ) -> DataFrame:
        """Add ``logits``, ``top_products`` and the three estimates, computed in double precision."""
        return self._apply(
            histories,
            vocabulary,
            slots,
            ForwardPass.outputs,
            as_predictions,
            OUTPUT_SCHEMA,
        )

    def rank(
        self,
        histories: DataFrame,
        label: Column,
        vocabulary: Vocabulary,
        slots: int = SLOTS,
    ) -> DataFrame:
        """Like ``predict``, but add the rank and loss of ``label`` instead of the logits."""

        def rank_batch(
            net: ForwardPass,
            products: np.ndarray,
            totals: np.ndarray,
            labels: np.ndarray,
        ) -> list[np.ndarray]:
            return reduce_logits(*net.outputs(products, totals), labels)

        return self._apply(
            histories, vocabulary, slots, rank_batch, as_rankings, RANKING_SCHEMA, label
        )

    def describe(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
    ) -> DataFrame:
        """Add the inputs of the four output layers as feature columns for ``PredictionHeads``."""

        def to_feature_struct(context: np.ndarray, *sizes: np.ndarray) -> pa.Array:
            list_arrays = [
                matrix_to_lists(np.float32(values))
                for values in (context, np.hstack(sizes))
            ]
            return pa.StructArray.from_arrays(list_arrays, ["context", "sizes"])

        schema = "context array<float>, sizes array<float>"
        features_df = self._apply(
            histories,
            vocabulary,
            slots,
            ForwardPass.head_inputs,
            to_feature_struct,
            schema,
        )
        return features_df.withColumns(
            {name: array().cast(FEATURE_TYPES[name]) for name in ("seen", "habits")}
        )

    def heads_for(self, examples: DataFrame, n_products: int) -> PredictionHeads:
        """Return trainable prediction heads that match the output layers."""
        return PredictionHeads(
            n_products,
            self.layout["products.out"][1],
            0,
            self.layout["qty.out"][1],
            ESTIMATE_FLOOR,
        )

    def with_heads(self, heads: PredictionHeads, weights: np.ndarray) -> "Network":
        """Return a copy of the network with its output layers set to ``weights``."""
        flat_weights = self.weights.copy()
        head_weights = heads.split(weights)
        layers = split_weights(flat_weights, self.layout)
        for name, rows in zip(
            OUTPUT_HEADS, [head_weights.by_product, *head_weights.by_estimate[:, None]]
        ):
            matrix, bias = layers[f"{name}.out"]
            matrix[:], bias[:] = rows[:, :-1], rows[:, -1]
        return Network(self.layout, flat_weights)

    def _apply(
        self,
        histories: DataFrame,
        vocabulary: Vocabulary,
        slots: int,
        forward_fn: Callable[..., list[np.ndarray]],
        to_struct: Callable[..., pa.Array],
        schema: str,
        *extra_cols: Column,
    ) -> DataFrame:
        n_products = self.layout["embedding"][0]
        layout = self.layout
        broadcast_weights = self._shipped_weights
        if n_products != vocabulary.size:
            raise ValueError(
                f"the network knows {n_products} products but the vocabulary lists {vocabulary.size}"
            )

        @arrow_udf(schema)
        def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            net = ForwardPass(broadcast_weights.value.astype(np.float64), layout)
            for product_slots, step_totals, *extra_arrays in batches:
                totals = lists_to_matrix(step_totals).astype(np.float64)
                products = lists_to_matrix(product_slots).reshape(*totals.shape, -1)
                split_indices = range(SCORING_BATCH, len(totals), SCORING_BATCH)
                chunks = zip(
                    *(
                        np.split(np.asarray(values), split_indices)
                        for values in (products, totals, *extra_arrays)
                    )
                )
                yield to_struct(
                    *map(
                        np.concatenate,
                        zip(*(forward_fn(net, *chunk) for chunk in chunks)),
                    )
                )

        encoded_df = vocabulary.encode(
            histories, product_slots=truncated_history_codes(histories, slots)
        )
        if set(SAMPLE_SORT_COLUMNS) <= set(histories.columns):
            # Sort so that overlapping windows land in the same batch, where they are much cheaper to score.
            encoded_df = encoded_df.sortWithinPartitions(*SAMPLE_SORT_COLUMNS)
        product_slots = flatten(
            transform("product_slots", lambda basket: pad_basket(basket, slots, "int"))
        )
        scored_df = encoded_df.withColumn(
            "scored",
            score(
                product_slots, col("hist_total_qty").cast("array<float>"), *extra_cols
            ),
        )
        return scored_df.select(*histories.columns, "scored.*")

    @functools.cached_property
    def _shipped_weights(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.weights)


def check_model_size(spark: SparkSession, n_weights: int) -> None:
    """Raise ``ValueError`` if the model is too large to broadcast to every task."""
    max_weights = limit(spark, "maxModelWeights")
    if n_weights > max_weights:
        raise ValueError(
            f"a model of {n_weights} weights exceeds spark.basketcast.maxModelWeights = {max_weights}; "
            "use a vocabulary of the frequent products, or raise the limit"
        )
