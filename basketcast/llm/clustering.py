"""K-means clustering of embeddings (Lloyd's algorithm), using integers so results are independent of partitioning.

The vectors are quantized, transformed and materialized once. Each iteration is then a single scan: every task assigns
vectors with ``hadamard.find_nearest_centroids`` and computes per-cluster partial sums, and only those are shuffled.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, sha2, size

from basketcast.functions.scores import all_finite
from basketcast.llm import hadamard
from basketcast.llm.arrays import unflatten_lists, flatten_lists, run_offsets
from basketcast.llm.batches import Batches
from basketcast.llm.groups import deduplicate_by_key
from basketcast.session import limit, materialize, create_small_df

# Approximate number of vector-centroid pairs that a task evaluates at a time.
MAX_PAIRS_PER_BATCH = 1 << 16
# Squaring a larger integer component would overflow 64 bits.
MAX_COMPONENT = 1 << 32

_CARRY = 1 << 32


@dataclass(frozen=True)
class QuantizationGrid:
    """The expected embedding dimension and quantization scale: each component x maps to floor(scale * x)."""

    dimensions: int = 64
    scale: int = 1024

    @property
    def width(self) -> int:
        """The number of coefficients; vectors are zero-padded to a power of two."""
        return 1 << (self.dimensions - 1).bit_length()

    def filled_up(self, components: np.ndarray) -> np.ndarray:
        """Reshape flattened components to one row per vector and zero-pad each row to ``width``."""
        return np.pad(
            components.reshape(-1, self.dimensions),
            ((0, 0), (0, self.width - self.dimensions)),
        )

    def coefficients(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id`` and the Walsh-Hadamard ``coefficients`` of each valid embedding."""
        df = embeddings.select(
            "vec_id", col("embedding").cast("array<double>").alias("embedding")
        )
        valid_df = df.filter(
            (size("embedding") == self.dimensions) & all_finite(col("embedding"))
        )

        @arrow_udf("array<long>")
        def quantize_and_transform(embedding: pa.Array) -> pa.Array:
            components = np.floor(self.scale * flatten_lists(embedding)[0])
            if np.abs(components).max(initial=0) > MAX_COMPONENT:
                raise OverflowError(
                    f"components beyond {MAX_COMPONENT / self.scale:g} need a lower scale"
                )
            return _matrix_to_list_array(hadamard.transform(self.filled_up(components)))

        deduplicated_df = deduplicate_by_key(valid_df, "vec_id", "embedding")
        return deduplicated_df.select(
            "vec_id", quantize_and_transform("embedding").alias("coefficients")
        )


@dataclass(frozen=True)
class Clustering:
    """A k-means model: integer ``centroids`` (one per row) and materialized training coefficients (``members``)."""

    grid: QuantizationGrid
    centroids: np.ndarray
    members: DataFrame

    @classmethod
    def from_table(
        cls,
        clusters: DataFrame,
        embeddings: DataFrame,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> "Clustering":
        """Load centroids from saved ``clusters()`` output to assign ``embeddings`` or resume training on them."""
        max_clusters = _max_clusters(clusters, grid)
        values, lengths = flatten_lists(
            clusters.orderBy("cluster").limit(max_clusters + 1).toArrow()["centroid"]
        )
        if len(lengths) > max_clusters or (lengths != grid.dimensions).any():
            raise ValueError(
                f"expected at most {max_clusters} centroids of {grid.dimensions} components"
            )
        return cls(
            grid,
            grid.filled_up(values),
            materialize(grid.coefficients(embeddings), "coefficients"),
        )

    def assignments(self, embeddings: DataFrame | None = None) -> DataFrame:
        """Return ``vec_id``, nearest ``cluster`` and squared ``distance`` for ``embeddings`` (default: the members)."""
        vectors_df = (
            self.members if embeddings is None else self.grid.coefficients(embeddings)
        )
        centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(
            hadamard.transform(self.centroids)
        )

        def assign_clusters(batches: Batches) -> Batches:
            for batch, _, cluster, distance in _assign_to_centroids(
                batches, centroids_bc.value
            ):
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "cluster": np.int32(cluster),
                        "distance": distance,
                    }
                )

        schema = f"vec_id {vectors_df.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
        return vectors_df.filter(lit(len(self.centroids) > 0)).mapInArrow(
            assign_clusters, schema
        )

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and the total ``inertia``."""
        sizes, inertias, _ = self._totals
        if sum(inertias) >= 2**63:
            raise OverflowError(
                "the inertia does not fit into 64 bits; it needs a lower scale"
            )
        rows = [
            {
                "cluster": cluster_id,
                "centroid": centroid,
                "size": sizes[cluster_id],
                "cluster_inertia": inertias[cluster_id],
            }
            for cluster_id, centroid in enumerate(
                self.centroids[:, : self.grid.dimensions].tolist()
            )
        ]
        schema = "cluster int, centroid array<long>, size long, cluster_inertia long"
        inertia = lit(sum(inertias)).cast("long")
        return create_small_df(self.members.sparkSession, rows, schema).withColumn(
            "inertia", inertia
        )

    def improved(self) -> "Clustering":
        """Run one Lloyd iteration, updating each non-empty cluster's centroid to its mean, rounded down."""
        sizes, _, sums = self._totals
        new_centroids = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], self.centroids
        )
        return Clustering(self.grid, new_centroids, self.members)

    def after(self, rounds: int) -> "Clustering":
        """Run up to ``rounds`` iterations, stopping early once the centroids converge."""
        clustering = self
        for _ in range(rounds):
            updated = clustering.improved()
            if np.array_equal(updated.centroids, clustering.centroids):
                break
            clustering = updated
        return clustering

    @functools.cached_property
    def _totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each cluster's size, inertia (sum of squared distances) and component-wise vector sum."""
        shape = len(self.centroids), 3 + self.grid.width
        centroids_bc = self.members.sparkSession.sparkContext.broadcast(
            hadamard.transform(self.centroids)
        )

        def aggregate_partition(batches: Batches) -> Batches:
            totals = np.zeros(shape, np.int64)
            for _, vectors, cluster, distance in _assign_to_centroids(
                batches, centroids_bc.value
            ):
                order = np.argsort(cluster)
                starts = run_offsets(cluster[order])[:-1]
                # Sum the high and low 32 bits of the distances separately to avoid silent integer overflow.
                terms = np.column_stack(
                    [np.ones_like(distance), *np.divmod(distance, _CARRY), vectors]
                )
                sums = np.add.reduceat(terms[order], starts)
                sums[:, 3:] = hadamard.inverse(sums[:, 3:])
                totals[cluster[order[starts]]] += sums
            carry, totals[:, 2] = np.divmod(totals[:, 2], _CARRY)
            totals[:, 1] += carry
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "value": totals[totals != 0]}
            )

        members_df = self.members.filter(lit(len(self.centroids) > 0))
        partial_sums_df = members_df.select("coefficients").mapInArrow(
            aggregate_partition, "cell long, value long"
        )
        cells = (
            partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        centroids_bc.destroy()
        totals = np.zeros(shape, np.int64)
        totals.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return (
            totals[:, 0],
            totals[:, 1].astype(object) * _CARRY + totals[:, 2].astype(object),
            totals[:, 3:],
        )


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = 8,
    rounds: int = 10,
    seed: int = 0,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Clustering:
    """Run k-means on rows of ``vec_id`` and ``embedding``, using squared Euclidean distance on the ``grid``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Distance
    ties go to the lowest cluster id, and an empty cluster keeps its centroid. Iteration stops early once the centroids
    converge.

    Rows are dropped if the id is null or the embedding is null, has the wrong dimension, or contains null or non-finite
    components. Valid rows are deduplicated by id, keeping the greatest embedding; identical vectors with different ids
    are all kept. The number of clusters is capped at the number of vectors, so empty input has no clusters. Other
    columns are ignored. Results are exact even for outliers. Overflow is raised only if a squared component (by default
    from 4.2 million before scaling) or a distance to the nearest centroid does not fit in 64 bits.
    """
    max_clusters = _max_clusters(embeddings, grid)
    if not 1 <= n_clusters <= max_clusters:
        raise ValueError(
            f"every task holds all centroids, so spark.basketcast.maxModelWeights allows 1 to {max_clusters}"
        )
    members_df = materialize(grid.coefficients(embeddings), "coefficients")
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_coefficients = flatten_lists(
        members_df.orderBy(sample_key).limit(n_clusters).toArrow()["coefficients"]
    )[0]
    return Clustering(
        grid, hadamard.inverse(initial_coefficients.reshape(-1, grid.width)), members_df
    ).after(rounds)


def _max_clusters(df: DataFrame, grid: QuantizationGrid) -> int:
    return limit(df.sparkSession, "maxModelWeights") // grid.width


def _assign_to_centroids(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their coefficient matrix, nearest centroid indices and squared distances."""
    for batch in batches:
        chunk_size = math.ceil(MAX_PAIRS_PER_BATCH / len(centroids))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = flatten_lists(chunk["coefficients"])[0].reshape(len(chunk), -1)
            yield chunk, vectors, *hadamard.find_nearest_centroids(vectors, centroids)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return unflatten_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
