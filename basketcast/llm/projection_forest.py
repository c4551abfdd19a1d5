"""Random-projection spill trees, with depth and tree count tuned to a table of vectors.

Embeddings are often anisotropic. Hyperplanes through the origin would leave most of them on one side, so all
hyperplanes pass through a central pivot instead. The pivot and the distances to it are computed without sampling.
"""

import dataclasses
import math
from collections.abc import Iterator, Mapping
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, posexplode, size

from basketcast.llm.arrays import flatten_lists, splitmix64
from basketcast.llm.batches import Batches

# The nodes at each tree level pick from this many random directions, so trees do not need to be stored.
DIRECTIONS_PER_LEVEL = 16
# Assume that each level separates at least 20% of the pairs, however similar the vectors are.
MAX_CHILD_SHARE = 0.8
# Clustered data gets larger leaves once its leaves per vector would exceed this multiple of the isotropic baseline.
LEAF_SIZE_FACTOR = 2
# Limit on enlarging leaves: beyond this size, pairwise comparison within a leaf costs more than additional trees.
MAX_LEAF_SIZE = 32_768
# Histogram bins per unit of distance from the pivot.
RADIUS_STEPS = 200


@dataclasses.dataclass(frozen=True)
class ProjectionForest:
    """A forest of spill trees whose nodes split on random hyperplanes through ``pivot``.

    A vector within ``spill`` of a hyperplane, in standard deviations of the projection, is assigned to both children.
    Vectors whose dimension differs from the pivot's use the origin instead.
    """

    n_trees: int
    depth: int
    spill: float
    seed: int
    pivot: tuple[float, ...] = ()

    @property
    def leaves_per_vector(self) -> float:
        """The expected number of leaves that a vector is assigned to."""
        return self.n_trees * (2 * NormalDist().cdf(self.spill)) ** self.depth

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit vectors to leaves, returning a row index and a leaf id for each assignment."""
        n_rows, n_dimensions = unit_vectors.shape
        centered = center_on_pivot(self.pivot, unit_vectors)
        directions = centered / np.linalg.norm(centered, axis=1, keepdims=True)
        assignments = []
        for tree in range(self.n_trees):
            rng = np.random.default_rng([self.seed, tree, n_dimensions])
            rows = np.arange(n_rows)
            nodes = np.full(n_rows, rng.integers(1 << 63), np.uint64)
            for _ in range(self.depth):
                projections = directions @ rng.standard_normal(
                    (n_dimensions, DIRECTIONS_PER_LEVEL)
                )
                margins = projections[rows, nodes % np.uint64(DIRECTIONS_PER_LEVEL)]
                left_mask = margins < self.spill
                right_mask = margins >= -self.spill
                rows = np.append(rows[left_mask], rows[right_mask])
                nodes = splitmix64(np.append(nodes[left_mask], ~nodes[right_mask]))
            assignments.append((rows, nodes.view(np.int64)))
        rows, leaves = zip(*assignments, strict=True)
        return np.concatenate(rows), np.concatenate(leaves)


@dataclasses.dataclass(frozen=True)
class Cloud:
    """Distribution statistics of unit vectors around a ``pivot``.

    ``radii`` is a histogram of distances to the pivot, and ``mean_cosine`` is the mean pairwise cosine similarity
    after centering on it.
    """

    pivot: tuple[float, ...]
    radii: Mapping[float, int]
    mean_cosine: float = 0.0

    @classmethod
    def of(cls, vectors_df: DataFrame, threshold: float) -> "Cloud":
        """Compute the statistics of a materialized ``embedding`` column.

        The pivot lies in the direction of the mean of the vectors with the most common dimension.
        """
        dimension_counts_df = vectors_df.groupBy(
            size("embedding").alias("length")
        ).count()
        dimension, count = dimension_counts_df.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if not count:
            return cls((), {1.0: 1})
        mean = (
            _sum_unit_vectors(
                vectors_df.select("embedding").filter(size("embedding") == dimension)
            )
            / count
        )
        # Beyond this norm, two matching vectors could lie on opposite sides of the pivot and be split by every hyperplane.
        max_pivot_norm = math.sqrt((1 + threshold) / 2) - math.sqrt((1 - threshold) / 2)
        pivot = tuple(
            (mean * max_pivot_norm / max(np.linalg.norm(mean), max_pivot_norm)).tolist()
        )
        squared_residual = np.sum((mean - pivot) ** 2)
        mean_cosine = min(squared_residual / (squared_residual + 1 - mean @ mean), 1.0)
        return cls(
            pivot, _count_radii(vectors_df.select("embedding"), pivot), mean_cosine
        )

    def forest(
        self, threshold: float, recall: float, leaf_size: int, spill: float, seed: int
    ) -> ProjectionForest:
        """Build a forest in which pairs at the similarity ``threshold`` share a leaf with probability ``recall``.

        Pairs are assumed to be distributed like the vectors. The depth trades leaf size against leaf count and never
        reduces recall.
        """
        n_vectors = sum(self.radii.values())
        bin_weights = np.array(list(self.radii.values())) / n_vectors
        cosines = [
            1 - (1 - threshold) / max(radius**2, 1 - threshold) for radius in self.radii
        ]
        collision_probs = np.array(
            [_collision_probability(cosine, spill) for cosine in cosines]
        )
        child_share = _expected_child_share(self.mean_cosine, spill)

        def required_depth(share_per_level: float) -> int:
            return max(
                math.ceil(math.log(leaf_size / n_vectors) / math.log(share_per_level)),
                0,
            )

        def estimate_cost(forest: ProjectionForest) -> float:
            return forest.leaves_per_vector * max(
                n_vectors * child_share**forest.depth, MAX_LEAF_SIZE
            )

        baseline_depth = required_depth(_expected_child_share(0.0, spill))
        baseline = ProjectionForest(
            num_trees_for_recall(recall, threshold, baseline_depth, spill),
            baseline_depth,
            spill,
            seed,
        )
        leaf_budget = LEAF_SIZE_FACTOR * baseline.leaves_per_vector
        candidates = [
            ProjectionForest(
                _min_trees(recall, collision_probs**depth, bin_weights),
                depth,
                spill,
                seed,
                self.pivot,
            )
            for depth in range(required_depth(child_share) + 1)
        ]
        min_depth = max(
            forest.depth
            for forest in candidates
            if forest.leaves_per_vector <= leaf_budget
        )
        return min(candidates[min_depth:], key=estimate_cost)


def num_trees_for_recall(recall: float, cosine: float, depth: int, spill: float) -> int:
    """Return the tree count at which a pair with this pivot-centered cosine shares a leaf with probability ``recall``."""
    return _min_trees(
        recall, np.array([_collision_probability(cosine, spill) ** depth]), np.ones(1)
    )


def center_on_pivot(pivot: tuple[float, ...], unit_vectors: np.ndarray) -> np.ndarray:
    """Subtract the pivot from each row, or return the rows unchanged if the dimensions differ."""
    return unit_vectors - pivot if unit_vectors.shape[1] == len(pivot) else unit_vectors


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors into the rows of a float64 matrix, zero-padding shorter vectors."""
    values, lengths = flatten_lists(vectors)
    rows = np.zeros((len(lengths), lengths.max()))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and ``normalize_rows`` output."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_rows(vectors.take(indices))


def _collision_probability(cosine: float, spill: float) -> float:
    """Estimate the probability that two vectors share a child after one split.

    A split separates them if it falls between their projections and outside the spill margin of both.
    """
    normal = NormalDist()
    gap = math.sqrt(2 - 2 * cosine)
    margin = 2 * spill / gap
    effective_gap = 2 * gap * (normal.pdf(margin) - margin * normal.cdf(-margin))
    return 1 - min(effective_gap * normal.pdf(0) / math.sqrt((1 + cosine) / 2), 0.5)


def _expected_child_share(mean_cosine: float, spill: float) -> float:
    """Return the expected fraction of a node's vectors that land in the same child as a given vector."""
    return min(
        1 - math.acos(mean_cosine) / math.pi + NormalDist().cdf(spill) - 0.5,
        MAX_CHILD_SHARE,
    )


def _min_trees(
    recall: float, collision_probs: np.ndarray, bin_weights: np.ndarray
) -> int:
    """Return the fewest trees that reach ``recall``, given each bin's per-tree collision probability and share of pairs."""

    def meets_recall(n_trees: int) -> bool:
        return bin_weights @ (1 - collision_probs) ** n_trees <= 1 - recall

    lower_bound = 0
    for bit in reversed(range(62)):
        lower_bound += 0 if meets_recall(lower_bound + (1 << bit)) else 1 << bit
    return lower_bound + 1


def _sum_unit_vectors(vectors_df: DataFrame) -> np.ndarray:
    def sum_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"sums": [normalize_rows(batch["embedding"]).sum(axis=0)]})
            for batch in batches
        )

    partial_sums_df = vectors_df.mapInArrow(sum_batches, "sums array<double>").select(
        posexplode("sums")
    )
    return (
        partial_sums_df.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
    )


def _count_radii(vectors_df: DataFrame, pivot: tuple[float, ...]) -> dict[float, int]:
    """Build a histogram of distances to the pivot. No distance exceeds 2, which bounds the number of bins collected."""

    def compute_radii(batches: Batches) -> Batches:
        for _, unit_vectors in (
            group
            for batch in batches
            for group in normalize_by_dimension(batch["embedding"])
        ):
            yield pa.record_batch(
                {"radius": np.linalg.norm(center_on_pivot(pivot, unit_vectors), axis=1)}
            )

    radius_bin = floor(col("radius") * RADIUS_STEPS) / RADIUS_STEPS
    return dict(
        sorted(
            vectors_df.mapInArrow(compute_radii, "radius double")
            .groupBy(radius_bin)
            .count()
            .collect()
        )
    )
