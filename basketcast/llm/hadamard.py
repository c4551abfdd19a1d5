"""Exact nearest-centroid search for integer vectors, using partial distances over Walsh-Hadamard coefficients.

The transform uses only addition and subtraction, and scales every squared distance by the number of components. The sum
of squared differences over a prefix of the coefficients is thus an exact lower bound; the full sum gives the distance.
"""

import itertools
import math

import numpy as np

# Number of coefficients compared for every vector-centroid pair. Each later stage doubles the number compared.
FIRST_STAGE_WIDTH = 8


def transform(vectors: np.ndarray) -> np.ndarray:
    """Return the Walsh-Hadamard coefficients of each row in sequency order. The width must be a power of two.

    Applying the transform twice returns the original rows multiplied by their width.
    """
    n_rows, width = vectors.shape
    values, stride = vectors.astype(np.int64), 1
    while stride < width:
        left, right = np.moveaxis(
            values.reshape(n_rows, width // (2 * stride), 2, stride), 2, 0
        )
        values = np.stack([left + right, left - right], 2)
        stride = 2 * stride
    return values.reshape(n_rows, width)[:, _sequency_order(width)]


def inverse(coefficients: np.ndarray) -> np.ndarray:
    """Reconstruct vectors from their Walsh-Hadamard coefficients."""
    return transform(coefficients) // coefficients.shape[1]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given coefficients, return each vector's nearest centroid index (lowest on ties) and squared distance.

    The 64-bit pass clips very large differences, so their sums remain lower bounds. Only vectors whose best sum may have
    been clipped are recomputed with arbitrary-precision integers, so outliers do not slow down other vectors.
    """
    width = vectors.shape[1]
    nearest_idx, sums = _select_nearest(vectors, centroids)
    distances = sums // width
    if len(outlier_idx := np.flatnonzero(sums >= _max_safe_difference(width) ** 2)):
        nearest_idx[outlier_idx], exact_sums = _select_nearest(
            vectors[outlier_idx].astype(object), centroids.astype(object)
        )
        if exact_sums.max() // width >= 2**63:
            raise OverflowError("distances beyond 64 bits need a lower scale")
        distances[outlier_idx] = exact_sums // width
    return nearest_idx, distances


def prune_centroid_candidates(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector-centroid pairs that survive pruning, with their full sums of squared differences.

    The closest centroid after the first stage is evaluated in full to set an upper bound. Other centroids are pruned as
    soon as their partial sum strictly exceeds that bound, so all ties for the nearest centroid are retained.
    """
    width = vectors.shape[1]
    max_difference = _max_safe_difference(width)

    def sum_squares(differences: np.ndarray) -> np.ndarray:
        if differences.dtype != object:
            differences.clip(-max_difference, max_difference, out=differences)
        return np.einsum("ij,ij->i", differences, differences)

    stage_ends = [
        end
        for end in (1 << power for power in range(width.bit_length()))
        if end >= min(FIRST_STAGE_WIDTH, width)
    ]
    lower_bounds = np.stack(
        [
            sum_squares(vectors[:, : stage_ends[0]] - centroid[: stage_ends[0]])
            for centroid in centroids
        ],
        1,
    )
    initial_idx = lower_bounds.argmin(1)
    upper_bounds = sum_squares(vectors - centroids[initial_idx])

    vector_idx, centroid_idx = np.nonzero(
        (lower_bounds <= upper_bounds[:, None])
        & (np.arange(len(centroids)) != initial_idx[:, None])
    )
    sums = lower_bounds[vector_idx, centroid_idx]
    for start, end in itertools.pairwise(stage_ends):
        sums = sums + sum_squares(
            vectors[vector_idx, start:end] - centroids[centroid_idx, start:end]
        )
        within_bound = sums <= upper_bounds[vector_idx]
        vector_idx = vector_idx[within_bound]
        centroid_idx = centroid_idx[within_bound]
        sums = sums[within_bound]
    return (
        np.append(np.arange(len(vectors)), vector_idx),
        np.append(initial_idx, centroid_idx),
        np.append(upper_bounds, sums),
    )


def _sequency_order(width: int) -> list[int]:
    """Return the bit-reversed Gray code permutation that sorts butterfly outputs by sequency (sign change count)."""
    n_bits = width.bit_length() - 1
    return [
        int(f"{sequency ^ sequency >> 1:0{n_bits}b}"[::-1], 2)
        for sequency in range(width)
    ]


def _max_safe_difference(width: int) -> int:
    return math.isqrt(2**62 // width)


def _select_nearest(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vector_idx, centroid_idx, sums = prune_centroid_candidates(vectors, centroids)
    min_sums = sums[: len(vectors)].copy()
    nearest_idx = np.full(len(vectors), len(centroids))
    np.minimum.at(min_sums, vector_idx, sums)
    is_min = sums == min_sums[vector_idx]
    np.minimum.at(nearest_idx, vector_idx[is_min], centroid_idx[is_min])
    return nearest_idx, min_sums
