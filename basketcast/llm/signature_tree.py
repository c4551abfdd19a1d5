"""Signature trees over weighted token sets, with dual-tree traversal to find similar pairs."""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.llm.arrays import flatten_lists, segment_ids

SETS_PER_LEAF = 24


class Node(NamedTuple):
    """A contiguous range of sets, with the bitwise OR of their token bitmaps and their min and max sizes."""

    rows: slice
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple["Node", ...] = ()


class SignatureForest:
    """Signature trees over row ranges of a bounded-size table with ``n_shingles``, ``tokens`` and ``weights``.

    Each token shared by at least two sets gets its own bit, so collisions cannot saturate the bitmaps.
    For effective pruning, potentially similar sets and sets of similar size should be adjacent in the table.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction):
        tokens, counts = flatten_lists(sets["tokens"])
        unique = np.unique_all(tokens)
        is_shared = unique.counts > 1
        has_bit = is_shared[unique.inverse_indices]
        bits = (np.cumsum(is_shared) - 1)[unique.inverse_indices[has_bit]]
        weights = flatten_lists(sets["weights"])[0][unique.indices[is_shared]].astype(
            np.float64
        )

        self._threshold = threshold
        self._sizes = sets["n_shingles"].to_numpy()
        self._weights = np.pad(weights, (0, -len(weights) % 8)).reshape(-1, 8)
        self._bitmaps = np.zeros((len(sets), len(self._weights)), np.uint8)
        np.bitwise_or.at(
            self._bitmaps,
            (segment_ids(counts)[has_bit], bits >> 3),
            (0x80 >> (bits & 7)).astype(np.uint8),
        )

    def similar(self, left: slice, right: slice) -> np.ndarray:
        """Return a boolean matrix of the pairs from two row ranges that meet the Jaccard threshold.

        If the ranges are equal, only the entries above the diagonal are guaranteed to be computed.
        """
        is_similar = np.zeros((len(self._sizes), len(self._sizes)), bool)
        if left.start < left.stop and right.start < right.stop:
            for first, second in self.leaf_pairs(self.tree(left), self.tree(right)):
                is_similar[first.rows, second.rows] = self._verify(first, second)
        return is_similar[left, right]

    def tree(self, rows: slice) -> Node:
        """Build a balanced tree over a row range and return its root."""
        if rows.stop - rows.start <= SETS_PER_LEAF:
            sizes = self._sizes[rows]
            return Node(
                rows,
                np.bitwise_or.reduce(self._bitmaps[rows]),
                int(sizes.min()),
                int(sizes.max()),
            )
        middle = (rows.start + rows.stop) // 2
        left = self.tree(slice(rows.start, middle))
        right = self.tree(slice(middle, rows.stop))
        sizes = min(left.smallest, right.smallest), max(left.largest, right.largest)
        return Node(rows, left.bitmap | right.bitmap, *sizes, (left, right))

    def leaf_pairs(self, first: Node, second: Node) -> Iterator[tuple[Node, Node]]:
        """Yield candidate leaf pairs from two trees, pruning symmetric pairs and those that cannot contain a match."""
        if first.rows.start >= second.rows.stop or not self._may_be_similar(
            first, second
        ):
            return
        if not first.children and not second.children:
            yield first, second
            return
        for pair in itertools.product(
            first.children or [first], second.children or [second]
        ):
            yield from self.leaf_pairs(*pair)

    def _may_be_similar(self, first: Node, second: Node) -> bool:
        shared_weight = int(
            np.unpackbits(first.bitmap & second.bitmap) @ self._weights.ravel()
        )
        max_overlap = min(shared_weight, first.largest, second.largest)
        return self._reaches_threshold(
            max_overlap,
            max(first.smallest, max_overlap) + max(second.smallest, max_overlap),
        )

    def _verify(self, first: Node, second: Node) -> np.ndarray:
        shared_bytes = np.flatnonzero(first.bitmap & second.bitmap)
        left, right = (
            np.unpackbits(self._bitmaps[leaf.rows].take(shared_bytes, 1), axis=1)
            for leaf in (first, second)
        )
        overlaps = (
            (left * self._weights[shared_bytes].ravel()) @ right.T.astype(np.float64)
        ).astype(np.int64)
        return self._reaches_threshold(
            overlaps, self._sizes[first.rows, None] + self._sizes[second.rows]
        )

    def _reaches_threshold(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            size_sum - overlap
        )
