"""Exact top-k maximum inner product search between items and documents, using dual-tree traversal.

Both sides are sparse vectors of non-negative integers. Each node stores the element-wise maximum of the vectors in its
subtree, so the inner product of two nodes is an upper bound on their pairwise scores, and is exact for two leaves. A
node pair is pruned when its bound is below the minimum kth-best score among the node's items (Ram and Gray, 2012).
"""

import itertools
from typing import NamedTuple

import numpy as np

from basketcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_offsets,
)

# Fan-out of each tree. Items rarely share high-weight terms, so their upper bounds loosen fastest.
ITEM_FAN = 4
DOCUMENT_FAN = 8
# Number of item-node entries scored against the children of document nodes per chunk.
ENTRIES_AT_ONCE = 1 << 16


class Vectors(NamedTuple):
    """Concatenated sparse vectors, where ``lengths`` gives the number of ``terms`` and ``values`` in each."""

    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at ``indices``, in that order."""
        lengths = self.lengths[indices]
        entries = np.repeat(
            lengths_to_offsets(self.lengths)[indices], lengths
        ) + segment_positions(lengths)
        return Vectors(lengths, self.terms[entries], self.values[entries])

    def renumbered(self, term_mapping: np.ndarray) -> "Vectors":
        """Remap term ids through ``term_mapping``, dropping terms that map to a negative id."""
        terms = term_mapping[self.terms]
        valid_idx = np.flatnonzero(terms >= 0)
        return Vectors(
            np.diff(np.searchsorted(valid_idx, lengths_to_offsets(self.lengths))),
            terms[valid_idx],
            self.values[valid_idx],
        )

    def leading_terms(self) -> np.ndarray:
        """Return the term with the highest value in each vector. All vectors must be non-empty."""
        packed_keys = self.values.astype(np.int64) << 32 | self.terms
        return (
            np.maximum.reduceat(packed_keys, lengths_to_offsets(self.lengths)[:-1])
            & 0xFFFFFFFF
        )


def build_item_tree(items: Vectors) -> list[Vectors]:
    """Build a tree over adjacent items and return its levels, from the leaves up to the root."""
    levels = [items]
    while len((level := levels[-1]).lengths) > 1:
        parents = segment_ids(level.lengths) // ITEM_FAN
        order = np.lexsort((level.terms, parents))
        starts = run_offsets(parents[order], level.terms[order])[:-1]
        lengths = np.bincount(
            parents[order[starts]], minlength=-(-len(level.lengths) // ITEM_FAN)
        )
        levels.append(
            Vectors(
                lengths,
                level.terms[order[starts]],
                np.maximum.reduceat(level.values[order], starts),
            )
        )
    return levels


def build_document_tree(documents: Vectors, n_terms: int) -> list[np.ndarray]:
    """Build a tree over adjacent documents and return its levels, from the leaves up to the root's children.

    Each level is indexed by (parent, term, child), so a single lookup fetches all children of a node.
    """
    parents, children = np.divmod(segment_ids(documents.lengths), DOCUMENT_FAN)
    levels, n_nodes = [], len(documents.lengths)
    while n_nodes > 1 or not levels:
        n_nodes = -(-n_nodes // DOCUMENT_FAN)
        level = np.zeros(n_nodes * n_terms * DOCUMENT_FAN, documents.values.dtype)
        np.maximum.at(
            level,
            (parents * n_terms + documents.terms) * DOCUMENT_FAN + children,
            documents.values,
        )
        levels.append(level.reshape(n_nodes, n_terms, DOCUMENT_FAN))
        parents, children = np.divmod(parents, DOCUMENT_FAN)
    return levels


class TopKSearch:
    """Track each item's top ``k`` visited documents, ordered by descending score, then ascending id.

    ``min_scores`` are per-item thresholds (at least 1) below which a document is known not to be in the top ``k``.
    """

    def __init__(self, item_tree: list[Vectors], k: int, min_scores: np.ndarray):
        self._items = item_tree
        self._k = k
        self._floors = min_scores.copy()
        self.item_nos = self.doc_ids = self.scores = np.zeros(0, np.int64)
        self.n_scored = 0

    def visit(self, doc_tree: list[np.ndarray], doc_ids: np.ndarray) -> None:
        """Traverse the item tree and a document tree together, and merge the unpruned leaf pairs into the top k."""
        thresholds = self._weakest_floors()
        item_level = len(self._items) - 1
        item_nodes = np.zeros(1, np.int64)
        doc_parents = np.zeros(1, np.int64)
        for doc_level in reversed(range(len(doc_tree))):
            # Reach the item leaves one level before the document leaves, where pruning is most effective.
            while item_level > max(doc_level - 1, 0):
                item_level -= 1
                children = (
                    item_nodes[:, None] * ITEM_FAN + np.arange(ITEM_FAN)
                ).ravel()
                exists = children < len(thresholds[item_level])
                item_nodes = children[exists]
                doc_parents = np.repeat(doc_parents, ITEM_FAN)[exists]
            bounds = _score_upper_bounds(
                self._items[item_level], item_nodes, doc_tree[doc_level], doc_parents
            )
            pair_idx, child_idx = np.nonzero(
                bounds >= thresholds[item_level][item_nodes, None]
            )
            item_nodes = item_nodes[pair_idx]
            doc_parents = doc_parents[pair_idx] * DOCUMENT_FAN + child_idx
        self.n_scored += bounds.size
        self._admit(item_nodes, doc_ids[doc_parents], bounds[pair_idx, child_idx])

    def _weakest_floors(self) -> list[np.ndarray]:
        levels = [self._floors]
        while len(levels[-1]) > 1:
            levels.append(
                np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), ITEM_FAN))
            )
        return levels

    def _admit(
        self, item_idx: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        current_top_k = self.item_nos, self.doc_ids, self.scores
        item_idx, doc_ids, scores = (
            np.concatenate(arrays)
            for arrays in zip(current_top_k, (item_idx, doc_ids, scores))
        )
        order = np.lexsort((doc_ids, -scores, item_idx))
        ranks = segment_positions(np.diff(run_offsets(item_idx[order])))
        kth_idx = order[ranks == self._k - 1]
        top_k_idx = order[ranks < self._k]
        self._floors[item_idx[kth_idx]] = scores[kth_idx]
        self.item_nos, self.doc_ids, self.scores = (
            item_idx[top_k_idx],
            doc_ids[top_k_idx],
            scores[top_k_idx],
        )


def _score_upper_bounds(
    items: Vectors,
    item_nodes: np.ndarray,
    documents: np.ndarray,
    doc_parents: np.ndarray,
) -> np.ndarray:
    """For each node pair, compute the inner product of the item node with every child of the document node."""
    bounds = np.zeros((len(item_nodes), DOCUMENT_FAN), np.int64)
    child_values = documents.reshape(-1, DOCUMENT_FAN)
    for start, end in itertools.pairwise(
        run_offsets(np.cumsum(items.lengths[item_nodes]) // ENTRIES_AT_ONCE)
    ):
        nodes = items.take(item_nodes[start:end])
        row_idx = (
            np.repeat(doc_parents[start:end] * documents.shape[1], nodes.lengths)
            + nodes.terms
        )
        products = child_values.take(row_idx, axis=0) * nodes.values[:, None]
        bounds[start:end] = np.add.reduceat(
            products, lengths_to_offsets(nodes.lengths)[:-1]
        )
    return bounds
