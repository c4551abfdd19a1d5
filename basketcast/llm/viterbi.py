"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np


def viterbi_decode(
    scores: np.ndarray, sequence_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of ``scores[label, position]`` minus ``penalty`` per label switch.

    ``sequence_ids`` gives the sequence of each position. Where one label leads by more than twice the penalty, every
    optimal path passes through it, so the recurrence can restart there. This splits long sequences into segments that
    are decoded in parallel while keeping the result exact. Ties favor keeping the same label, then the lower label.
    """
    scores = np.ascontiguousarray(scores)
    is_start = np.ones(len(sequence_ids) + 1, bool)
    is_start[1:-1] = sequence_ids[1:] != sequence_ids[:-1]
    is_anchor = (scores >= scores.max(axis=0) - 2 * penalty).sum(axis=0) == 1

    path_scores = scores.copy()
    is_restart = is_start | np.append(is_anchor, False)
    positions = np.flatnonzero(is_restart[:-1] & ~is_restart[1:])
    step_scores = path_scores.take(positions, axis=1)
    while len(positions):
        positions = positions + 1
        step_scores = scores.take(positions, axis=1) + np.maximum(
            step_scores - step_scores.max(axis=0), -penalty
        )
        path_scores[:, positions] = step_scores
        has_next = ~is_restart[positions + 1]
        positions = positions[has_next]
        step_scores = step_scores.compress(has_next, axis=1)

    labels = path_scores.argmax(axis=0)
    is_resolved = is_anchor | is_start[1:]
    keep_label = path_scores >= path_scores.max(axis=0) - penalty
    positions = np.flatnonzero(is_resolved)
    while len(positions := positions[~is_resolved[positions - 1]] - 1):
        next_labels = labels[positions + 1]
        labels[positions] = np.where(
            keep_label[next_labels, positions], next_labels, labels[positions]
        )
    return labels
