"""L-BFGS update history (Liu and Nocedal, 1989), stored as two arrays so that it can be checkpointed."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Memory(NamedTuple):
    """The latest correction pairs, oldest first: weight deltas (``moves``) and gradient deltas (``changes``)."""

    moves: np.ndarray
    changes: np.ndarray

    @classmethod
    def empty(cls, n_weights: int) -> "Memory":
        """Return an empty history for the first step."""
        return cls(np.zeros((0, n_weights)), np.zeros((0, n_weights)))

    def after(
        self, weight_delta: np.ndarray, grad_delta: np.ndarray, max_pairs: int
    ) -> "Memory":
        """Return the history with this pair appended, truncated to the last ``max_pairs`` pairs.

        A pair that fails the curvature condition, as happens at the minimum, is skipped.
        """
        if not weight_delta @ grad_delta > np.finfo(float).eps:
            return self
        return Memory(
            np.vstack([self.moves, weight_delta])[-max_pairs:],
            np.vstack([self.changes, grad_delta])[-max_pairs:],
        )

    def step(
        self, gradient: np.ndarray, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute the descent direction by two-loop recursion, with ``precondition`` as the initial inverse Hessian."""
        residual, alphas = gradient.copy(), []
        for weight_delta, grad_delta in zip(self.moves[::-1], self.changes[::-1]):
            alphas.append(weight_delta @ residual / (weight_delta @ grad_delta))
            residual -= alphas[-1] * grad_delta
        ascent_direction = precondition(residual)
        for weight_delta, grad_delta, alpha in zip(
            self.moves, self.changes, reversed(alphas)
        ):
            ascent_direction += weight_delta * (
                alpha - grad_delta @ ascent_direction / (weight_delta @ grad_delta)
            )
        return -ascent_direction
