"""Newton's method for small convex models on large tables.

Each pass aggregates the loss and its first two derivatives across the cluster, and the driver solves for the
next point from those small aggregates. Convergence takes only a few scans, which all models in a job share.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketcast.models.partial_sums import Batches, TreeAggregator

MAX_PASSES = 500


@dataclass(frozen=True)
class OptimizationProblem:
    """An L2-regularized objective: the mean loss plus ``penalty / 2`` times each squared weight.

    ``terms`` reads ``columns`` from a batch and returns the summed loss at a point, the gradient, and one
    or more exact or approximate Hessians. One step is tried per Hessian and the best is kept. The search
    stops when no step's predicted relative decrease in loss exceeds ``tolerance``.
    """

    columns: tuple[str, ...]
    terms: Callable[
        [pa.RecordBatch, np.ndarray], tuple[float, np.ndarray, list[np.ndarray]]
    ]
    penalty: np.ndarray
    tolerance: float


class _SearchState:
    """The best point found so far for one problem and the candidate steps from it."""

    def __init__(self, problem: OptimizationProblem):
        self.problem, self.loss = problem, np.inf
        self.point = self.gradient = np.zeros(len(problem.penalty))
        self.steps = [self.point]

    def trials(self) -> list[np.ndarray]:
        return [self.point - step for step in self.steps]

    def advance(self, mean_terms: list[np.ndarray]) -> None:
        penalty = self.problem.penalty
        n_weights = len(self.point)
        trial_points, self.steps = self.trials(), [step / 8 for step in self.steps]
        for point, terms in zip(trial_points, mean_terms):
            loss = terms[0] + penalty @ point**2 / 2
            if loss < self.loss:
                self.loss, self.point, self.gradient = (
                    loss,
                    point,
                    terms[1 : 1 + n_weights] + penalty * point,
                )
                hessians = terms[1 + n_weights :].reshape(
                    -1, n_weights, n_weights
                ) + np.diag(penalty)
                self.steps = [
                    _solve_newton_step(hessian, self.gradient) for hessian in hessians
                ]
        if np.isinf(self.loss):
            raise FloatingPointError(
                f"the loss is not finite; check {', '.join(self.problem.columns)}"
            )
        if (
            max(self.gradient @ step for step in self.steps)
            <= self.problem.tolerance * self.loss + 1e-15
        ):
            self.steps = []


def minimize(
    df: DataFrame, problems: Sequence[OptimizationProblem]
) -> list[np.ndarray]:
    """Return the optimal weights for each problem, or raise if a fit fails.

    ``df`` must not be empty and should be materialized, since it is scanned repeatedly.
    """
    columns = dict.fromkeys(name for problem in problems for name in problem.columns)
    return minimize_with_aggregator(TreeAggregator(df.select(*columns)), problems)


def minimize_with_aggregator(
    sums: TreeAggregator, problems: Sequence[OptimizationProblem]
) -> list[np.ndarray]:
    """Like ``minimize``, but use an aggregator whose rows contain the columns of all problems."""
    states = [_SearchState(problem) for problem in problems]
    for _ in range(MAX_PASSES):
        active_states = [state for state in states if state.steps]
        results = _compute_mean_terms(
            sums,
            [
                (state.problem, point)
                for state in active_states
                for point in state.trials()
            ],
        )
        for state in active_states:
            state.advance([next(results) for _ in state.steps])
        if not any(state.steps for state in states):
            return [state.point for state in states]
    raise ArithmeticError(f"a fit has not converged after {MAX_PASSES} passes")


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, tolerating collinear or badly scaled features."""
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )


def _compute_mean_terms(
    sums: TreeAggregator, trials: list[tuple[OptimizationProblem, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Return each trial's mean loss and derivatives as a flat vector, computed in a single pass."""

    def compute_batch_terms(batches: Batches) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            terms = (problem.terms(batch, point) for problem, point in trials)
            yield [
                np.array(len(batch)),
                *(np.concatenate(parts, axis=None) for parts in terms),
            ]

    n_rows, *totals = sums.total(compute_batch_terms)
    return (total / n_rows for total in totals)
