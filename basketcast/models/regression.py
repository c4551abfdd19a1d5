"""Linear regression under Huber loss with a fixed threshold; an infinite threshold gives least squares.

MLlib's Huber regression divides the residuals by a fitted scale, so it minimizes a different loss.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from basketcast.functions.baskets import dot
from basketcast.models.newton import OptimizationProblem, minimize
from basketcast.models.partial_sums import lists_to_matrix


@dataclass(frozen=True)
class Line:
    """A fitted linear function."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> "Line":
        """Build a line from the solution to a ``build_huber_problem`` objective, intercept first."""
        return cls(float(weights[0]), weights[1:].tolist())

    def estimate(self, features: Column) -> Column:
        """Return the prediction for an array column of features."""
        return self.intercept + dot(features, self.coefficients)


def build_huber_problem(
    features_col: str,
    n_features: int,
    target_col: str,
    threshold: float,
    ridge: float = 0.0,
    tolerance: float = 1e-7,
) -> OptimizationProblem:
    """Build the objective for regressing ``target_col`` on the array ``features_col``, with an unpenalized intercept."""

    def compute_terms(
        batch: pa.RecordBatch, weights: np.ndarray
    ) -> tuple[float, np.ndarray, list[np.ndarray]]:
        x = np.column_stack([np.ones(len(batch)), lists_to_matrix(batch[features_col])])
        residual = x @ weights - batch[target_col].to_numpy()
        scaled_residual = np.abs(residual) / threshold
        irls_weights = 1 / np.maximum(scaled_residual, 1)
        loss_grad = irls_weights * residual
        # The reweighted (IRLS) Hessian gives a step that never increases the loss; the exact one converges faster.
        return (
            loss_grad @ (residual - loss_grad / 2),
            loss_grad @ x,
            [(x.T * w) @ x for w in (irls_weights, scaled_residual <= 1)],
        )

    return OptimizationProblem(
        (features_col, target_col),
        compute_terms,
        np.array([0.0] + [ridge] * n_features),
        tolerance,
    )


def fit_huber_regression(
    df: DataFrame, features_col: str, target_col: str, threshold: float = 1.0
) -> Line | None:
    """Fit the line that minimizes the mean Huber loss over ``df``; return None if ``df`` is empty."""
    first_row = df.select(size(features_col)).first()
    if first_row is None:
        return None
    return Line.from_weights(
        minimize(
            df, [build_huber_problem(features_col, first_row[0], target_col, threshold)]
        )[0]
    )
