"""Four jointly trained linear prediction heads, with their weighted loss and its derivatives.

Their inputs are the ``FEATURE_TYPES`` columns that a model family computes from a history:

* each product's logit is a separate linear function of ``context``;
* each product in ``seen`` gets a logit offset that is linear in its ``habits``, with weights shared across products;
* each estimate is a linear regression on ``sizes``, which holds one feature vector for all three or one for each.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.columns import PREDICTION_TO_TARGET, UNLISTED_NO
from basketcast.functions.scores import LOSS_WEIGHTS
from basketcast.models.partial_sums import matrix_to_lists, lists_to_matrix
from basketcast.models.rankings import as_rankings, select_top_k_products, reduce_logits

FEATURE_TYPES = {
    "context": "array<float>",
    "seen": "array<int>",
    "habits": "array<float>",
    "sizes": "array<float>",
}
OUTPUT_TYPES = {
    "logits": "array<double>",
    "top_products": "array<bigint>",
    **dict.fromkeys(PREDICTION_TO_TARGET, "double"),
}
OUTPUT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in OUTPUT_TYPES.items())

# Approximate number of logits a task holds in memory at once, regardless of catalogue size.
MAX_LOGITS_PER_CHUNK = 1 << 17

_PRODUCT_WEIGHT = LOSS_WEIGHTS["product_loss"]
# Per estimate, in order: the second derivative of the weighted loss, and the Huber delta (inf for squared error).
_ESTIMATE_CURVATURE = np.array(
    [
        2 * LOSS_WEIGHTS["skus_loss"],
        LOSS_WEIGHTS["quantity_loss"],
        2 * LOSS_WEIGHTS["days_loss"],
    ]
)
_ESTIMATE_HUBER_DELTA = np.array([np.inf, 1.0, np.inf])


class HeadWeights(NamedTuple):
    """Views into the flat weight vector. The last column of both matrices holds the biases."""

    by_product: np.ndarray
    by_habit: np.ndarray
    by_estimate: np.ndarray


class HeadCurvature(NamedTuple):
    """Per-head Hessian blocks. The ``by_product`` block is factored into a per-product scalar and a shared matrix."""

    products: np.ndarray
    context: np.ndarray
    habits: np.ndarray
    estimates: np.ndarray


class _BatchFeatures(NamedTuple):
    """``places`` maps each ``habits`` row to its flattened logit index; ``firsts`` holds each sample's start offset."""

    context: np.ndarray
    firsts: np.ndarray
    places: np.ndarray
    habits: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class PredictionHeads:
    """The head dimensions. Predicted estimates are clipped below at ``floor``; the training objective ignores this."""

    n_products: int
    n_context: int
    n_habits: int
    n_sizes: int
    floor: float = -math.inf

    @property
    def n_weights(self) -> int:
        """The length of the flat weight vector."""
        return (
            self.n_products * (self.n_context + 1)
            + self.n_habits
            + len(PREDICTION_TO_TARGET) * (self.n_sizes + 1)
        )

    def split(self, vector: np.ndarray) -> HeadWeights:
        """Split a flat vector of weights, gradients or penalties into per-head views."""
        habit_start = self.n_products * (self.n_context + 1)
        by_product, by_habit, by_estimate = np.split(
            vector, [habit_start, habit_start + self.n_habits]
        )
        return HeadWeights(
            by_product.reshape(self.n_products, -1),
            by_habit,
            by_estimate.reshape(len(PREDICTION_TO_TARGET), -1),
        )

    def untrained(self, log_priors: np.ndarray) -> np.ndarray:
        """Return initial weights that predict each product's prior probability."""
        weights = np.zeros(self.n_weights)
        self.split(weights).by_product[:, -1] = log_priors - log_priors.mean()
        return weights

    def grown(self, weights: np.ndarray, log_priors: np.ndarray) -> np.ndarray:
        """Extend the weights to cover products appended to the catalogue, given the log priors of all products.

        New products were previously predicted as '<UNK>', so they inherit its weights and split its probability.
        """
        by_product, *other_weights = self.split(weights)
        unk_and_new_nos = [UNLISTED_NO, *range(self.n_products, len(log_priors))]
        by_product = np.vstack(
            [by_product, by_product[[UNLISTED_NO] * (len(unk_and_new_nos) - 1)]]
        )
        by_product[unk_and_new_nos, -1] += log_priors[
            unk_and_new_nos
        ] - np.logaddexp.reduce(log_priors[unk_and_new_nos])
        return np.concatenate([by_product, *other_weights], axis=None)

    def portions(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split a batch into chunks whose logits fit in the CPU cache."""
        chunk_size = math.ceil(MAX_LOGITS_PER_CHUNK / self.n_products)
        return (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        )

    def predict(
        self, weights: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and estimates for a batch of features."""
        logits, estimates = self._outputs(weights, self._features(batch))
        return logits, np.maximum(estimates, self.floor)

    def rank(self, weights: np.ndarray, batch: pa.RecordBatch) -> pa.StructArray:
        """Compute the rankings for a batch of features with ``label_no``, one chunk at a time."""
        chunk_results = [
            reduce_logits(*self.predict(weights, chunk), chunk["label_no"].to_numpy())
            for chunk in self.portions(batch)
        ]
        return as_rankings(*map(np.concatenate, zip(*chunk_results)))

    def tally(self, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sample count, total loss, and hits at 5 and 10 for a batch with ``label_no`` and ``targets``."""
        return _evaluate_batch(*self.predict(weights, batch), batch)[0]

    def derive(self, weights: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the ``tally`` metrics, then the batch sums of the objective, its gradient and its ``HeadCurvature``."""
        x = self._features(batch)
        logits, estimates = self._outputs(weights, x)
        metrics, product_loss, probs = _evaluate_batch(
            logits, np.maximum(estimates, self.floor), batch
        )
        estimate_loss, estimate_gradient, estimate_curvature = (
            _compute_regression_terms(estimates - lists_to_matrix(batch["targets"]))
        )

        weighted_habits = x.habits * probs.take(x.places)[:, None]
        expected_habits = np.add.reduceat(weighted_habits, x.firsts)
        curvature = HeadCurvature(
            _PRODUCT_WEIGHT * (probs.sum(0) - np.einsum("sp,sp->p", probs, probs)),
            x.context.T @ x.context,
            _PRODUCT_WEIGHT
            * (weighted_habits.T @ x.habits - expected_habits.T @ expected_habits),
            (x.sizes * estimate_curvature.T[..., None]).mT @ x.sizes,
        )
        probs[np.arange(len(batch)), batch["label_no"].to_numpy()] -= 1
        gradient = (
            _PRODUCT_WEIGHT * (probs.T @ x.context),
            _PRODUCT_WEIGHT * (probs.take(x.places) @ x.habits),
            estimate_gradient.T[:, None] @ x.sizes,
        )
        return [
            metrics,
            np.array(product_loss + estimate_loss),
            np.concatenate(gradient, axis=None),
            *curvature,
        ]

    def preconditioner(
        self, curvature: HeadCurvature, penalty: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a gradient to per-head Newton steps, given the mean curvature over the samples.

        All products must have the same penalty.
        """
        penalties = self.split(penalty)
        scale = penalties.by_product[0] ** -0.5
        eigenvalues, eigenvectors = np.linalg.eigh(
            curvature.context * np.outer(scale, scale)
        )
        eigenvectors, hessian_diag = eigenvectors * scale[:, None], 1 + np.outer(
            curvature.products, np.maximum(eigenvalues, 0)
        )
        habit_hessian_inv = np.linalg.inv(
            curvature.habits + np.diag(penalties.by_habit)
        )
        estimate_hessian_inv = np.linalg.inv(
            curvature.estimates
            + penalties.by_estimate[:, None] * np.eye(self.n_sizes + 1)
        )

        def solve(gradient: np.ndarray) -> np.ndarray:
            by_product, by_habit, by_estimate = self.split(gradient)
            # Softmax is invariant to a uniform shift of the logits, so only the penalty adds curvature in that direction.
            mean_gradient = by_product.mean(0)
            deviation_step = (
                (by_product - mean_gradient) @ eigenvectors / hessian_diag
            ) @ eigenvectors.T
            product_step = (
                deviation_step
                - deviation_step.mean(0)
                + mean_gradient / penalties.by_product[0]
            )
            return np.concatenate(
                [
                    product_step,
                    habit_hessian_inv @ by_habit,
                    estimate_hessian_inv @ by_estimate[..., None],
                ],
                axis=None,
            )

        return solve

    def _features(self, batch: pa.RecordBatch) -> _BatchFeatures:
        seen = batch["seen"].flatten().to_numpy()
        n_seen = batch["seen"].value_lengths().to_numpy()
        sizes = (
            lists_to_matrix(batch["sizes"])
            .reshape(len(batch), -1, self.n_sizes)
            .swapaxes(0, 1)
        )
        return _BatchFeatures(
            _append_bias_column(lists_to_matrix(batch["context"])),
            (n_seen.cumsum() - n_seen)[n_seen > 0],
            np.ravel_multi_index(
                (np.repeat(np.arange(len(batch)), n_seen), seen),
                (len(batch), self.n_products),
            ),
            batch["habits"]
            .flatten()
            .to_numpy()
            .reshape(len(seen), self.n_habits)
            .astype(np.float64),
            _append_bias_column(sizes),
        )

    def _outputs(
        self, weights: np.ndarray, x: _BatchFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        head_weights = self.split(weights)
        logits = x.context @ head_weights.by_product.T
        logits.reshape(-1)[x.places] += x.habits @ head_weights.by_habit
        return logits, (x.sizes @ head_weights.by_estimate[..., None])[..., 0].T


def as_predictions(logits: np.ndarray, estimates: np.ndarray) -> pa.StructArray:
    """Convert a batch's outputs to a struct array of ``OUTPUT_TYPES``; ties are broken by product number."""
    top_products = select_top_k_products(logits)
    return pa.StructArray.from_arrays(
        [matrix_to_lists(logits), matrix_to_lists(top_products), *estimates.T],
        list(OUTPUT_TYPES),
    )


def _append_bias_column(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((*x.shape[:-1], 1))], -1)


def _evaluate_batch(
    logits: np.ndarray, estimates: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the metrics as defined by ``evaluation.judge``, the weighted product loss, and the product probabilities.

    The probabilities overwrite ``logits`` in place.
    """
    labels = batch["label_no"].to_numpy()[:, None]
    label_logits = np.take_along_axis(logits, labels, 1)
    max_logits = logits.max(1, keepdims=True)
    tied_rows, tied_products = np.divmod(
        np.flatnonzero(logits == label_logits), logits.shape[1]
    )
    n_ahead = (logits > label_logits).sum(1, np.int32) + np.bincount(
        tied_rows[tied_products < labels[tied_rows, 0]], minlength=len(batch)
    )
    probs = np.exp(np.subtract(logits, max_logits, out=logits), out=logits)
    normalizer = probs.sum(1, keepdims=True)
    product_loss = (
        _PRODUCT_WEIGHT * (np.log(normalizer) + max_logits - label_logits).sum()
    )
    loss = (
        product_loss
        + _compute_regression_terms(estimates - lists_to_matrix(batch["targets"]))[0]
    )
    probs *= 1 / normalizer
    return (
        np.array([len(batch), loss, (n_ahead < 5).sum(), (n_ahead < 10).sum()]),
        product_loss,
        probs,
    )


def _compute_regression_terms(
    residuals: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total weighted loss, its gradients, and curvature upper bounds that keep steps from overshooting."""
    huber_weights = 1 / np.maximum(np.abs(residuals) / _ESTIMATE_HUBER_DELTA, 1)
    curvature = _ESTIMATE_CURVATURE * huber_weights
    return (
        (curvature * residuals * residuals * (1 - huber_weights / 2)).sum(),
        curvature * residuals,
        curvature,
    )
