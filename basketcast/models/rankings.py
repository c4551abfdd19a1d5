"""Ranking outputs for forecasting and evaluation, computed in the same task that produces the logits.

Logits are reduced in small batches to the top-k products and the label's rank and loss, so neither row width nor
memory per batch depends on the size of the product catalog.
"""

import numpy as np
import pyarrow as pa

from basketcast.columns import PREDICTION_TO_TARGET, TOP_PRODUCTS
from basketcast.models.partial_sums import matrix_to_lists

LABEL_TYPES = {"label_rank": "int", "product_loss": "double"}
RANKING_TYPES = {
    "top_products": "array<bigint>",
    **dict.fromkeys(PREDICTION_TO_TARGET, "double"),
    **LABEL_TYPES,
}
RANKING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RANKING_TYPES.items())


def select_top_k_products(logits: np.ndarray, k: int = TOP_PRODUCTS) -> np.ndarray:
    """Return each row's top ``k`` product indices, best first, without a full sort; ties go to the lower index."""
    logits, k = np.fmax(logits, -np.inf), min(k, logits.shape[1])
    threshold = np.partition(logits, -k)[:, [-k]]
    is_above = logits > threshold
    is_tied = logits == threshold
    top_k_mask = is_above | (
        is_tied & (is_tied.cumsum(1) <= k - is_above.sum(1, keepdims=True))
    )
    indices = np.nonzero(top_k_mask)[1].reshape(-1, k)
    return np.take_along_axis(
        indices, np.argsort(-logits[top_k_mask].reshape(-1, k), stable=True), 1
    )


def reduce_logits(
    logits: np.ndarray, estimates: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Reduce logits to the arguments of ``as_rankings``, with ranks and losses as defined by ``evaluation.judge``."""
    label_logit = np.take_along_axis(logits, labels[:, None], 1)
    max_logit = logits.max(1, keepdims=True)
    outranks_label = (logits > label_logit) | (
        (logits == label_logit) & (np.arange(logits.shape[1]) < labels[:, None])
    )
    losses = np.log(np.exp(logits - max_logit).sum(1)) + (max_logit - label_logit)[:, 0]
    return [
        select_top_k_products(logits),
        estimates,
        1 + outranks_label.sum(1, np.int32),
        losses,
    ]


def as_rankings(
    best: np.ndarray, estimates: np.ndarray, ranks: np.ndarray, losses: np.ndarray
) -> pa.StructArray:
    """Convert a batch's reduced outputs to a struct array with the fields in ``RANKING_TYPES``."""
    return pa.StructArray.from_arrays(
        [matrix_to_lists(best), *estimates.T, ranks, losses], list(RANKING_TYPES)
    )
