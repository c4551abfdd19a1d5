"""A conditional logit model of which product opens the next order (McFadden, 1974).

Every product starts from the log of its share among the train labels. A product in the history
gets a bonus that is linear in its habit features and that log share. All products share those few
weights, whereas a multinomial regression needs one for every pair of products. The products outside
a history enter the likelihood exactly, through their total share, so fitting costs the same
whatever the size of the catalogue.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from basketcast.models.network import check_model_size
from basketcast.models.newton import OptimizationProblem
from basketcast.models.partial_sums import matrix_to_lists, lists_to_matrix
from basketcast.models.rankings import LABEL_TYPES

TOLERANCE = 1e-3


@dataclass(frozen=True)
class Chooser:
    """A fitted model: each product's log share, that share's weight in the bonus, and the habit weights."""

    log_shares: list[float]
    share_weight: float
    habit_weights: list[float]

    @classmethod
    def from_weights(cls, log_shares: np.ndarray, weights: np.ndarray) -> "Chooser":
        """The model that solves a ``choice_problem``."""
        return cls(log_shares.tolist(), float(weights[0]), weights[1:].tolist())

    def logits(self, seen: Column, habits: Column) -> Column:
        """One logit per product, from the products ``seen`` in a history and their ``habits``."""
        catalogue = self._catalogue
        weights = (self.share_weight, self.habit_weights)

        @arrow_udf("array<double>")
        def all_logits(seen: pa.Array, habits: pa.Array) -> pa.Array:
            logits = np.tile(catalogue.value[0], (len(seen), 1))
            rows, products, raised = _compute_seen_logits(
                seen, habits, catalogue.value[0], *weights
            )
            logits[rows, products] = raised
            return matrix_to_lists(logits)

        return all_logits(seen, habits)

    def judged(self, seen: Column, habits: Column, label: Column) -> dict[str, Column]:
        """The ``label_rank`` and ``product_loss`` that the logits would give, worked out from the history alone."""
        catalogue = self._catalogue
        weights = (self.share_weight, self.habit_weights)

        def order(logits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
            """Complex numbers compare by their real part first, so these run by falling logit and then by number."""
            return -logits + 1j * numbers

        @arrow_udf("label_rank int, product_loss double")
        def judge(seen: pa.Array, habits: pa.Array, label: pa.Array) -> pa.Array:
            (log_shares, commonest_first, _), labels = catalogue.value, label.to_numpy()
            rows, products, raised = _compute_seen_logits(
                seen, habits, log_shares, *weights
            )
            per_row = functools.partial(np.bincount, rows, minlength=len(labels))
            logit = log_shares[labels]
            is_label = products == labels[rows]
            logit[rows[is_label]] = raised[is_label]
            mass = np.maximum(1 - per_row(np.exp(log_shares[products])), 0) + per_row(
                np.exp(raised)
            )

            own = order(logit, labels)
            by_share = np.searchsorted(
                order(log_shares[commonest_first], commonest_first), own
            )
            were_ahead, are_ahead = (
                per_row(order(at, products) < own[rows])
                for at in (log_shares[products], raised)
            )
            ranks = np.int32(1 + by_share - were_ahead + are_ahead)
            return pa.StructArray.from_arrays(
                [ranks, np.log(mass) - logit], list(LABEL_TYPES)
            )

        verdict = judge(seen, habits, label)
        return {name: verdict[name] for name in LABEL_TYPES}

    def best(self, seen: Column, habits: Column, k: int) -> Column:
        """The ``k`` likeliest products as an array of ``(product_no, probability)``, ties to the lower number.

        Products outside the history keep the order of their shares, so only the first ``k`` of them can place.
        """
        catalogue = self._catalogue
        weights = (self.share_weight, self.habit_weights)

        @arrow_udf("array<struct<product_no: bigint, probability: double>>")
        def likeliest(seen: pa.Array, habits: pa.Array) -> pa.Array:
            log_shares, commonest_first, rank_of = catalogue.value
            rows, products, raised = _compute_seen_logits(
                seen, habits, log_shares, *weights
            )
            unseen_share = np.maximum(
                1 - np.bincount(rows, np.exp(log_shares[products]), len(seen)), 0
            )
            mass = unseen_share + np.bincount(rows, np.exp(raised), len(seen))

            # A row's candidates are the commonest products, and after them the rarer ones of its history.
            most_seen = np.bincount(rows, minlength=1).max()
            common = commonest_first[: most_seen + k]
            candidates = np.tile(np.pad(common, (0, most_seen)), (len(seen), 1))
            logits = np.tile(
                np.pad(log_shares[common], (0, most_seen), constant_values=-np.inf),
                (len(seen), 1),
            )
            spare = len(common) + np.arange(len(rows)) - np.searchsorted(rows, rows)
            places = rows, np.where(
                rank_of[products] < len(common), rank_of[products], spare
            )
            candidates[places], logits[places] = products, raised

            top = (
                np.arange(len(seen))[:, None],
                np.lexsort((candidates, -logits))[:, : min(k, len(common))],
            )
            fields = {
                "product_no": candidates[top],
                "probability": np.exp(logits[top]) / mass[:, None],
            }
            entries = pa.StructArray.from_arrays(
                [values.ravel() for values in fields.values()], list(fields)
            )
            return pa.ListArray.from_arrays(matrix_to_lists(top[1]).offsets, entries)

        return likeliest(seen, habits)

    @functools.cached_property
    def _catalogue(self) -> Broadcast:
        """The log shares, the products from commonest to rarest, and each product's place in that order."""
        log_shares = np.array(self.log_shares)
        commonest_first = np.argsort(-log_shares, stable=True)
        return SparkSession.active().sparkContext.broadcast(
            (log_shares, commonest_first, np.argsort(commonest_first))
        )


def _compute_seen_logits(
    seen: pa.Array,
    habits: pa.Array,
    log_shares: np.ndarray,
    share_weight: float,
    habit_weights: list[float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, number and logit of every product in a batch of histories."""
    products = seen.flatten().to_numpy()
    features = habits.flatten().flatten().to_numpy().reshape(-1, len(habit_weights))
    logits = log_shares[products] * (1 + share_weight) + (features * habit_weights).sum(
        1
    )
    return seen.value_parent_indices().to_numpy(), products, logits


def compute_label_log_priors(examples: DataFrame, n_products: int) -> np.ndarray:
    """The log of each product's share among the labels, with one label added so that none is impossible."""
    check_model_size(examples.sparkSession, n_products)
    found = examples.groupBy("label_no").count().toArrow()
    counts = 1 + np.bincount(
        found["label_no"].to_numpy(), found["count"].to_numpy(), n_products
    )
    return np.log(counts / counts.sum())


def build_choice_problem(
    seen: str, habits: str, n_habits: int, log_shares: np.ndarray, weight_decay: float
) -> OptimizationProblem:
    """The fit of a ``Chooser`` to ``label_no`` by cross-entropy."""

    def terms(
        batch: pa.RecordBatch, weights: np.ndarray
    ) -> tuple[float, np.ndarray, list[np.ndarray]]:
        labels = batch["label_no"].to_numpy()
        product = batch[seen].flatten().to_numpy()
        owner = batch[seen].value_parent_indices().to_numpy()
        x = np.column_stack(
            [log_shares[product], lists_to_matrix(batch[habits].flatten())]
        )

        def per_sample(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, len(batch))

        share = np.exp(x[:, 0])
        # A step that is far too long overflows. Its loss is then not finite, and it is discarded.
        with np.errstate(all="ignore"):
            raised = share * np.exp(x @ weights)
            mass = np.maximum(1 - per_sample(share), 0) + per_sample(raised)
            weighted = x.T * (raised / mass[owner])
            expected = np.array([per_sample(feature) for feature in weighted])
            chosen = x[product == labels[owner]].sum(0)
            loss = np.log(mass).sum() - log_shares[labels].sum() - chosen @ weights
            curvature = weighted @ x - expected @ expected.T
            return loss, expected.sum(1) - chosen, [curvature, 4 * curvature]

    return OptimizationProblem(
        (seen, habits, "label_no"),
        terms,
        np.full(1 + n_habits, weight_decay),
        TOLERANCE,
    )
