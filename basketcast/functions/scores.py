"""Rankings and losses of predictions. A logit's position in its array is a product number."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_max,
    array_min,
    avg,
    col,
    exp,
    get,
    lit,
    log,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from basketcast.functions.constants import let

# The weight of each part in the training objective.
LOSS_WEIGHTS = {
    "product_loss": 5.0,
    "quantity_loss": 2.0,
    "skus_loss": 1.0,
    "days_loss": 0.5,
}


def is_finite(value: Column) -> Column:
    """True for a number, false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """True only when no entry is null, NaN or infinite."""
    # A search that finds nothing in an array with a null entry gives null, which no filter passes.
    nan, high, low = (lit(odd).cast("float") for odd in (math.nan, math.inf, -math.inf))
    return ~(
        array_contains(values, nan)
        | array_contains(values, high)
        | array_contains(values, low)
    )


def kth_highest(logits: Column, k: int) -> Column:
    """The lowest of the ``k`` highest logits. An array that is known to hold no nulls is sorted without boxing."""
    return array_min(F.slice(reverse(sort_array(array_compact(logits))), 1, k))


def rank_products_above(logits: Column, bar: Column) -> Column:
    """The product numbers whose logits reach ``bar``, best first; ties go to the lower number."""

    def sortable(no: Column) -> Column:
        return struct(
            (-get(logits, no)).alias("cost"), no.cast("bigint").alias("product_no")
        )

    contenders = F.filter(
        sequence(lit(0), size(logits)), lambda no: get(logits, no) >= bar
    )
    return sort_array(transform(contenders, sortable))["product_no"]


def label_rank(logits: Column, label: Column) -> Column:
    """The label's place, from 1, by falling logit; ties go to the lower number."""

    def ahead_of(own: Column) -> Column:
        return size(
            F.filter(
                logits,
                lambda logit, no: (logit >= own) & ((logit > own) | (no < label)),
            )
        )

    return let(get(logits, label.cast("int")), ahead_of) + 1


def cross_entropy(logits: Column, label: Column) -> Column:
    """ln(sum of exp(logit)) minus the label's logit, shifted so that huge logits stay finite."""

    def shifted_by(top: Column) -> Column:
        mass = aggregate(
            logits, lit(0.0), lambda total, logit: total + exp(logit - top)
        )
        return top - get(logits, label.cast("int")) + log(mass)

    return let(array_max(logits).cast("double"), shifted_by)


def huber(error: Column) -> Column:
    """Half the squared error up to 1 and linear beyond, so that bulk orders do not dominate."""
    return when(F.abs(error) <= 1, error * error / 2).otherwise(F.abs(error) - 0.5)


def squared(error: Column) -> Column:
    """The squared error."""
    return error * error


def hit_rate(rank: Column | str, k: int) -> Column:
    """Aggregate: the share of rows whose label ranks among the best ``k``."""
    rank = col(rank) if isinstance(rank, str) else rank
    return avg((rank <= k).cast("int"))
