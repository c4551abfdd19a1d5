"""Column expressions for baskets, the parallel arrays that hold one element per order line."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from basketcast.functions.constants import double_array_literal, let


def as_basket(value: Column, data_type: DataType) -> Column:
    """Wrap a scalar in a single-element array; return an array unchanged."""
    return value if isinstance(data_type, ArrayType) else array(value)


def truncate_basket(basket: Column, slots: int) -> Column:
    """Truncate a basket to at most ``slots`` lines."""
    return when(size(basket) > slots, F.slice(basket, 1, slots)).otherwise(basket)


def pad_basket(basket: Column, slots: int, element_type: str) -> Column:
    """Truncate or zero-pad a basket to exactly ``slots`` elements."""
    zero = lit(0)
    return array(*(coalesce(get(basket, slot), zero) for slot in range(slots))).cast(
        f"array<{element_type}>"
    )


def array_sum(values: Column | str) -> Column:
    """Sum the elements in array order, so the result is deterministic."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of the elements, or 0 for an empty array."""
    return array_sum(values) / greatest(size(values), lit(1))


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights."""
    return array_sum(
        zip_with(
            values, double_array_literal(weights), lambda value, weight: value * weight
        )
    )


def count_occurrences(values: Column | str, value: Column | int) -> Column:
    """Count the elements equal to ``value``."""
    return size(values) - size(array_remove(values, value))


def basket_measures(products: Column, quantities: Column) -> dict[str, Column]:
    """Return ``num_skus`` (the line count, not distinct products) and ``total_qty`` (summed across all units)."""
    return {
        "num_skus": size(products).cast("bigint"),
        "total_qty": array_sum(quantities),
    }


def tally(values: Column) -> Column:
    """Count each distinct element, returning an array of ``(value, count)`` in ascending order of value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def encode_run(start: Column, end: Column) -> Column:
            return struct(
                get(sorted_values, start).alias("value"), (end - start).alias("count")
            )

        run_ends = array_compact(
            transform(
                sorted_values,
                lambda value, i: when(
                    ~value.eqNullSafe(get(sorted_values, i + 1)), i + 1
                ),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(coalesce(get(ends, i - 1), lit(0)), end)
            ),
        )

    return let(sort_array(values), run_length_encode)
