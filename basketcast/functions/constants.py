"""Literals and let-bindings for column expressions."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, from_json, lit, transform
from pyspark.sql.types import DataType


def json_constant(json_text: str, data_type: DataType | str) -> Column:
    """Build a nested constant of any size from JSON. The optimizer folds it into a single literal."""
    return from_json(lit(json_text), data_type, {"mode": "FAILFAST"})


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a constant ``array<double>`` from finite numbers."""
    return json_constant(json.dumps(list(values)), "array<double>")


def is_in_values(column: str, values: Collection[int | str | None]) -> Column:
    """Like ``isin``, including predicate pushdown, but built in one call for any list size. None matches null."""
    non_null = (value for value in values if value is not None)
    literals = [
        f"{value}L" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
        for value in non_null
    ]
    predicate = (
        expr(f"`{column}` IN ({', '.join(literals)})") if literals else lit(False)
    )
    return predicate | col(column).isNull() if None in values else predicate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Without this, an expression inside an array lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
