"""Column expression helpers for text processing."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_count,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def in_fold(key: Column, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``key`` as a string, modulo ``n_folds``, equals ``fold``; false for null."""
    return (crc32(key.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[Column]:
    """Return backtick-quoted columns for ``names``, omitting those in ``excluded`` (case-insensitive)."""
    excluded = {name.lower() for name in excluded}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in names
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive struct expression as columns, replacing any columns with the same names.

    The struct is expanded with a generator so that downstream filters and projections cannot make Spark recompute it.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df.columns, df.select(fields).columns), fields)
