"""Projection helper that prevents expensive expressions from being re-evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` once per row regardless of how it is used downstream.

    The optimizer inlines a regular column's expression into every filter, and even every array lambda,
    that references it. It does not inline generators, so a single-element ``explode`` acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
