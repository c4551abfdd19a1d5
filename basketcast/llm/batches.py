"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcast.llm.arrays import run_offsets
from basketcast.llm.expressions import columns_except

# Vectorized code needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
ColumnTransform = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]


def sanitize_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = CHUNK_BYTES
) -> Batches:
    """Yield row slices with at most ``chunk_size`` bytes or list elements in ``column``, excluding their first row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in itertools.pairwise(run_offsets(end_offsets // chunk_size)):
            yield batch.slice(start, end - start)


def map_column(
    rows: DataFrame,
    value: Column,
    start_task: Callable[[], ColumnTransform],
    results: str,
    keep: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute the ``results`` columns (a DDL schema) from ``value`` without a shuffle, passing ``keep`` through.

    Each task calls ``start_task`` once to get a function that maps a chunk of values to result columns keyed by name.
    """
    schema = StructType.fromDDL(results)
    arrow_schema = to_arrow_schema(schema)
    input_df = rows.select(
        struct(*columns_except(keep, schema.names)).alias("passed"),
        value.alias("value"),
    )

    def map_batches(batches: Batches) -> Batches:
        transform = start_task()
        for chunk in split_batches(batches, "value", chunk_size):
            result_batch = pa.RecordBatch.from_pydict(
                transform(chunk["value"]), arrow_schema
            )
            yield result_batch.add_column(0, "passed", chunk["passed"])

    return input_df.mapInArrow(
        map_batches, StructType([input_df.schema["passed"], *schema])
    ).select("passed.*", *schema.names)
