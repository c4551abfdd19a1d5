"""Map keys to values using a lookup table, including keys inside nested arrays."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    flatten,
    get,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from basketcast.functions.constants import json_constant
from basketcast.operators.joins import salted_lookup
from basketcast.session import limit, materialize

MAX_INLINE_BYTES = 8 << 20


class Lookup:
    """A lookup table of unique keys and their values, with a default for missing keys.

    A table within the size limits is inlined in the query plan as a literal, so arrays are
    mapped in place without a shuffle. A larger one uses a salted join, with the same result.
    """

    def __init__(self, lookup_df: DataFrame, key: str, value: str, default: Column):
        self._entries = lookup_df.select(
            col(key).cast("string").alias("_key"), col(value).alias("_value")
        )
        self._default = default
        self._inline = self._collect_if_small()

    @functools.cached_property
    def size(self) -> int:
        """The number of entries."""
        return self._entries.count() if self._inline is None else len(self._inline)

    def apply(self, df: DataFrame, **targets: Column) -> DataFrame:
        """Set each target column to the values for its keys, which may be a scalar, an array or nested arrays."""
        schema = df.select(*(keys.alias(name) for name, keys in targets.items())).schema
        depths = {field.name: _array_depth(field.dataType) for field in schema}
        if self._inline is not None:
            return df.withColumns(
                {
                    name: _transform_nested(keys, depths[name], self._from_constant)
                    for name, keys in targets.items()
                }
            )
        return self._join(df.withColumns(targets), depths)

    def _collect_if_small(self) -> list[tuple[int, str]] | None:
        """Collect each entry's key hash and JSON text, or return None if the table is too large to inline."""
        max_entries = limit(self._entries.sparkSession, "maxInlineEntries")
        entry_json = to_json(create_map("_key", "_value"))
        entries = self._entries.select(F.hash("_key"), entry_json).take(max_entries + 1)
        if (
            len(entries) > max_entries
            or sum(len(json_text) for _, json_text in entries) > MAX_INLINE_BYTES
        ):
            return None
        return [(key_hash, json_text[1:-1]) for key_hash, json_text in entries]

    def _from_constant(self, key: Column) -> Column:
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        buckets = [[] for _ in range(len(self._inline) + 1)]
        for key_hash, entry in self._inline:
            buckets[key_hash % len(buckets)].append(entry)
        json_text = (
            "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
        )
        bucket_maps = json_constant(
            json_text,
            ArrayType(MapType(StringType(), self._entries.schema["_value"].dataType)),
        )
        key = key.cast("string")
        return self._find(get(bucket_maps, pmod(F.hash(key), len(buckets))), key)

    def _find(self, entries: Column, key: Column) -> Column:
        return coalesce(try_element_at(entries, key.cast("string")), self._default)

    def _join(self, df: DataFrame, depths: dict[str, int]) -> DataFrame:
        """Look up each row's keys with a salted join, which spreads hot keys across many tasks."""
        indexed_df = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "lookup"
        )
        keys = concat(
            *(_flatten_to_strings(col(name), depth) for name, depth in depths.items())
        )
        row_keys_df = indexed_df.select(
            "_row", explode(array_distinct(array_compact(keys))).alias("_key")
        )
        row_maps_df = (
            salted_lookup(row_keys_df, self._entries, "_key", "_row")
            .groupBy("_row")
            .agg(
                map_from_entries(collect_list(struct("_key", "_value"))).alias("_found")
            )
        )
        lookup_value = functools.partial(self._find, col("_found"))
        mapped_columns = {
            name: _transform_nested(col(name), depth, lookup_value)
            for name, depth in depths.items()
        }
        return (
            indexed_df.join(row_maps_df, "_row", "left")
            .withColumns(mapped_columns)
            .drop("_row", "_found")
        )


def _array_depth(data_type: DataType) -> int:
    return (
        1 + _array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def _transform_nested(
    values: Column, depth: int, func: Callable[[Column], Column]
) -> Column:
    if depth == 0:
        return func(values)
    return transform(
        values, lambda element: _transform_nested(element, depth - 1, func)
    )


def _flatten_to_strings(values: Column, depth: int) -> Column:
    flattened = array(values)
    for _ in range(depth):
        flattened = flatten(array_compact(flattened))
    return flattened.cast("array<string>")
