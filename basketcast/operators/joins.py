"""Join helpers for skewed keys and for filtering large tables by a set of keys."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from basketcast.functions.constants import is_in_values
from basketcast.session import limit, materialize

MAX_HOT_GROUPS = 20_000
# Salting spreads the rows of one key across at most this many tasks.
NUM_SALT_BUCKETS = 1024
# Maximum number of keys pushed down to a scan as individual values.
MAX_PUSHDOWN_KEYS = 1_000
# Per-key overhead in a broadcast hash table, on top of the key's own text.
BYTES_PER_KEY = 64


class KeySet:
    """A materialized set of distinct keys for filtering large tables. Key comparisons are null-safe.

    Keys that fit within ``maxBroadcastBytes`` are broadcast, so the tables are filtered without a shuffle.
    """

    def __init__(self, keys_df: DataFrame):
        key_text = concat_ws(
            "", *(col(name).cast("string") for name in keys_df.columns)
        )
        observation = Observation()
        size_metrics = [
            count("*").alias("size"),
            F.sum(octet_length(key_text)).alias("n_bytes"),
        ]
        self.rows = materialize(
            keys_df.distinct().observe(observation, *size_metrics), "keys"
        )
        self.size = observation.get["size"]
        n_bytes = observation.get["n_bytes"] or 0
        self.is_small = n_bytes + BYTES_PER_KEY * self.size <= limit(
            keys_df.sparkSession, "maxBroadcastBytes"
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join). A pushdown predicate lets the scan skip row groups."""
        return self._join(df.filter(self._scan_condition), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = self.rows.toDF(*(f"_key_{name}" for name in self.rows.columns))
        join_conditions = [
            equal_null(name, f"_key_{name}") for name in self.rows.columns
        ]
        return df.join(
            broadcast(keys_df) if self.is_small else keys_df, join_conditions, how
        )

    @functools.cached_property
    def _scan_condition(self) -> Column:
        """Pushdown predicate: the values of each string or integer column if keys are few, else integer ranges."""
        dtypes = dict(self.rows.dtypes)
        condition = lit(True)
        integer_cols = [name for name in dtypes if dtypes[name] in ("int", "bigint")]
        if self.size <= MAX_PUSHDOWN_KEYS:
            keys_table = self.rows.select(
                *integer_cols, *(name for name in dtypes if dtypes[name] == "string")
            ).toArrow()
            for name in keys_table.column_names:
                condition &= is_in_values(name, set(keys_table[name].to_pylist()))
            return condition
        for name in integer_cols:
            low, high = self.rows.agg(F.min(name), F.max(name)).first()
            condition &= col(name).isNull() | col(name).between(low, high)
        return condition


class KeyLowerBounds(KeySet):
    """Keys whose last column is non-null and, per group of the other columns, covers all rows from a lower bound on.

    If the keys are too large to broadcast, the per-group lower bounds are broadcast instead, provided they fit.
    """

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        *group_cols, bound_col = self.rows.columns
        if (
            self.is_small
            or not (
                lower_bounds := KeySet(
                    self.rows.groupBy(*group_cols).agg(
                        F.min(bound_col).alias(bound_col)
                    )
                )
            ).is_small
        ):
            return super().others(df)
        bounds_df = lower_bounds.rows.toDF(
            *(f"_key_{name}" for name in self.rows.columns)
        )
        join_conditions = [equal_null(name, f"_key_{name}") for name in group_cols]
        return df.join(
            broadcast(bounds_df),
            [*join_conditions, col(bound_col) >= col(f"_key_{bound_col}")],
            "left_anti",
        )


def salt(hash_col: str, n_salts: Column | int = NUM_SALT_BUCKETS) -> Column:
    """Hash ``hash_col`` into a deterministic salt in ``[0, n_salts)`` that spreads out the rows of a key."""
    return pmod(xxhash64(hash_col), lit(n_salts)).cast("int")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, hash_col: str
) -> DataFrame:
    """Left-join a lookup table of any size, unique on ``join_key``, replicating each row only to its salts in use."""
    salted_df = df.withColumn("_salt", salt(hash_col))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Inner-join ``df`` with ``summary_df``, which has one row per group with its row count in ``size_col``.

    To handle skew, the summaries of the largest groups are broadcast, so their rows avoid a shuffle.
    Only the remaining, small groups are shuffled.
    """
    group_cols = list(group_cols)
    large_groups_df = summary_df.filter(
        col(size_col) > limit(df.sparkSession, "minSliceRows")
    )
    hot_groups_df = broadcast(
        large_groups_df.orderBy(desc(size_col), *group_cols).limit(MAX_HOT_GROUPS)
    )
    return df.join(hot_groups_df, group_cols).unionByName(
        df.join(hot_groups_df, group_cols, "left_anti").join(summary_df, group_cols)
    )
