"""Parquet tables optimized for point lookups without a full scan.

Sorting enables row group pruning on one key using min/max statistics. Bloom filters enable pruning on other keys whose
values are not clustered. Spark's Parquet reader uses both for the predicates pushed down by ``KeySet.matching``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import limit
from basketcast.sources.tables import VersionedTable

# Fraction of row groups that pass the Bloom filter despite not containing the requested value.
FALSE_POSITIVE_RATE = 1e-4


class KeyedTable(VersionedTable):
    """A table sorted by ``sort_cols``, with small row groups and Bloom filters on ``bloom_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_cols: Sequence[str],
        bloom_cols: Sequence[str] = (),
    ):
        rows_per_group = limit(spark, "lookupGroupRows")
        bloom = {
            "enabled": True,
            "expected.ndv": rows_per_group,
            "fpp": FALSE_POSITIVE_RATE,
        }
        options = {
            f"parquet.bloom.filter.{name}#{column}": bloom[name]
            for name in bloom
            for column in bloom_cols
        }
        super().__init__(
            spark,
            path,
            options={"parquet.block.row.count.limit": rows_per_group, **options},
        )
        self._sorted_by = sort_cols

    def _write(self, df: DataFrame, directory: str) -> list[str]:
        return super()._write(df.orderBy(*self._sorted_by), directory)
