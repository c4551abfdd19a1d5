"""Orders stored with Spark bucketing by customer, for jobs that repeatedly apply window functions to the same orders.

The shuffle by customer happens once, at write time. Skewed customers, whose orders would produce oversized buckets,
are stored in separate unbucketed files so that their orders can still be windowed in slices.
"""

import contextlib
import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.columns import ORDER_SORT, with_split_key
from basketcast.operators.joins import KeySet
from basketcast.session import limit
from basketcast.sources.tables import VersionedTable

ORDERS_PER_BUCKET = 500_000


class BucketedOrders(VersionedTable):
    """A versioned order table bucketed by customer.

    Defaults to one bucket per ``ORDERS_PER_BUCKET`` orders, with at least one bucket per core.
    ``read`` returns all orders, as for any other table. No entries are left in the catalog.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        super().__init__(spark, path)
        self._n_buckets = n_buckets

    def is_bucketed(self) -> bool:
        """Return whether the path contains a bucketed table."""
        return "n_buckets" in (self._versions.latest() or {})

    def longest_ordinary(self) -> int:
        """Return the upper bound on orders per customer in the buckets."""
        return self._versions.require_latest()["longest_ordinary"]

    def ordinary(self) -> DataFrame:
        """Read the orders of non-skewed customers as a bucketed table, so Spark knows they are clustered by customer."""
        manifest = self._versions.require_latest()
        orders_df = self.read()
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({orders_df.schema.toDDL()}) USING parquet CLUSTERED BY (customer_id) "
                f"SORTED BY ({', '.join(_get_sort_columns(orders_df))}) INTO {manifest['n_buckets']} BUCKETS LOCATION :folder",
                {
                    "folder": self._versions.files.qualified(
                        f"{self.path}/{manifest['folders'][0]}"
                    )
                },
            )
            return self.spark.table(table_name)

    def busy(self) -> DataFrame:
        """Read the unbucketed orders of skewed customers."""
        return self._scan(lambda folder: folder.endswith("/busy"))

    def append(self, *_, **__) -> None:
        """Reject appends: new orders could push a customer over the skew threshold, so the table must be replaced."""
        raise TypeError("bucketed orders can only be replaced")

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        n_cores = self.spark.sparkContext.defaultParallelism
        skew_threshold = limit(self.spark, "minSliceRows")
        n_buckets = self._n_buckets or max(
            math.ceil(df.count() / ORDERS_PER_BUCKET), n_cores
        )
        self._layout |= {"n_buckets": n_buckets, "longest_ordinary": skew_threshold}
        skewed_keys = KeySet(
            df.groupBy("customer_id")
            .count()
            .filter(col("count") > skew_threshold)
            .drop("count")
        )
        skewed_keys.matching(df).write.parquet(f"{self.path}/{folder}/busy")

        # Repartitioning and bucketing use the same hash, so each task writes exactly one file.
        writer = (
            skewed_keys.others(df)
            .repartition(n_buckets, "customer_id")
            .write.bucketBy(n_buckets, "customer_id")
        )
        location = self._versions.files.qualified(f"{self.path}/{folder}/ordinary")
        with self._catalog_name() as table_name:
            writer.sortBy(*_get_sort_columns(df)).saveAsTable(
                table_name, "parquet", path=location
            )
        return [f"{folder}/ordinary", f"{folder}/busy"]

    @contextlib.contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table leaves its files intact.
        """
        table_name = f"basketcast_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_sort_columns(orders_df: DataFrame) -> list[str]:
    return with_split_key(orders_df, "customer_id", *ORDER_SORT)
