"""Spark session setup, tuning limits and shared storage for intermediate tables."""

import atexit
import contextlib
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size thresholds at which operators switch strategy. Override with ``spark.basketcast.<name>``.
DEFAULT_LIMITS = {
    # Groups above roughly this row count are split into slices that are windowed in parallel.
    "minSliceRows": 25_000,
    # Lookup tables with more entries are joined instead of being inlined in the query plan.
    "maxInlineEntries": 20_000,
    # Larger CSV files are read in parallel blocks instead of by a single task.
    "maxWholeFileBytes": 16 << 20,
    # Days per partition in new tables that accept late-arriving rows. An update rewrites the affected partitions.
    "partitionDays": 28,
    # Larger key sets use a shuffle join instead of a broadcast join.
    "maxBroadcastBytes": 64 << 20,
    # Approximate rows per task when joining warehouse line items to their orders and sorting them.
    "joinedRowsPerTask": 250_000,
    # Rows per row group in point-lookup tables. A lookup reads or skips whole row groups.
    "lookupGroupRows": 10_000,
    # Number of state entries that new sequence streams distribute their series across.
    # Increase it when there are more than about 20 million series.
    "stateEntries": 32_768,
    # Models with more weights are rejected because every task needs its own copy.
    "maxModelWeights": 20_000_000,
}

# Bound memory use: a task buffers a whole row group when reading or writing, and decodes thousands of rows at a time.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.block.row.count.limit": 64,
    "parquet.page.size.row.check.min": 1,
}

_cleanup_stack: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "cleanup", default=None
)


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for the CLI, leaving resource settings to ``spark-submit`` and the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.basketcast.{name}", str(DEFAULT_LIMITS[name])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_shared_dir()


@functools.cache
def _get_local_shared_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="basketcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    purpose: str,
    reader: SparkSession | None = None,
    large_rows: bool = False,
) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back with ``reader``, which defaults to their own session.

    Like a checkpoint, the copy survives executor loss, and Parquet allows column pruning in
    later reads. Set ``large_rows`` when individual rows are many kilobytes in size.
    """
    spark = reader or rows.sparkSession
    path = new_work_dir(spark, purpose)
    rows.write.options(**(SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(_delete_intermediate, spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this block or decorated function."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _delete_intermediate(spark: SparkSession, own_path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(own_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def create_small_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as metrics, using Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def repartition_for_parallelism(
    df: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition ``df`` to one partition per core if it has too few partitions for expensive downstream work.

    Large inputs already have more partitions than cores and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > n_cores:
        return df
    return df.repartition(n_cores, *partition_cols)
