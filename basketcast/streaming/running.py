"""Helpers for starting streaming jobs, applying micro-batches exactly once, and replaying static data."""

import datetime
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    percentile_approx,
    rand,
    size,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketcast.session import new_work_dir, temporary_tables
from basketcast.sources.files import FileSystem
from basketcast.sources.tables import VersionedTable

DEFAULT_NUM_BATCHES = 3

# Processing-time trigger interval. None processes all available input and then stops (availableNow).
TriggerInterval = datetime.timedelta | None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of the streaming query checkpointed at ``checkpoint``."""

    spark: SparkSession
    checkpoint: str
    batch_id: int

    @classmethod
    def last_finished(cls, spark: SparkSession, output: str) -> "MicroBatch":
        """Return the last committed batch of the stopped stateful job in ``output``; its ID is -1 if there is none."""
        checkpoint = _get_checkpoint_path(output)
        operators_df = spark.read.format("state-metadata").load(checkpoint)
        return cls(
            spark,
            checkpoint,
            max((row.maxBatchId for row in operators_df.collect()), default=-1),
        )

    def stamp_for(self, table: VersionedTable) -> dict[str, int | str]:
        """The notes that tie a write to this batch; fails if the table was filled from another checkpoint.

        Batch ids start again in a new checkpoint, so there they would say nothing about what the table holds.
        """
        stream_id = json.loads(self._read("metadata"))["id"]
        if table.notes().get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table.path} was filled from another checkpoint; restore that or use a new output"
            )
        return {"stream_id": stream_id, "batch_id": self.batch_id}

    def apply_once(
        self, table: VersionedTable, write_fn: Callable[..., object]
    ) -> None:
        """Call ``write_fn`` with this batch's metadata, skipping retried batches already committed to the table."""
        batch_metadata = self.stamp_for(table)
        if table.notes().get("batch_id", -1) < self.batch_id:
            write_fn(**batch_metadata)

    def paths(self) -> DataFrame:
        """Return each ``path`` in the file source log for this batch. Empty files appear only in this log."""
        first_offset = self._log_offset(self.batch_id - 1) + 1
        last_offset = self._log_offset(self.batch_id)
        log_paths = [
            f"{self.checkpoint}/sources/0/{offset}"
            for offset in range(first_offset, last_offset + 1)
        ]
        fs = FileSystem(self.spark, self.checkpoint)
        log_paths = [
            log_path if fs.exists(log_path) else f"{log_path}.compact"
            for log_path in log_paths
        ]
        log_df = self.spark.read.schema("path string, batchId bigint").json(log_paths)
        return log_df.filter(col("batchId") >= first_offset).select("path").distinct()

    def _log_offset(self, batch_id: int) -> int:
        return (
            json.loads(self._read(f"offsets/{batch_id}").splitlines()[-1])["logOffset"]
            if batch_id >= 0
            else -1
        )

    def _read(self, name: str) -> bytes:
        return FileSystem(self.spark, self.checkpoint).read(f"{self.checkpoint}/{name}")


def read_parquet_stream(
    spark: SparkSession, directory: str, schema: StructType | str | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``directory``. Without ``schema``, a file must exist to infer it from."""
    schema = (
        schema
        or spark.read.option("recursiveFileLookup", True).parquet(directory).schema
    )
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(directory)
    )


def bind_to_session(stream_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the stream to ``spark`` so that session's listeners receive its events. Source options are preserved."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    interval: TriggerInterval,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint, which is stored alongside its output tables."""
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval.total_seconds()} seconds"}
    )
    checkpoint = _get_checkpoint_path(output)

    @temporary_tables()
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, MicroBatch(stream_df.sparkSession, checkpoint, batch_id)
        )

    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    deliveries: int = DEFAULT_NUM_BATCHES,
    dated_by: str | None = None,
) -> None:
    """Backfill a streaming job from a static DataFrame.

    Rows are split into ``deliveries`` batches, either randomly or by consecutive ranges of the date column
    ``dated_by``. As with scheduled runs, the job starts for each batch, stops after processing it, and resumes from
    its checkpoint for the next.
    """
    spark = df.sparkSession
    work_dir = new_work_dir(spark, "replay")
    fs = FileSystem(spark, work_dir)
    batch_no = (
        _assign_period_number(df, dated_by, deliveries)
        if dated_by
        else floor(rand(seed=0) * deliveries)
    )
    df.withColumn("delivery", batch_no).write.partitionBy("delivery").parquet(
        f"{work_dir}/waiting"
    )
    if not fs.names(f"{work_dir}/waiting"):
        df.write.parquet(f"{work_dir}/waiting/empty")
    fs.make_folder(f"{work_dir}/arrived")
    for index, name in enumerate(
        sorted(fs.names(f"{work_dir}/waiting"), key=lambda name: (len(name), name))
    ):
        fs.move(f"{work_dir}/waiting/{name}", f"{work_dir}/arrived/{index}")
        start_job(
            read_parquet_stream(spark, f"{work_dir}/arrived", df.schema)
        ).awaitTermination()


def _get_checkpoint_path(output: str) -> str:
    return f"{output}/checkpoint"


def _assign_period_number(df: DataFrame, dated_by: str, n_periods: int) -> Column:
    """Return each row's date bucket index, oldest first, with roughly equal row counts per bucket."""
    epoch_day = unix_date(dated_by)
    quantiles = [(i + 1) / n_periods for i in range(n_periods)]
    upper_bounds = df.agg(percentile_approx(epoch_day, quantiles)).first()[0] or [0]
    return size(
        F.filter(lit(upper_bounds), lambda upper_bound: upper_bound < epoch_day)
    )
