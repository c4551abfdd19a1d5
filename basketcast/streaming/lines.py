"""Streaming jobs on raw order lines. No watermarks are used, since lines entered months late must still be included."""

import functools
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketcast.columns import LINE_FIELDS
from basketcast.operators.cleaning import clean_lines, daily_audit
from basketcast.operators.orders import aggregate_mergeable_orders, select_order_lines
from basketcast.plans.incremental import merge_lines, order_table
from basketcast.plans.loading import MAX_FILES_PER_ROUND, unseen_exports
from basketcast.session import materialize
from basketcast.sources.exports import for_many_files, numbered
from basketcast.sources.tables import VersionedTable
from basketcast.streaming.running import (
    TriggerInterval,
    MicroBatch,
    bind_to_session,
    start,
)

# By default, the file source ignores a moved-in file whose modification time is over a week older than the newest.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FIELD_TYPES = {"order_date": "date", "quantity": "double", "declared_skus": "double"}
_CLEAN_FIELDS_SCHEMA = ", ".join(
    f"{name} {_FIELD_TYPES.get(name, 'string')}" for name in LINE_FIELDS
)


def ingest_exports(
    spark: SparkSession, folder: str, output: str, interval: TriggerInterval = None
) -> StreamingQuery:
    """Clean each export that arrives in ``folder`` and append its lines to ``clean_lines`` exactly once.

    Rejected files are reported without failing the stream; the table's receipts record each file's status.
    Receipts also determine which files are new, so no file is duplicated or skipped even if the checkpoint is lost.
    """
    table = VersionedTable(spark, f"{output}/clean_lines")
    table.create(
        StructType.fromDDL(f"file_id bigint, record_no bigint, {_CLEAN_FIELDS_SCHEMA}")
    )

    def process_batch(_: DataFrame, batch: MicroBatch) -> None:
        # Use the stream only for file discovery, so the batch reader can split large files.
        for exports in unseen_exports(numbered(batch.paths()), table):
            table.append(clean_lines(exports.lines), exports.files)

    reader = (
        for_many_files(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(
        folder,
        recursiveFileLookup=True,
        maxFilesPerTrigger=MAX_FILES_PER_ROUND,
        maxFileAge=_MAX_FILE_AGE,
    )
    return start(
        bind_to_session(files_df.select("path"), spark), output, process_batch, interval
    )


def start_daily_audit(
    raw_lines_df: DataFrame, output: str, interval: TriggerInterval = None
) -> StreamingQuery:
    """Maintain ``daily_audit`` with loaded and retained line counts per order date. State holds one row per day."""
    table = VersionedTable(raw_lines_df.sparkSession, f"{output}/daily_audit")

    def process_batch(daily_counts_df: DataFrame, batch: MicroBatch) -> None:
        # Each batch contains the running totals for all days, so the write is idempotent.
        table.replace(daily_counts_df, **batch.stamp_for(table))

    return start(
        daily_audit(raw_lines_df), output, process_batch, interval, mode="complete"
    )


def start_order_rollup(
    raw_lines_df: DataFrame, output: str, interval: TriggerInterval = None
) -> StreamingQuery:
    """Maintain ``orders``, merging late-arriving lines into existing baskets.

    Orders are never final, so the table itself serves as state. Each batch reads only the periods its lines fall in.
    """
    table = order_table(raw_lines_df.sparkSession, output)

    def upsert_orders(lines_df: DataFrame, **batch_metadata: Any) -> None:
        if table.exists():
            merge_lines(
                table, materialize(lines_df, "new-lines", table.spark), **batch_metadata
            )
        else:
            table.replace(aggregate_mergeable_orders(lines_df), **batch_metadata)

    def process_batch(lines_df: DataFrame, batch: MicroBatch) -> None:
        batch.apply_once(table, functools.partial(upsert_orders, lines_df))

    return start(
        select_order_lines(clean_lines(raw_lines_df)), output, process_batch, interval
    )
