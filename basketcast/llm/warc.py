"""Indexed WARC archives that support random access to individual records.

A collection is a directory containing ``archives/*.warc.gz`` and the Parquet table ``index``. Executors read and write
the archives directly, on any filesystem that Arrow supports: a shared mount, HDFS, S3 or GCS.
"""

import datetime
import hashlib
import itertools
import math
import re
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, struct, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcast.llm.batches import Batches, split_batches, sanitize_utf8
from basketcast.llm.groups import deduplicate_by_key, with_group_aggregates
from basketcast.llm.warc_records import (
    pack_record,
    build_record,
    scan_archive,
    unpack_record,
)
from basketcast.operators.joins import salted_lookup
from basketcast.session import materialize
from basketcast.sources.files import FileSystem

INDEX_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)

# Cap the records per archive, because a task buffers their index entries in memory until the archive is closed.
MAX_ARCHIVE_RECORDS = 200_000
# Reads are coalesced into one request as long as each gap and the total byte range stay within these limits.
MAX_GAP_BYTES = 256 << 10
MAX_RANGE_BYTES = 4 << 20
BYTES_PER_TASK = 32 << 20
ENTRIES_PER_BATCH = 10_000


class RecordLocation(NamedTuple):
    """The archive name and byte range of a record."""

    archive: str
    offset: int
    length: int


def write_warc(
    pages_df: DataFrame,
    collection_path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new collection and return its index.

    The payload is ``html`` encoded as UTF-8. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the largest ``page_id`` is written as a response record and the others as revisit records. This step groups only
    digests, not payloads. The index has the columns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (hex SHA-1), ``offset``, ``length`` and ``archive``.

    Each archive is renamed to its content hash once complete, and the index is committed last. Task retries are
    therefore safe, and the index lists every page exactly once.

    Null html is written as an empty payload, and a page without a URL gets a URN as its target URI. Rows with a null
    ``page_id`` are dropped; for duplicate ids, the row with the greatest html is kept. Other columns are ignored.
    Empty input produces an empty index. The write fails if the collection already has an index.
    """
    spark = pages_df.sparkSession
    pages_df = deduplicate_by_key(
        pages_df.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        sanitize_utf8("html").cast("binary").alias("payload"),
    )
    large_payloads_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
    digests_df = materialize(
        large_payloads_df.select(
            "page_id", "url", sha2("payload", 256).alias("content")
        ),
        "payload-digests",
    )
    revisits_df = with_group_aggregates(
        digests_df, ["content"], "page_id", response=F.max(struct("page_id", "url"))
    )
    revisits_df = materialize(
        revisits_df.where("page_id != response.page_id").select("page_id", "response"),
        "revisits",
    )

    FileSystem(spark, collection_path).make_folder(f"{collection_path}/archives")
    archives_uri = _resolve_arrow_uri(spark, f"{collection_path}/archives")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    warc_date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for chunk in split_batches(batches, "payload")
            for row in chunk.to_pylist()
        )
        members = (
            _build_archive_member(row, warc_date, compression_level) for row in rows
        )
        for first_member in members:
            name, entries = _write_archive(
                itertools.chain([first_member], members), archives_uri, archive_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, schema).append_column(
                "archive", pa.repeat(name, len(entries))
            )

    index_df = payloads_df.join(revisits_df, "page_id", "left").mapInArrow(
        write_partition, f"{INDEX_SCHEMA}, archive string"
    )
    index_df.write.parquet(f"{collection_path}/index")
    return read_index(spark, collection_path)


def index_archives(spark: SparkSession, collection_path: str) -> DataFrame:
    """Write and return the index for a collection that contains only ``archives``, such as crawler output.

    Tasks stream whole archives in parallel, without a shuffle. HTTP responses and revisits are indexed, and other
    record types are skipped. A record without a page id gets a 64-bit hash of its record id as ``page_id``, and fields
    missing from a revisit are null. Payloads are used as stored: HTTP chunking and compression are not decoded.

    Duplicate records are indexed separately, and a collection with no archives produces an empty index. The job fails
    if an archive is corrupt or not compressed per record, or if the collection already has an index.
    """
    files_df = spark.read.load(
        f"{collection_path}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    archives_uri = _resolve_arrow_uri(spark, f"{collection_path}/archives")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def index_partition(batches: Batches) -> Batches:
        fs, path = pyarrow.fs.FileSystem.from_uri(archives_uri)
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with fs.open_input_stream(
                f"{path}/{name}", compression=None, buffer_size=MAX_RANGE_BYTES
            ) as archive:
                entries = (
                    record._replace(payload=None)._asdict()
                    | {"offset": offset, "length": length}
                    for record, offset, length in scan_archive(archive)
                )
                for chunk in itertools.batched(entries, ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, schema).append_column(
                        "archive", pa.repeat(name, len(chunk))
                    )

    archive_names_df = files_df.select(
        substring_index("path", "/", -1).alias("archive")
    )
    archive_names_df.mapInArrow(
        index_partition, f"{INDEX_SCHEMA}, archive string"
    ).write.parquet(f"{collection_path}/index")
    return read_index(spark, collection_path)


def read_index(spark: SparkSession, collection_path: str) -> DataFrame:
    """Read the index of a collection. Filter or join it to select records."""
    return spark.read.schema(f"{INDEX_SCHEMA}, archive string").parquet(
        f"{collection_path}/index"
    )


def read_records(selection_df: DataFrame, collection_path: str) -> DataFrame:
    """Read the records for the selected index rows, parsing every ``RECORD_SCHEMA`` column from the archives.

    The selection is range-partitioned and sorted by archive and offset, and nearby records are fetched as one byte
    range. Payloads are verified against their digests, and a corrupt record fails the job. Revisits have a null
    payload. Duplicate rows produce duplicate records, rows with a null location are dropped, and an empty selection
    produces an empty result.
    """
    spark = selection_df.sparkSession
    locations_df = selection_df.select(*RecordLocation._fields).dropna()
    n_tasks = math.ceil(
        (locations_df.agg(F.sum("length")).first()[0] or 0) / BYTES_PER_TASK
    )
    locations_df = locations_df.repartitionByRange(
        max(n_tasks, spark.sparkContext.defaultParallelism), "archive", "offset"
    )
    archives_uri = _resolve_arrow_uri(spark, f"{collection_path}/archives")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        fs, path = pyarrow.fs.FileSystem.from_uri(archives_uri)
        locations = (
            RecordLocation(**row) for batch in batches for row in batch.to_pylist()
        )
        for name, archive_locations in itertools.groupby(
            locations, lambda location: location.archive
        ):
            with fs.open_input_file(f"{path}/{name}") as archive:
                for group in coalesce_ranges(archive_locations):
                    start = group[0].offset
                    data = memoryview(
                        archive.read_at(
                            group[-1].offset + group[-1].length - start, start
                        )
                    )
                    records = [
                        unpack_record(
                            data[location.offset - start :][: location.length]
                        )
                        for location in group
                    ]
                    yield pa.record_batch(
                        list(zip(*records, strict=True)), schema=schema
                    )

    return locations_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_pages(selection_df: DataFrame, collection_path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the selected index rows.

    A revisit resolves to the payload of the response it refers to, and each response is read only once. The html is
    null if that response is not in the collection.
    """
    requested_df = selection_df.select(
        "page_id", "url", coalesce("refers_to", "page_id").alias("response")
    )
    index_df = read_index(selection_df.sparkSession, collection_path).withColumnRenamed(
        "page_id", "response"
    )
    matched_df = index_df.join(requested_df.select("response").distinct(), "response")
    locations_df = (
        matched_df.groupBy("response")
        .agg(F.min(struct(*RecordLocation._fields)).alias("place"))
        .select("place.*")
    )
    responses_df = read_records(locations_df, collection_path)
    responses_df = responses_df.select(
        col("page_id").alias("response"), col("payload").cast("string").alias("html")
    )
    return salted_lookup(requested_df, responses_df, "response", "page_id").drop(
        "response"
    )


def coalesce_ranges(
    locations: Iterable[RecordLocation],
) -> Iterator[list[RecordLocation]]:
    """Group the sorted record locations of one archive so that each group can be fetched in one range request."""
    group: list[RecordLocation] = []
    for location in locations:
        if group and (
            location.offset - group[-1].offset - group[-1].length > MAX_GAP_BYTES
            or location.offset + location.length - group[0].offset > MAX_RANGE_BYTES
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _build_archive_member(
    row: dict, warc_date: str, compression_level: int
) -> tuple[dict, bytes]:
    """Return a page's index entry, without its location, and its compressed record."""
    response = row["response"] or {}
    record = build_record(
        row["page_id"], row["url"], row["payload"], response.get("page_id")
    )
    return record._replace(payload=None)._asdict(), pack_record(
        record, warc_date, compression_level, response.get("url")
    )


def _write_archive(
    members: Iterable[tuple[dict, bytes]], archives_uri: str, max_bytes: int
) -> tuple[str, list[dict]]:
    """Write members until the archive reaches its size or record limit, and return its name and index entries."""
    fs, path = pyarrow.fs.FileSystem.from_uri(archives_uri)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    content_hash = hashlib.sha1()
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for entry, member in members:
            entries.append(entry | {"offset": archive.tell(), "length": len(member)})
            archive.write(member)
            content_hash.update(member)
            if archive.tell() >= max_bytes or len(entries) >= MAX_ARCHIVE_RECORDS:
                break
    name = f"{content_hash.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{path}/{name}")
    return name, entries


def _resolve_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Resolve a directory as Spark does and return it as an Arrow-compatible URI."""
    if mounted_path := FileSystem(spark, directory).mounted_path(directory):
        return f"file://{urllib.parse.quote(mounted_path)}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    qualified_uri = (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .resolvePath(hadoop_path)
        .toUri()
        .toString()
    )
    return re.sub("^s3[an]:", "s3:", qualified_uri)
