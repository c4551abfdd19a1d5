"""Versioned output tables with atomic commits.

Each write goes to a new version directory, ``<table>/v000007/``, and is committed by writing a manifest next to its
data files. The latest manifest lists the directories whose union forms the table, with no merge on read.
A failed job therefore leaves the previous version intact, a rerun replaces the output without affecting concurrent
readers, and nothing is ever deleted. Directories not referenced by the latest manifest can be expired.
"""

import functools
import itertools
import json
import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketcast.sources.files import FileSystem

MANIFEST_FILENAME = "manifest.json"


class VersionStore:
    """Manages the version directories under a path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)
        self._last_finished: int | None = None

    def latest(self) -> dict[str, Any] | None:
        """Return the latest committed manifest with its directory name as ``version``, or None if there is none."""
        for version in reversed(self._recent()):
            manifest_path = f"{self.path}/{version}/{MANIFEST_FILENAME}"
            if self.files.exists(manifest_path):
                return json.loads(self.files.read(manifest_path)) | {"version": version}
        return None

    def require_latest(self) -> dict[str, Any]:
        """Return the latest committed manifest, raising if no version has been committed."""
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"no finished output at {self.path}")
        return manifest

    def unused(self) -> str:
        """Return the next version name, skipping any uncommitted versions."""
        recent_versions = self._recent()
        return _format_version_name(
            int(recent_versions[-1][1:]) + 1 if recent_versions else 1
        )

    def finish(self, version: str, manifest: dict[str, Any]) -> None:
        """Commit a fully written version by creating its manifest."""
        manifest_json = json.dumps(manifest, indent=2, ensure_ascii=False, default=str)
        self.files.create(
            f"{self.path}/{version}/{MANIFEST_FILENAME}", manifest_json.encode()
        )
        self._last_finished = int(version[1:])

    def started(self) -> list[str]:
        """List all versions, committed or not, oldest first."""
        names = (
            name
            for name in self.files.names(self.path)
            if re.fullmatch(r"v\d{6,}", name)
        )
        return sorted(names, key=lambda name: int(name[1:]))

    def _recent(self) -> list[str]:
        """Like ``started``, but a writer probes forward from its last commit so streams avoid directory listings."""
        names = map(
            _format_version_name,
            itertools.count(self._last_finished) if self._last_finished else (),
        )
        return (
            list(
                itertools.takewhile(
                    lambda name: self.files.exists(f"{self.path}/{name}"), names
                )
            )
            or self.started()
        )


class VersionedTable:
    """A versioned table. Layout arguments apply only to writes; readers need only the path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self._versions = VersionStore(spark, path)
        self.path = self._versions.path
        self._layout = {"partition_by": list(partition_by), "format": file_format}
        self._options = options or {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def version(self) -> str:
        """Return the name of the current version."""
        return self._versions.require_latest()["version"]

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded by writers."""
        return (self._versions.latest() or {}).get("notes", {})

    def is_made_from(self, lineage: dict[str, Any]) -> bool:
        """Return whether the table's recorded inputs and settings match ``lineage``."""
        return self.notes().get("basis") == lineage

    def folders(self) -> list[str]:
        """Return the data directories of the current version, oldest first."""
        return [
            f"{self.path}/{directory}"
            for directory in self._versions.require_latest()["folders"]
        ]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(lambda directory: True)

    def written_after(self, version: str) -> DataFrame:
        """Read the current rows stored in directories newer than ``version``."""
        return self._scan(
            lambda directory: int(directory.partition("/")[0][1:]) > int(version[1:])
        )

    def receipts(self) -> DataFrame | None:
        """Read the ingestion receipts committed since the table was last replaced, or return None if there are none."""
        receipt_dirs = (self._versions.latest() or {}).get("receipts")
        return (
            self.spark.read.parquet(
                *(f"{self.path}/{directory}" for directory in receipt_dirs)
            )
            if receipt_dirs
            else None
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._finish(self._versions.unused(), schema, [], [], {})

    def stage(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` as a new, uncommitted version and return its name and data directories."""
        version = self._versions.unused()
        return version, self._write(df, f"{version}/rows")

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Replace the table contents with ``df`` and return the result read back from storage."""
        version, data_dirs = self.stage(df)
        self._finish(version, df.schema, data_dirs, [], notes)
        return self.read()

    def ensure(
        self, build: Callable[[], DataFrame], lineage: dict[str, Any], reuse: bool
    ) -> DataFrame:
        """Return the stored rows if ``reuse`` is set and ``lineage`` matches; otherwise rebuild them with ``build``."""
        return (
            self.read()
            if reuse and self.is_made_from(lineage)
            else self.replace(build(), basis=lineage)
        )

    def append(
        self, df: DataFrame, receipts: DataFrame | None = None, **notes: Any
    ) -> None:
        """Append rows without rewriting existing files.

        ``receipts`` and ``notes`` identify the input the rows came from. They are committed atomically
        with the rows, so a job can check them to avoid processing the same input twice.
        """
        self._change(df, lambda directory: True, receipts, notes)

    def _write(self, df: DataFrame, directory: str) -> list[str]:
        writer = df.write.options(**self._options).partitionBy(
            *self._layout["partition_by"]
        )
        writer.save(f"{self.path}/{directory}", self._layout["format"])
        return [directory]

    def _change(
        self,
        df: DataFrame,
        should_keep: Callable[[str], bool],
        receipts: DataFrame | None,
        notes: dict,
    ) -> None:
        """Commit a new version containing ``df`` and the existing directories that satisfy ``should_keep``."""
        previous = self._versions.latest() or {
            "folders": [],
            "receipts": [],
            "notes": {},
        }
        if (
            previous["folders"]
            and StructType.fromJson(previous["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"rows of type {df.schema.simpleString()} do not fit the table at {self.path}"
            )
        version, staged_dirs = self.stage(df)
        receipt_dirs = previous["receipts"]
        if receipts is not None:
            receipt_dirs = [*receipt_dirs, f"{version}/receipts"]
            receipts.write.parquet(f"{self.path}/{receipt_dirs[-1]}")
        data_dirs = [*filter(should_keep, previous["folders"]), *staged_dirs]
        self._finish(
            version, df.schema, data_dirs, receipt_dirs, previous["notes"] | notes
        )

    def _finish(
        self,
        version: str,
        schema: StructType,
        data_dirs: list[str],
        receipts: list[str],
        notes: dict,
    ) -> None:
        content = {
            "folders": data_dirs,
            "receipts": receipts,
            "notes": notes,
            "schema": schema.jsonValue(),
        }
        self._versions.finish(version, self._layout | content)

    def _scan(self, should_read: Callable[[str], bool]) -> DataFrame:
        manifest = self._versions.require_latest()
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.path}/{directory}"
            for directory in manifest["folders"]
            if should_read(directory)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        # Spark's partition discovery supports only one root path per read.
        roots = [[path] for path in paths] if manifest["partition_by"] else [paths]
        scans = (
            self.spark.read.load(root, manifest["format"], schema).select(*schema.names)
            for root in roots
        )
        return functools.reduce(DataFrame.union, scans)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table or plain Parquet dataset at ``path``."""
    return (
        VersionedTable(spark, path).read()
        if VersionStore(spark, path).started()
        else spark.read.parquet(path)
    )


def get_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever the table at ``path`` is written to."""
    versions = VersionStore(spark, path)
    manifest = versions.latest()
    return f"{versions.path}@{manifest['version'] if manifest else versions.files.fingerprint(path)}"


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"
