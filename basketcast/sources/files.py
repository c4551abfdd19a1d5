"""Lightweight file operations on any storage accessible through the session's Hadoop configuration."""

import functools
import uuid
import zlib

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system containing ``root``. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = functools.partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so a catalog resolves it to the same location."""
        return self._system.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return an absolute path usable with ``open``, or None if the storage is not a mounted file system."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a file or a directory's contents are rewritten."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        size = self.size(path)
        if self.is_file(path):
            return f"{size}-{self._system.getFileStatus(self._path(path)).getModificationTime()}"
        # Object stores have no directory modification times, but Spark generates new file names on every write.
        return f"{size}-{zlib.crc32('/'.join(self.names(path)).encode()):08x}"

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden; empty if the path is not a directory."""
        if not self._system.isDirectory(self._path(directory)):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        # Concatenate the paths in the JVM so the listing takes one Py4J call instead of several per file.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
