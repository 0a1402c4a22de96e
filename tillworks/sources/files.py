"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper for `location`: HDFS, an object store or a mounted folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the path exists. Storage errors propagate instead of returning False."""
        return self._hadoop.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's file count and total size in bytes."""
        summary = self._hadoop.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file. Raise FileExistsError if the path already exists.

        On file systems where rename can overwrite, two concurrent writers may both succeed.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another writer has already published {path}")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the Spark application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(folder))
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder that is deleted when the context exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)
            self._hadoop.cancelDeleteOnExit(self._path(folder))
