"""Utilities for small metadata files on any Hadoop file system configured for the session."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._to_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the size of a file, or the total size of a subdirectory, in bytes."""
        return self._system.getContentSummary(
            self._to_path(self._path, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._to_path(self._path, name)
        temp_path = self._to_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._to_path(self._path, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
