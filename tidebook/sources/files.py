"""File system helpers for small metadata files. This is the only code that needs PySpark's JVM handles."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths in this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern))
        ]

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        fs = self._without_checksum_files()
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not fs.rename(temp_path, self._child(name)):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} already exists")

    def new_temporary_path(self, prefix: str) -> str:
        """Return a path inside a new, uniquely named directory that is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}/rows"

    @contextmanager
    def passing_path(self, prefix: str) -> Iterator[str]:
        """Yield a path from `new_temporary_path` and delete its parent directory when the context exits."""
        path = self.new_temporary_path(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._to_path(path).getParent(), True)

    def _child(self, name: str):
        return self._to_path(self._location, name)

    def _without_checksum_files(self):
        """Return a file system that skips local checksum files, which would make a hand-edited lookup unreadable."""
        if self._fs.getUri().getScheme() != "file":
            return self._fs
        raw_fs = getattr(self._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        raw_fs.initialize(self._fs.getUri(), self._fs.getConf())
        return raw_fs
