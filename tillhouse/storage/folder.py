"""Read and write small state files on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration, with the same credentials as the tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self.made: set[str] = set()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._store.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._store.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._path_class(self._path, name)
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another run")

    def make_child(self, name: str) -> None:
        """Create a subfolder and track it in ``made``, unless it exists. Only tracked subfolders can be removed."""
        if not self.has(name):
            self._store.mkdirs(self._path_class(self._path, name))
            self.made.add(name)

    def remove(self, path: str) -> None:
        """Recursively delete a subfolder created by this instance, or a path inside one."""
        if path.partition("/")[0] not in self.made or ".." in path.split("/"):
            raise PermissionError(f"{self.uri}/{path} was not made by this run")
        self._store.delete(self._path_class(self._path, path), True)
        self.made.discard(path)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its URI, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_child(name)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self.remove(name)
