"""File discovery for landing folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.storage.files import list_files
from tillhouse.storage.folder import Folder

# Files that Hadoop writers create alongside their output: success markers, checksums and in-progress files.
_MARKER_FILE_PATTERN = r"(?:^|/)(?:_SUCCESS\z|\.[^/]*\.crc\z|_temporary/)|\._COPYING_\z"


class LandingFolder:
    """A landing folder rooted at ``path``, whose files are identified by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.uri = Folder(spark, path).uri.rstrip("/")

    def listing(self) -> DataFrame:
        """List each file's ``path``, ``modified`` and ``size_bytes`` without opening it."""
        return list_files(self.spark, self.uri)


def is_marker_file(path: Column) -> Column:
    """Match Hadoop marker, checksum and in-progress files, the only files not treated as input data."""
    return path.rlike(_MARKER_FILE_PATTERN)
