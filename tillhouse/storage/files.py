"""File access from executor tasks, where the session's Hadoop file systems are unavailable."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_SCHEMA = "path string, is_dir boolean, nanos long, size_bytes long"


class FileSystemResolver:
    """Resolves fully qualified URIs, such as ``Folder.uri``, caching one connection per host or bucket.

    Paths are treated literally: colons, percent signs, brackets and leading dots or underscores have no special meaning.
    """

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``uri`` to a file system and a path within it."""
        match = _URI_PATTERN.fullmatch(uri)
        if not match:
            raise ValueError(f"{uri} does not name its file system")
        root_uri = f"{_ARROW_SCHEMES.get(match['scheme'], match['scheme'])}://{match['host'] or ''}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._roots[root_uri]
        return filesystem, prefix.rstrip("/") + (match["path"] or "")


def list_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """Recursively list every file's relative ``path``, ``modified`` and ``size_bytes``, regardless of name or size.

    Spark's built-in listing skips empty files and names that start with a dot or an underscore. Here one task lists
    the top-level folder, and its subfolders are then listed in parallel.
    """

    def make_lister(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystemResolver().locate(folder_uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_dir"]))
                for folder in batch.filter(batch["is_dir"])["path"].to_pylist():
                    entries = filesystem.get_file_info(
                        fs.FileSelector(
                            f"{root}/{folder}".rstrip("/"), recursive=recursive
                        )
                    )
                    columns = [
                        [entry.path[len(root) + 1 :] for entry in entries],
                        [entry.type == fs.FileType.Directory for entry in entries],
                        [entry.mtime_ns for entry in entries],
                        [entry.size for entry in entries],
                    ]
                    yield pa.record_batch(columns, schema=batch.schema)

        return expand_folders

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_dir", "id AS nanos", "id AS size_bytes"
    )
    children_df = root_df.mapInArrow(
        make_lister(recursive=False), _LISTING_SCHEMA
    ).repartition(spark.sparkContext.defaultParallelism)
    files_df = children_df.mapInArrow(
        make_lister(recursive=True), _LISTING_SCHEMA
    ).filter("NOT is_dir")
    return files_df.selectExpr(
        "path", "timestamp_micros((nanos + 500) div 1000) AS modified", "size_bytes"
    )
