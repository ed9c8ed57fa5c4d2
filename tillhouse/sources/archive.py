"""Restore archived files to a landing folder for re-ingestion."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.storage.files import FileSystemResolver


def restore_files(files_df: DataFrame, folder_uri: str) -> None:
    """Write each row's ``content`` to its ``path`` under the folder, overwriting any existing file.

    Spark's writers generate their own file names, so tasks write through Arrow file systems instead. Task
    retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystemResolver().locate(folder_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = posixpath.normpath(f"{root}/{path}")
                if not target_path.startswith(f"{root}/"):
                    raise ValueError(f"{path!r} points outside the landing folder")
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    written_df = files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()
