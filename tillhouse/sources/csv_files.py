"""Read CSV files with arbitrary names, sizes and headers from a landing folder.

The file listing stays in a DataFrame, and tasks open the files directly. Every file is read in record-aligned
chunks that go through the same parser, so parsed values do not depend on file size. Files named ``*.gz`` may
be gzip-compressed.
"""

from __future__ import annotations

import gzip
import math
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import csv_cuts, csv_text
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.files import FileSystemResolver
from tillhouse.storage.scratch import materialize

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_GZIP_SUFFIX = ".gz"
_GZIP_MAGIC = b"\x1f\x8b"


class CsvFiles:
    """Reader for the files listed in ``files_df`` (``path``, ``size_bytes``); no other file in the folder is opened.

    A task holds about ``piece_bytes`` in memory at a time, or one record if that is larger. Gzip files are not
    splittable, so a single task reads all of a gzip file's chunks sequentially.

    Attributes:
        headers: The rows of ``files_df`` with each file's column ``names`` (null for an empty file).
        count: The number of files.
    """

    def __init__(
        self,
        folder: LandingFolder,
        files_df: DataFrame,
        piece_bytes: int = csv_text.TASK_BYTES,
    ) -> None:
        self._folder = folder
        self._piece_bytes = piece_bytes
        cores = folder.spark.sparkContext.defaultParallelism

        def read_header(file: pa.NativeFile, row: dict) -> Iterator[dict]:
            end = csv_cuts.find_header_end(file)
            yield {
                "content": csv_cuts.read_range(file, 0, end),
                "body_start": end,
                "length": file.size(),
            }

        raw_headers_df = self._visit(
            files_df.repartition(cores),
            "content binary, body_start long, length long",
            read_header,
        )
        self.headers = materialize(
            csv_text.with_header(_cast_content_to_string(raw_headers_df)).drop(
                "content"
            )
        )
        agg_exprs = (
            F.count("*"),
            F.zeroifnull(F.sum("length")),
            F.zeroifnull(F.max("length")),
        )
        self.count, total_bytes, self._largest = self.headers.agg(*agg_exprs).first()
        self._tasks = max(
            cores,
            math.ceil(
                (total_bytes + self.count * _OPEN_COST_BYTES) / csv_text.TASK_BYTES
            ),
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return each ``record`` from files with valid headers, plus its ``path`` and the ``positions`` of ``columns``."""
        files_df = csv_text.filter_valid_headers(self.headers).where(
            "body_start < length"
        )
        chunk_bytes = self._piece_bytes
        needs_split = (F.col("length") > chunk_bytes) & ~F.col("path").endswith(
            _GZIP_SUFFIX
        )
        chunks_df = files_df.where(~needs_split).selectExpr(
            "path", "names", "body_start AS start", "length AS end"
        )
        if self._largest > chunk_bytes:
            chunks_df = chunks_df.union(
                self._pieces(files_df.where(needs_split)).select(*chunks_df.columns)
            )

        def read_chunks(file: pa.NativeFile, row: dict) -> Iterator[dict]:
            start = row["start"]
            is_gzip = row["path"].endswith(_GZIP_SUFFIX)
            while start < row["end"]:
                is_oversized = is_gzip and start + chunk_bytes < row["end"]
                end = (
                    csv_cuts.find_record_end(file, start, start + chunk_bytes)
                    if is_oversized
                    else row["end"]
                )
                # Prepend a dummy header, as the parser skips the first record. Every chunk starts with a line break.
                yield {"content": b"header" + csv_cuts.read_range(file, start, end)}
                start = end

        content_df = self._visit(
            chunks_df.repartition(self._tasks), "content binary", read_chunks
        )
        return csv_text.body_records(
            _cast_content_to_string(content_df), columns, keep=["path"]
        )

    def _pieces(self, files_df: DataFrame) -> DataFrame:
        """Split files into chunks at record boundaries, scanning all byte ranges in parallel.

        Each scan assumes that the first line break in its range is outside quotes. If the previous chunk ends at a
        different offset, the range is rescanned from there. This repeats until all boundaries align.
        """
        chunk_bytes = self._piece_bytes

        def find_boundaries(file: pa.NativeFile, row: dict) -> Iterator[dict]:
            start = (
                csv_cuts.find_line_end(file, row["from"])
                if row["known_start"] is None
                else row["known_start"]
            )
            yield {
                "start": start,
                "end": csv_cuts.find_record_end(
                    file, start, min(row["from"] + chunk_bytes, row["length"])
                ),
            }

        offsets = F.sequence("body_start", F.col("length") - 1, F.lit(chunk_bytes))
        ranges_df = files_df.select(
            "path", "names", "length", F.explode(offsets).alias("from")
        )
        pending_df = ranges_df.withColumn("known_start", F.lit(None).cast("long"))
        aligned_df = None
        previous_end = F.lag("end").over(Window.partitionBy("path").orderBy("from"))
        is_aligned = F.coalesce(F.col("known_start") == F.col("start"), F.lit(True))
        while True:
            scanned_df = self._visit(
                pending_df.repartition(self._tasks),
                "start long, end long",
                find_boundaries,
            )
            chunks_df = scanned_df.unionByName(aligned_df) if aligned_df else scanned_df
            chunks_df = materialize(chunks_df.withColumn("known_start", previous_end))
            pending_df = chunks_df.where(~is_aligned).drop("start", "end")
            aligned_df = chunks_df.where(is_aligned)
            if pending_df.isEmpty():
                return aligned_df

    def _visit(
        self,
        df: DataFrame,
        extra_ddl: str,
        read_fn: Callable[[pa.NativeFile, dict], Iterator[dict]],
    ) -> DataFrame:
        """Apply ``read_fn`` to each row's file in a task; emit the row once per result, with the ``extra_ddl`` columns."""
        folder_uri = self._folder.uri
        schema = StructType([*df.schema, *StructType.fromDDL(extra_ddl)])
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystemResolver().locate(folder_uri)
            buffered_rows, buffered_bytes = [], 0
            for row in (row for batch in batches for row in batch.to_pylist()):
                with _open_text(filesystem, f"{root}/{row['path']}") as file:
                    for result in read_fn(file, row):
                        buffered_rows.append(row | result)
                        buffered_bytes += len(result.get("content", b"")) + 1024
                        if buffered_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(
                                buffered_rows, arrow_schema
                            )
                            buffered_rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

        return df.mapInArrow(read_partition, schema)


@contextmanager
def _open_text(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a file for random access. Gzip files are decompressed first, spilling to local disk if large."""
    with filesystem.open_input_file(path) as file:
        if (
            not path.endswith(_GZIP_SUFFIX)
            or csv_cuts.read_range(file, 0, len(_GZIP_MAGIC)) != _GZIP_MAGIC
        ):
            yield file
            return
        file.seek(0)
        with gzip.open(file) as gzip_file, tempfile.SpooledTemporaryFile(
            csv_text.TASK_BYTES
        ) as temp_file:
            shutil.copyfileobj(gzip_file, temp_file)
            yield pa.PythonFile(temp_file, mode="r")


def _cast_content_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("content", F.col("content").cast("string"))
