"""Parse rows that contain whole CSV files into one table, matching columns by name.

A ``files`` DataFrame holds the text in ``content``; its other columns identify the file and are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import quoted
from tillhouse.functions import csv

# Target input size per task, enough to justify its overhead. Larger files are split every RECORDS_PER_CHUNK records.
TASK_BYTES = 16 * 1024 * 1024
RECORDS_PER_CHUNK = 10_000

# Exceeding this limit indicates headerless files whose first records are being parsed as column names.
MAX_COLUMNS = 2_000


def split_and_repartition(
    files: DataFrame,
    task_bytes: int = TASK_BYTES,
    piece_records: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Balance parsing across tasks based on each file's ``size_bytes``.

    An oversized file is split into several rows, each with the header and a chunk of its records. Other files are
    shuffled only if the input is so small that cores would otherwise be idle.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    total_bytes, max_bytes = files.agg(
        F.zeroifnull(F.sum("size_bytes")), F.zeroifnull(F.max("size_bytes"))
    ).first()
    small_files_df = files.filter(F.col("size_bytes") <= task_bytes)
    if total_bytes < cores * task_bytes:
        small_files_df = small_files_df.repartition(cores, "path")
    if max_bytes <= task_bytes:
        return small_files_df

    def build_chunk(start: Column) -> Column:
        return F.concat_ws(
            "\n", F.slice("content", 1, 1), F.slice("content", start, piece_records)
        )

    large_files_df = files.filter(F.col("size_bytes") > task_bytes).withColumn(
        "content", csv.records("content")
    )
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("content"), F.lit(2)), F.lit(piece_records)
    )
    chunks_df = large_files_df.withColumn(
        "content", F.explode(F.transform(chunk_starts, build_chunk))
    )
    return small_files_df.unionByName(chunks_df.repartition(cores))


def with_header(files: DataFrame) -> DataFrame:
    """Add ``names``, the column names from each file's header (null for an empty file)."""
    return files.withColumn("names", csv.column_names(csv.header_fields("content")))


def filter_valid_headers(headers_df: DataFrame) -> DataFrame:
    """Filter out files with duplicate column names, since their values cannot be mapped to columns."""
    return headers_df.filter(~csv.names_collide("names"))


def collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all valid headers, ordered by average position."""
    columns_df = filter_valid_headers(headers_df).select(
        F.posexplode("names").alias("position", "name")
    )
    avg_positions = (
        columns_df.groupBy("name")
        .agg(F.avg("position").alias("position"))
        .take(MAX_COLUMNS + 1)
    )
    if len(avg_positions) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} different columns; some must lack their header"
        )
    return [
        row.name
        for row in sorted(avg_positions, key=lambda row: (row.position, row.name))
    ]


def with_positions(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``positions``: the zero-based index of each of ``columns`` in the file, or -1 if it is missing."""
    target_names = F.lit(list(columns)).cast("array<string>")
    positions = F.transform(
        target_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return headers_df.withColumn("positions", positions)


def split_records(
    records_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Split each ``record`` into ``columns`` using its file's ``positions``. Empty and missing fields become null."""
    fields_df = records_df.select(
        *keep, "positions", csv.fields(F.col("record")).alias("fields")
    )
    exprs = [
        f"nullif(get(fields, get(positions, {i})), '') AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return fields_df.selectExpr(*keep, *exprs)


def body_records(
    files_with_headers_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode files with valid headers into one row per data ``record``, with that file's ``positions``."""
    positions_df = with_positions(filter_valid_headers(files_with_headers_df), columns)
    records_df = positions_df.select(
        *keep, "positions", F.posexplode(csv.records("content")).alias("line", "record")
    )
    return records_df.filter("line > 0").drop("line")


def read_columns(
    files_with_headers_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Parse files with valid headers, returning the file-level ``keep`` columns followed by ``columns``."""
    return split_records(
        body_records(files_with_headers_df, columns, keep), columns, keep
    )
