"""Compact the small files that repeated appends leave in a table's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import ROW_KEY
from tillhouse.functions.keys import with_packed_keys
from tillhouse.functions.packing import with_packed_text
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Files are assigned to tasks by hash, so some tasks get several times the average and must still sort in memory.
MEAN_ROWS_PER_TASK = 100_000


def partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    grouped_files = table.files().groupBy(*table.manifest().partition_by)
    return grouped_files.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Manifest:
    """Rewrite the partitions of a keyed table that have more files than their size requires.

    Large partitions are split across writers, one per ``target_bytes``. Readers see the old files
    until all new ones are complete, so an interrupted run leaves the table unchanged.
    """
    manifest = table.recover()
    stats_df = partition_file_stats(table).withColumn(
        "files needed", F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented_df = materialize(
        stats_df.filter("files > `files needed`").drop("files", "bytes")
    )
    partitions = table.partitions_of(fragmented_df)
    if not partitions:
        return manifest

    # A struct join key is null-safe, so the null partition of undated rows also matches.
    partition_key = F.struct(*manifest.partition_by).alias("in partition")
    # Safe to broadcast: one row per partition, so the size is bounded by the number of dates.
    target_file_counts = F.broadcast(
        fragmented_df.select(partition_key, "files needed")
    )
    joined_df = (
        table.read(partitions)
        .select("*", partition_key)
        .join(target_file_counts, "in partition")
    )
    extra_files = fragmented_df.agg(F.sum(F.col("files needed") - 1)).first()[0]
    num_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        table.read(partitions).count() // MEAN_ROWS_PER_TASK,
    )
    num_writers = min(len(partitions), num_tasks) + extra_files
    file_no = F.pmod(F.xxhash64(ROW_KEY), F.col("files needed"))
    bucketed_df = joined_df.withColumn("file no", file_no).drop(
        "in partition", "files needed"
    )
    shuffle_columns = [*manifest.partition_by, "file no"]

    def repartition_by_file(df: DataFrame) -> DataFrame:
        return with_packed_text(
            df,
            lambda packed_df: packed_df.repartition(num_writers, *shuffle_columns),
            shuffle_columns,
        )

    return table.repack(
        with_packed_keys(bucketed_df, repartition_by_file).drop("file no"), partitions
    )
