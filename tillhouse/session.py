"""Spark session setup and configuration."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full pipeline run generates more classes than the default codegen cache holds, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Without its native library, Hadoop spawns a process for every local file and folder that it creates.
_VFORK_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}
# Order lines take about 20x their Parquet size in memory, so sorting a default-sized split would spill.
# The file open cost is scaled down proportionally to keep the same number of small files per task.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library gives the same results with an externally built session."""
    is_local_linux = (master or "").partition("[")[
        0
    ] == "local" and sys.platform == "linux"
    defaults = {**_DEFAULTS, **(_VFORK_SETTINGS if is_local_linux else {})}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark):
        # Spark's defaults assume a cluster and remote storage: 200 shuffle partitions and a high file open cost.
        cores = spark.sparkContext.defaultParallelism
        for key, value in {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.files.openCostInBytes": "1m",
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_scan_split_size(spark: SparkSession) -> None:
    """Apply :data:`SMALL_SPLIT_SETTINGS` unless the session already sets a split size.

    This limits how much data a task sorts or aggregates before a shuffle. The settings are not restored, because
    Spark reads them only when the caller executes the plan.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        for key, value in SMALL_SPLIT_SETTINGS.items():
            spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB unless the session already sets a size.

    Tokenising or compressing a batch takes many times its size in memory. The setting is not restored, because
    Spark reads it only when the caller executes the plan.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "8m")
