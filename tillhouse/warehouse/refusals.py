"""Track files that were rejected during ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv
from tillhouse.operators.increment import with_row_key
from tillhouse.storage.table import Table
from tillhouse.warehouse.loading import append_new_rows

log = logging.getLogger(__name__)


def colliding_files(headers: DataFrame) -> DataFrame:
    """Return the ``path``, ``size_bytes`` and ``reason`` of files whose header has duplicate column names."""
    return with_rejection_reason(
        headers.filter(csv.names_collide("names")), "colliding column names"
    )


def with_rejection_reason(files: DataFrame, reason: str) -> DataFrame:
    return files.select(
        "path", F.col("size_bytes").cast("long"), F.lit(reason).alias("reason")
    )


def report_rejected_files(
    rejected_files: DataFrame, table: Table, batch_no: int | None = None
) -> None:
    """Record each rejected file once, with the first batch that rejected it, and log this run's counts by reason."""
    reason_counts = rejected_files.groupBy("reason").count().collect()
    if reason_counts:
        keyed_df = with_row_key(rejected_files).withColumn(
            "batch_no", F.lit(batch_no).cast("int")
        )
        manifest = append_new_rows(table, keyed_df, batch_no)
        for reason, count in sorted(reason_counts):
            log.warning(
                "Refused %d files with %s; all are listed in %s",
                count,
                reason,
                manifest.data_path,
            )
