"""Maintain the latest version of each order line, for feeds that send corrections as additional rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import (
    MONTH_PARTITION_COLUMNS,
    LINE_KEY,
    LINE_NUMBER,
    SALE_FIELDS,
)
from tillhouse.operators.features import day_parts
from tillhouse.operators.quality import SALE_RULES
from tillhouse.storage.table import Table
from tillhouse.warehouse.loading import merge_by_key

# Sort order for selecting the latest version; the sale fields act as tie-breakers.
_PRECEDENCE = (
    "batch_no",
    "landed_at",
    LINE_NUMBER,
    *(name for name in SALE_FIELDS if name not in LINE_KEY),
)


class CurrentLines:
    """Maintains one row per order and product in ``table``; rows with a null in either key go to ``keyless``.

    Lines are partitioned by their first batch and by month, so inserts never rewrite existing files; only
    corrections do.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(
            spark, f"{root}/order_lines", ("first_batch", *MONTH_PARTITION_COLUMNS)
        )
        self.keyless = Table(spark, f"{root}/keyless_lines", ["batch_no"])

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert one batch of the feed.

        Rows are stored with their precedence columns, so the merge is idempotent and independent of batch order.
        A correction that changes the order month moves the line to that month's partition.
        """
        has_key = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        self.keyless.replace_partitions(
            batch_df.filter(~has_key), [str(batch_no)], batch_no
        )
        valid_df = batch_df.filter(has_key).withColumns(
            day_parts(SALE_RULES.parsed("order_date"))
        )
        updates_df = valid_df.select(
            *LINE_KEY,
            *_PRECEDENCE,
            *MONTH_PARTITION_COLUMNS,
            F.col("batch_no").alias("first_batch"),
        )
        merge_by_key(self.table, updates_df, LINE_KEY, _latest_versions, batch_no)


def _latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*LINE_KEY).agg(
        F.max(F.struct(*_PRECEDENCE, *MONTH_PARTITION_COLUMNS)).alias("winner"),
        F.min("first_batch").alias("first_batch"),
    )
    return latest_df.select(*LINE_KEY, "winner.*", "first_batch")
