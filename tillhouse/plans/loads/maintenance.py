"""Jobs that modify existing rows: corrections, restatement, repair and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, SALE_FIELDS
from tillhouse.plans.loads.replay import feed_records, create_replay_warehouse
from tillhouse.sources.tables import batches, order_feed
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.bronze import with_key_and_partitions
from tillhouse.warehouse.compaction import compact, partition_file_stats
from tillhouse.warehouse.corrections import CurrentLines
from tillhouse.warehouse.repair import replay_quarantine, with_repairs
from tillhouse.warehouse.restatement import RestatedBronze


def order_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed batch by batch, and return the latest line for each order and product."""
    current_lines = CurrentLines(spark, new_workspace(spark, "corrections"))
    for batch_no, rows in batches(order_feed(spark, data_dir)):
        current_lines.merge(rows, batch_no)
    return current_lines.table.read().select(*SALE_FIELDS, "batch_no", "first_batch")


def resent_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a file's rows whenever it is resent, and return the lines still present in at least one file."""
    bronze = RestatedBronze(spark, new_workspace(spark, "restatement"))
    for batch_no, rows in batches(order_feed(spark, data_dir)):
        bronze.apply(rows.select(*SALE_FIELDS, "file_path"), batch_no)
    return bronze.lines.read().select(*SALE_FIELDS, "file_count", "file_path")


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and reprocess the feed's invalid lines, returning both released and still-quarantined lines."""
    root = new_workspace(spark, "repair")
    silver = create_replay_warehouse(spark, root).silver
    released = Table(spark, f"{root}/released")
    silver.refresh_quarantine(
        with_key_and_partitions(feed_records(spark, data_dir)), batch_no=1
    )
    replay_quarantine(silver.quarantine, released)
    combined = released.read().unionByName(with_repairs(silver.quarantine.read()))
    return combined.select(
        *SALE_FIELDS, "order_date_value", "ship_date_value", "sales_value", "released"
    )


def partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to bronze batch by batch, compact it, and report file counts per partition before and after."""
    bronze = Warehouse(spark, new_workspace(spark, "compaction")).bronze
    for batch_no, records in batches(feed_records(spark, data_dir)):
        bronze.store(records, batch_no)

    # A struct join key is null-safe, so undated rows, whose partition values are null, also match.
    partition_key = F.struct(
        *(F.col(name).cast("int").alias(name) for name in DAY_PARTITION_COLUMNS)
    ).alias("day")
    files_before = partition_file_stats(bronze.table).select(
        partition_key, F.col("files").alias("files_before")
    )
    compact(bronze.table)
    files_after = partition_file_stats(bronze.table).select(
        partition_key, F.col("files").alias("files_after")
    )
    counts = (
        bronze.table.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_no").alias("batch_count"),
        )
    )
    report = (
        counts.select(partition_key, "row_count", "batch_count")
        .join(files_before, "day")
        .join(files_after, "day")
    )
    return report.select(
        "day.*", "row_count", "batch_count", "files_before", "files_after"
    )
