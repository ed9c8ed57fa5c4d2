"""Streaming jobs that monitor ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.columns import not_null
from tillhouse.operators.increment import prefilter_by_keys
from tillhouse.operators.ledger import file_metadata_changed, get_latest_per_path
from tillhouse.operators.quality import SALE_RULES
from tillhouse.session import scoped_settings
from tillhouse.sources.tables import order_feed, read_table
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import foreach_batch_writer, replay_as_stream
from tillhouse.warehouse.loading import (
    BUCKETS,
    bucket_partition_columns,
    load_incremental,
    with_bucket,
)

# The reject monitor keeps one state row per day, so a few state store partitions suffice at any volume.
_REJECT_STATE_STORES = 4

_FILE_SCAN_COLUMNS = ("path", "batch_no", "modified", "size_bytes")


def reject_rate_writer(feed_df: DataFrame, rates: Table) -> DataStreamWriter:
    """Track the parse failure rate over seven-day sliding windows of arrival time, starting at each UTC midnight."""
    has_bad_date = SALE_RULES.fails("order_date") | SALE_RULES.fails("ship_date")
    flagged_df = feed_df.select(
        "landed_at",
        has_bad_date.alias("bad_date"),
        SALE_RULES.fails("sales").alias("bad_sales"),
    )
    window_counts_df = flagged_df.groupBy(F.window("landed_at", "7 days", "1 day")).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("bad_date") | F.col("bad_sales")).alias("bad_rows"),
        F.count_if("bad_date").alias("bad_date_rows"),
        F.count_if("bad_sales").alias("bad_sales_rows"),
    )
    metrics_df = window_counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "*",
        "bad_rows / total_rows AS bad_share",
    )

    def overwrite_rates(snapshot_df: DataFrame, batch_no: int) -> None:
        rates.release_generations()
        rates.replace(snapshot_df, batch_no)

    return foreach_batch_writer(
        metrics_df.drop("window"), overwrite_rates, reread=False
    ).outputMode("complete")


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return reject metrics for each non-empty seven-day window."""
    root = new_workspace(spark, "stream-rejects")
    rates = Table(spark, f"{root}/reject_rates")
    feed_df = order_feed(spark, data_dir).select(
        *SALE_RULES.columns, "landed_at", "batch_no"
    )
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": str(_REJECT_STATE_STORES)}
    ):
        replay_as_stream(feed_df, root, partial(reject_rate_writer, rates=rates))
    return rates.read()


def file_changes_writer(
    scans_df: DataFrame, events: Table, latest: Table
) -> DataStreamWriter:
    """Append an event when a file is new or its modification time or size has changed since it was last scanned.

    A file's latest event matches all subsequent scans, so ``latest`` stores only that row per path, partitioned by
    :func:`bucket_partition_columns`. Only buckets with incoming paths are read, only buckets with new events are
    rewritten, and only the previous micro-batch's events are reread.
    """

    def upsert_latest(
        new_events_df: DataFrame, batch_no: int, source_version: int
    ) -> Manifest:
        df = with_bucket(new_events_df.select(*_FILE_SCAN_COLUMNS), latest, "path")
        buckets = latest.partitions_of(df)
        df = df.unionByName(latest.read(buckets)) if latest.exists() else df
        return latest.replace_partitions(
            get_latest_per_path(df), buckets, batch_no, source_version=source_version
        )

    def detect_changes(batch_df: DataFrame, batch_no: int) -> None:
        file_states_df = batch_df.withColumn("reported", F.lit(False))
        if events.exists():
            events.recover()
            latest.release_generations()
            load_incremental(latest, events, upsert_latest, batch_no)
            latest_df = latest.read(
                latest.partitions_of(with_bucket(batch_df, latest, "path"))
            )
            file_states_df = file_states_df.union(
                prefilter_by_keys(latest_df, batch_df, "path").select(
                    *_FILE_SCAN_COLUMNS, F.lit(True)
                )
            )
        deduplicated_df = file_states_df.groupBy(*_FILE_SCAN_COLUMNS).agg(
            F.bool_or("reported").alias("reported")
        )
        path_window = Window.partitionBy("path")
        previous = F.lag(F.struct("modified", "size_bytes")).over(
            path_window.orderBy("batch_no")
        )
        # A replayed micro-batch may include scans at or before the latest event, which were already processed.
        is_processed = F.col("batch_no") <= F.max(
            F.when(F.col("reported"), F.col("batch_no"))
        ).over(path_window)
        event_type = F.when(F.col("before").isNull(), "new").when(
            file_metadata_changed(F.col("before")), "changed"
        )
        events_df = (
            deduplicated_df.withColumns({"before": previous, "settled": is_processed})
            .filter("settled IS NOT true")
            .select(
                "path",
                "batch_no",
                event_type.alias("event"),
                "modified",
                "size_bytes",
                F.col("before.modified").alias("previous_modified"),
                F.col("before.size_bytes").alias("previous_size_bytes"),
            )
        )
        events.append(events_df.filter(not_null("event")), batch_no)

    return foreach_batch_writer(
        scans_df.filter("NOT is_dir").select(*_FILE_SCAN_COLUMNS), detect_changes
    )


def stream_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the directory scans in order and return all file events."""
    root = new_workspace(spark, "stream-files")
    events = Table(spark, f"{root}/file_events")
    writer_factory = partial(
        file_changes_writer,
        events=events,
        latest=Table(spark, f"{root}/latest", bucket_partition_columns(BUCKETS)),
    )
    replay_as_stream(
        read_table(spark, data_dir, "folder_listing"), root, writer_factory
    )
    return events.read()
