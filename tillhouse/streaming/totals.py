"""Streaming jobs that incrementally update business metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.columns import ROW_KEY, SALE_FIELDS, not_null
from tillhouse.functions.calendar import month_label
from tillhouse.functions.measures import round_amount
from tillhouse.operators.increment import with_row_key
from tillhouse.operators.lines import to_typed_lines
from tillhouse.sources.tables import order_feed
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import materialize, new_workspace
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import foreach_batch_writer, replay_as_stream
from tillhouse.warehouse.loading import append_new_rows, load_incremental
from tillhouse.warehouse.running_counts import RunningOrderCounts


def order_counts_writer(
    feed_df: DataFrame, counts: RunningOrderCounts
) -> DataStreamWriter:
    """Update every customer's order counts after each micro-batch, including customers absent from the batch.

    ``counts`` tracks its own batch numbers because streaming batch IDs reset with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        counts.customers.release_generations()
        counts.apply(batch_df)

    return foreach_batch_writer(
        to_typed_lines(feed_df).select("customer_id", "order_id", "order_date"),
        process_batch,
        reread=False,
    )


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each customer's last order date and order counts."""
    root = new_workspace(spark, "stream-customers")
    counts = RunningOrderCounts(spark, root)
    feed_df = order_feed(spark, data_dir).select(
        "customer_id", "order_id", "order_date", "batch_no"
    )
    replay_as_stream(feed_df, root, partial(order_counts_writer, counts=counts))
    return counts.current()


def daily_sales_writer(
    feed_df: DataFrame, counted: Table, totals: Table
) -> DataStreamWriter:
    """Maintain ``totals`` by order date and country, handling late and duplicate order lines.

    ``counted`` is partitioned by ``order_yyyymm`` and holds a narrow row for each line seen so far. Dates with
    new lines are recomputed from it, which keeps distinct order counts exact and makes micro-batch replays
    idempotent.
    """
    dated_df = with_row_key(to_typed_lines(feed_df), SALE_FIELDS).filter(
        not_null("order_date")
    )
    month = month_label(F.col("order_date")).alias("order_yyyymm")

    def recompute_totals(
        new_lines_df: DataFrame, batch_no: int, source_version: int
    ) -> Manifest:
        changed_dates_df = materialize(
            new_lines_df.select("order_yyyymm", "order_date").distinct()
        )
        # One row per date, so it is small enough to broadcast.
        dates_df = F.broadcast(changed_dates_df.select("order_date"))
        lines_df = counted.read(counted.partitions_of(changed_dates_df)).join(
            dates_df, "order_date", "left_semi"
        )
        totals_df = lines_df.groupBy("order_date", "country").agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            round_amount(F.sum("sales")).alias("revenue"),
        )
        if totals.exists():
            totals_df = totals_df.unionByName(
                totals.read().join(dates_df, "order_date", "left_anti")
            )
        return totals.replace(totals_df, batch_no, source_version)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        totals.release_generations()
        append_new_rows(counted, batch_df, batch_no)
        load_incremental(totals, counted, recompute_totals, batch_no)

    return foreach_batch_writer(
        dated_df.select(ROW_KEY, month, "order_date", "country", "order_id", "sales"),
        process_batch,
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the line count, order count and revenue by order date and country."""
    root = new_workspace(spark, "stream-daily")
    counted = Table(spark, f"{root}/counted_lines", ["order_yyyymm"])
    totals = Table(spark, f"{root}/daily_sales")
    replay_as_stream(
        order_feed(spark, data_dir),
        root,
        partial(daily_sales_writer, counted=counted, totals=totals),
    )
    return totals.read()
