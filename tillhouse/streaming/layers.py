"""Streaming loads into the same tables that the batch jobs write."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.columns import (
    DAY_PARTITION_COLUMNS,
    LINE_NUMBER,
    ORDER_FIELDS,
    ROW_KEY,
    SILVER_FIELDS,
    select_documented_fields,
)
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.features import day_parts
from tillhouse.operators.lines import to_silver_form, to_typed_lines
from tillhouse.sources import csv_text
from tillhouse.sources.tables import landing_files, order_feed
from tillhouse.storage.scratch import materialize, new_workspace
from tillhouse.streaming.increments import foreach_batch_writer, replay_as_stream
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.bronze import (
    Bronze,
    as_source_rows,
    with_key_and_partitions,
    source_column_names,
)
from tillhouse.warehouse.gold import Gold
from tillhouse.warehouse.refusals import colliding_files, report_rejected_files
from tillhouse.warehouse.silver import Silver, cast_and_key_lines


def landing_writer(warehouse: Warehouse, landing: str) -> DataStreamWriter:
    """Ingest pending files from the landing directory on every trigger.

    Spark's file source skips some file names and ignores file modifications, so the stream only acts as a timer
    and ingestion uses the batch job's ledger and reader.
    """
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return foreach_batch_writer(
        trigger_df,
        lambda batch_df, batch_no: warehouse.run_bronze(landing),
        reread=False,
    )


def bronze_writer(files: DataFrame, bronze: Bronze) -> DataStreamWriter:
    """Parse a stream of CSV files (``path``, ``content``) into bronze. New columns do not require a restart."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        headers_df = materialize(csv_text.with_header(batch_df).drop("content"))
        report_rejected_files(colliding_files(headers_df), bronze.refused, batch_no)
        columns = source_column_names(headers_df)
        records_df = csv_text.body_records(
            csv_text.with_header(csv_text.split_and_repartition(batch_df)),
            columns,
            ["path"],
        )
        bronze.store_parsed(as_source_rows(records_df, columns), batch_no)

    return foreach_batch_writer(
        files.selectExpr("path", "content", "octet_length(content) AS size_bytes"),
        process_batch,
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived files into bronze and return the resulting table."""
    warehouse = Warehouse(spark, new_workspace(spark, "stream-bronze"))
    writer_factory = partial(bronze_writer, bronze=warehouse.bronze)
    replay_as_stream(landing_files(spark, data_dir), warehouse.root, writer_factory)
    return select_documented_fields(
        warehouse.bronze.table.read(), *DAY_PARTITION_COLUMNS, ROW_KEY
    )


def silver_writer(feed_df: DataFrame, silver: Silver) -> DataStreamWriter:
    """Cast incoming feed rows, write them to silver, and copy those that fail validation to the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        keyed_df = with_key_and_partitions(batch_df, silver.rules)
        silver.store(keyed_df, batch_no)
        silver.extend_quarantine(keyed_df, batch_no)

    return foreach_batch_writer(feed_df.drop(LINE_NUMBER, "landed_at"), process_batch)


def stream_silver_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into silver and return each line with its count of matching quarantined lines."""
    warehouse = Warehouse(
        spark, new_workspace(spark, "stream-silver"), layouts={"quarantine": ()}
    )
    silver = warehouse.silver
    replay_as_stream(
        order_feed(spark, data_dir),
        warehouse.root,
        partial(silver_writer, silver=silver),
    )
    quarantine_counts_df = materialize(
        cast_and_key_lines(silver.quarantine.read()).groupBy(ROW_KEY).count()
    )
    candidates_df, clean_df = split_by_keys(
        silver.table.read(), quarantine_counts_df, [ROW_KEY]
    )
    return (
        candidates_df.join(quarantine_counts_df, ROW_KEY, "left")
        .unionByName(clean_df, allowMissingColumns=True)
        .select(
            *SILVER_FIELDS,
            "days_to_ship",
            F.zeroifnull("count").alias("quarantined_lines"),
        )
    )


def sales_writer(feed_df: DataFrame, gold: Gold) -> DataStreamWriter:
    """Append each order row to the gold sales table as soon as its first line arrives."""
    lines_df = to_typed_lines(feed_df).withColumns(day_parts(F.col("order_date")))
    return foreach_batch_writer(
        to_silver_form(lines_df).select(*ORDER_FIELDS, *DAY_PARTITION_COLUMNS),
        gold.store_sales,
    )


def stream_gold_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the gold sales table and return it."""
    warehouse = Warehouse(spark, new_workspace(spark, "stream-sales"))
    replay_as_stream(
        order_feed(spark, data_dir),
        warehouse.root,
        partial(sales_writer, gold=warehouse.gold),
    )
    return warehouse.gold.sales.read().select(
        *ORDER_FIELDS, *DAY_PARTITION_COLUMNS, ROW_KEY
    )
