"""Readers for the raw tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS
from tillhouse.session import limit_scan_split_size

SCHEMAS = {
    "order_feed": (
        f"row_id bigint, {', '.join(f'{name} string' for name in SALE_FIELDS)}, "
        "file_path string, batch_no int, landed_at timestamp"
    ),
    "landing_files": "path string, batch_no int, modified timestamp, size_bytes bigint, content string",
    "folder_listing": "path string, batch_no int, modified timestamp, size_bytes bigint, is_dir boolean",
    "file_ledger": "path string, batch_no int, modified timestamp, size_bytes bigint, data_written boolean",
    "ledger_documents": "doc_path string, body string",
    "run_manifests": (
        "run_id bigint, data_path string, execution_time timestamp, schema_json string, "
        "total_columns_written int, total_rows_written bigint, data_written boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records sent by the stores, split into raw string fields."""
    limit_scan_split_size(spark)
    return read_table(spark, data_dir, "order_feed")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every version of every CSV file sent by the branches, including its full content."""
    return read_table(spark, data_dir, "landing_files")


def batches(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch's number and rows, oldest first. Empty input yields a single empty batch."""
    batch_numbers = sorted(
        row.batch_no for row in df.select("batch_no").distinct().collect()
    )
    for batch_no in batch_numbers or [0]:
        yield batch_no, df.filter(F.col("batch_no") == batch_no)


def split_off_last_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into earlier batches and the latest batch, using filters that allow predicate pushdown."""
    latest_batch_no = F.lit(df.agg(F.max("batch_no")).first()[0])
    return df.filter(F.col("batch_no") < latest_batch_no), df.filter(
        F.col("batch_no") == latest_batch_no
    )
