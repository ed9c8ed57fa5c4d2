"""Helpers for creating small test DataFrames and collecting their rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, or of plain values if a single column is requested."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def evaluate_on_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each text and return a mapping from text to result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def create_string_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame with a string column for each key in ``rows``, filling missing values with null."""
    column_names = list(dict.fromkeys(name for row in rows for name in row))
    values = [[row.get(name) for name in column_names] for row in rows]
    return spark.createDataFrame(
        values, ", ".join(f"`{name}` string" for name in column_names)
    )


def make_sale(
    order_id: str | None, order_date: str | None = "05/03/2018", **fields: str | None
) -> dict:
    """Build a raw record with all sale fields, most of which default to null."""
    return {
        **dict.fromkeys(SALE_FIELDS),
        "order_id": order_id,
        "order_date": order_date,
        "file_path": "a",
        **fields,
    }


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))
