"""Preview bronze, silver, quarantine and gold sales rows to check a change before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, ROW_KEY, SALE_FIELDS, SILVER_FIELDS
from tillhouse.operators.distinct import distinct_rows
from tillhouse.operators.features import FEATURES, day_parts, with_features
from tillhouse.operators.increment import first_per_key, with_row_key
from tillhouse.operators.lines import to_silver_form, to_typed_lines
from tillhouse.operators.quality import SALE_RULES
from tillhouse.sources.tables import order_feed
from tillhouse.warehouse.bronze import with_key_and_partitions
from tillhouse.warehouse.gold import build_order_rows


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with its row key, partition columns and first file path in sort order."""
    records = first_per_key(
        order_feed(spark, data_dir).select(*SALE_FIELDS, "file_path"),
        SALE_FIELDS,
        ["file_path"],
    )
    return with_key_and_partitions(records).select(
        *SALE_FIELDS, *DAY_PARTITION_COLUMNS, "file_path", ROW_KEY
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct typed line with its row key and calendar, shipping, name and location features."""
    lines = with_row_key(
        distinct_rows(to_typed_lines(order_feed(spark, data_dir)).select(*SALE_FIELDS))
    )
    return to_silver_form(with_features(lines)).select(
        *SILVER_FIELDS, *FEATURES, ROW_KEY
    )


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with an unparseable date or amount, and the names of the invalid columns."""
    return SALE_RULES.rejected(
        order_feed(spark, data_dir).select(*SALE_FIELDS)
    ).distinct()


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order-level fact row with its partition columns and row key."""
    lines = to_typed_lines(order_feed(spark, data_dir)).withColumns(
        day_parts(F.col("order_date"))
    )
    return build_order_rows(to_silver_form(lines))
