"""Data quality audits for the feed: completeness, validity and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS, not_null
from tillhouse.functions.calendar import month_label
from tillhouse.functions.keys import hash_columns
from tillhouse.functions.measures import round_amount
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.quality import BAD_COLUMNS, SALE_RULES
from tillhouse.sources.tables import order_feed

# Columns that should be consistent across the lines of an order, by source column name.
_ORDER_DETAILS = ("order_date", "customer_id", "ship_date", "ship_mode", "city")

_COMPLETENESS_SQL = """struct(
    '{0}' AS column_name,
    count(*) - count({0}) AS null_rows,
    count_if(trim({0}) = '') AS blank_rows,
    count({0}) - count_if(trim({0}) = '') AS non_empty_rows,
    count_if(startswith({0}, ' ') OR endswith({0}, ' ') OR {0} = '') - count_if(trim({0}) = '') AS padded_rows,
    max(char_length({0})) AS max_length
)"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank, non-empty and padded value counts and the maximum length per batch and sale field."""
    profiles = F.array(
        *(F.expr(_COMPLETENESS_SQL.format(name)) for name in SALE_FIELDS)
    ).alias("profiles")
    return (
        order_feed(spark, data_dir)
        .groupBy("batch_no")
        .agg(profiles)
        .select("batch_no", F.inline("profiles"))
    )


def reject_counts_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures per delivered file and column, with an example value to report to the sender."""
    failure_flags = {
        f"bad_{name}": SALE_RULES.fails(name) for name in SALE_RULES.columns
    }
    failed_value = F.least(
        *(F.when(F.col(f"bad_{name}"), F.col(name)) for name in SALE_RULES.columns)
    )
    flagged = (
        order_feed(spark, data_dir)
        .withColumns(failure_flags)
        .withColumn("failed_value", failed_value)
    )
    return flagged.groupBy("file_path", "batch_no").agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(flag).alias(flag) for flag in failure_flags),
        F.count("failed_value").alias("bad_rows"),
        (F.count("failed_value") / F.count("*")).alias("bad_share"),
        F.min("failed_value").alias("example_value"),
    )


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines conflict on dates, customer, ship mode or city, producing multiple gold rows."""
    lines = to_typed_lines(order_feed(spark, data_dir)).filter(not_null("order_id"))
    versions = lines.select("order_id", *_ORDER_DETAILS).distinct()
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in _ORDER_DETAILS
    }
    orders = versions.groupBy("order_id").agg(
        F.count("*").alias("version_count"),
        concat_matching_names(conflict_flags).alias("conflicting_columns"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return orders.filter("version_count > 1")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's expected row count per order month, for reconciling the stored tables with the feed.

    Each layer's grain is coarser than the previous one, so a single scan is aggregated in stages, with each
    stage rolling up the counts from earlier stages.
    """
    group_cols = ("order_id", *_ORDER_DETAILS, "sales")
    other_fields_hash = hash_columns(
        name for name in SALE_FIELDS if name not in group_cols
    ).alias("rest")
    bronze = (
        order_feed(spark, data_dir)
        .groupBy(*group_cols, other_fields_hash)
        .agg(F.count("*").alias("raw_rows"))
    )
    silver = (
        SALE_RULES.cast(SALE_RULES.tag(bronze))
        .groupBy(*group_cols, "rest")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.count("*").alias("bronze_rows"),
            F.count_if(F.col(BAD_COLUMNS) != "").alias("quarantine_rows"),
        )
    )
    upstream_counts = [
        F.sum(name).alias(name)
        for name in ("raw_rows", "bronze_rows", "quarantine_rows")
    ]
    gold = silver.groupBy("order_id", *_ORDER_DETAILS).agg(
        *upstream_counts,
        F.count("*").alias("silver_rows"),
        F.sum("sales").alias("sales"),
    )
    monthly_totals = gold.groupBy(
        month_label(F.col("order_date")).alias("order_yyyymm")
    ).agg(
        *upstream_counts,
        F.sum("silver_rows").alias("silver_rows"),
        F.count("*").alias("gold_rows"),
        round_amount(F.sum("sales")).alias("revenue"),
    )
    dup_count = (F.col("raw_rows") - F.col("bronze_rows")).alias("repeated_rows")
    return monthly_totals.select(
        "order_yyyymm",
        "raw_rows",
        dup_count,
        "bronze_rows",
        "quarantine_rows",
        "silver_rows",
        "gold_rows",
        "revenue",
    )
