"""Operational monitoring for the warehouse: source freshness, revenue revisions and partition sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS, not_null
from tillhouse.functions.calendar import month_label, utc_day
from tillhouse.functions.keys import hash_columns
from tillhouse.functions.measures import round_amount
from tillhouse.functions.text import top_folder
from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.quality import SALE_RULES
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

# A store is overdue once the time since its last delivery exceeds this multiple of its median delivery interval.
OVERDUE_FACTOR = 3


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's last delivery and whether it is overdue relative to its median delivery interval.

    A store that stops sending raises no error; its revenue just goes missing. Staleness is measured
    against the latest delivery across all stores.
    """
    feed = order_feed(spark, data_dir)
    store_days = feed.select(
        top_folder("file_path").alias("store"), utc_day("landed_at").alias("day")
    ).distinct()
    # With one row per store and day, window partition size is bounded by the number of days.
    interval_days = F.date_diff(
        "day", F.lag("day").over(Window.partitionBy("store").orderBy("day"))
    )
    store_stats = materialize(
        store_days.withColumn("pause", interval_days)
        .groupBy("store")
        .agg(
            F.count("*").alias("delivery_days"),
            F.max("day").alias("last_delivery"),
            F.median("pause").alias("usual_pause_days"),
        )
    )
    as_of = F.lit(store_stats.agg(F.max("last_delivery")).first()[0]).cast("date")
    days_since_delivery = F.date_diff(as_of, "last_delivery")
    is_overdue = (
        days_since_delivery > OVERDUE_FACTOR * F.col("usual_pause_days")
    ).eqNullSafe(True)
    return store_stats.withColumns(
        {"silent_days": days_since_delivery, "is_overdue": is_overdue}
    )


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch changed each order month's revenue, to explain restated figures.

    ``revenue_before`` is null for the first batch that contains a line for the month.
    """
    other_fields_hash = hash_columns(
        name for name in SALE_FIELDS if name not in SALE_RULES.columns
    )
    typed_lines = to_typed_lines(order_feed(spark, data_dir)).filter(
        not_null("order_date")
    )
    lines = typed_lines.groupBy(*SALE_RULES.columns, other_fields_hash).agg(
        F.min("batch_no").alias("batch_no")
    )
    increments = lines.groupBy(
        month_label(F.col("order_date")).alias("order_yyyymm"), "batch_no"
    ).agg(F.count("*").alias("new_lines"), F.zeroifnull(F.sum("sales")).alias("sales"))
    window = Window.partitionBy("order_yyyymm").orderBy("batch_no")
    return increments.select(
        "order_yyyymm",
        "batch_no",
        "new_lines",
        F.round(
            F.sum("sales").over(window.rowsBetween(Window.unboundedPreceding, -1)), 4
        ).alias("revenue_before"),
        round_amount("sales").alias("revenue_change"),
        round_amount(F.sum("sales").over(window)).alias("revenue_after"),
    )


def partition_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition counts and sizes by day, month and year, to choose a partitioning scheme for bronze.

    Lines without a parseable order date form a single partition in every layout.
    """
    lines = (
        order_feed(spark, data_dir)
        .select("order_date", hash_columns(SALE_FIELDS))
        .distinct()
    )
    daily_counts = SALE_RULES.cast(lines.groupBy("order_date").count())
    period_starts = {
        "day": F.col("order_date"),
        **{unit: F.trunc("order_date", unit) for unit in ("month", "year")},
    }
    partitions = (
        daily_counts.withColumns(period_starts)
        .unpivot("count", list(period_starts), "layout", "start")
        .groupBy("layout", "start")
        .agg(F.sum("count").alias("lines"))
    )
    return partitions.groupBy("layout").agg(
        F.count("*").alias("partitions"),
        F.min("lines").alias("min_lines"),
        F.median("lines").alias("median_lines"),
        F.max("lines").alias("max_lines"),
        (F.max("lines") / F.sum("lines")).alias("largest_share"),
    )
