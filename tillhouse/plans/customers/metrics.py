"""Customer order counts at several grains and points in time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, ORDER_FIELDS, not_null
from tillhouse.functions.calendar import month_number, month_start
from tillhouse.operators.features import day_parts, name_parts
from tillhouse.operators.lines import to_silver_form, to_typed_lines
from tillhouse.operators.order_counts import (
    PROFILE_COLUMNS,
    REPORTING_DAY,
    WINDOW_MONTHS,
    customer_profiles,
    customer_summary,
    latest_order_date,
    order_counts,
)
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import batches, order_feed
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table
from tillhouse.warehouse.running_counts import RunningOrderCounts


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold customer table directly from the feed, without persisting any layer."""
    return customer_summary(to_typed_lines(order_feed(spark, data_dir)))


def customer_metrics_as_of(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count each customer's orders over the trailing 1, 6 and 12 months and their lifetime, up to ``as_of``."""
    return order_counts(to_typed_lines(order_feed(spark, data_dir)), as_of).drop(
        "last_order_date"
    )


def customer_city_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer, line-level profile, city and order date, and store them partitioned by date."""
    derived_cols = {
        **name_parts(),
        "customer_segment": F.col("segment"),
        **day_parts(F.col("order_date")),
    }
    lines = to_typed_lines(order_feed(spark, data_dir)).withColumns(derived_cols)
    counts = order_counts(
        lines, grain=("customer_id", *PROFILE_COLUMNS, "city", *DAY_PARTITION_COLUMNS)
    )
    table = Table(
        spark,
        f"{new_workspace(spark, 'city-day')}/customer_city_day",
        DAY_PARTITION_COLUMNS,
    )
    table.replace(counts.drop("last_order_date"))
    return table.read()


def sales_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order row that has a customer ID to that customer's current name, segment and country."""
    lines = to_typed_lines(order_feed(spark, data_dir)).filter(not_null("customer_id"))
    sales = to_silver_form(lines).select(*ORDER_FIELDS).distinct()
    lines_per_customer = lines.groupBy("customer_id").count()
    joined = salted_join(
        sales, customer_profiles(lines), ["customer_id"], key_rows=lines_per_customer
    )
    return joined.select(*ORDER_FIELDS, *PROFILE_COLUMNS)


def customer_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order counts batch by batch and return the change log of inserted and updated customers."""
    counts = RunningOrderCounts(spark, new_workspace(spark, "running-counts"))
    for batch_no, lines in batches(to_typed_lines(order_feed(spark, data_dir))):
        counts.apply(lines, batch_no)
    return counts.changes.read()


def customer_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill order counts as of every month end since each customer's first order."""
    return counts_at_month_ends(to_typed_lines(order_feed(spark, data_dir)))


def counts_at_month_ends(lines: DataFrame) -> DataFrame:
    """Compute order counts per customer and month end without cross joining orders and months.

    An order contributes +1 in the month it enters a window and -1 in the month it exits; a later date for
    the same order supersedes the earlier one. The counts are running sums of these deltas, with at most
    one delta row per customer and month.
    """
    valid_lines = lines.filter(not_null("customer_id", "order_id", "order_date"))
    last_month = month_number(latest_order_date(valid_lines))
    month = F.col("month")
    orders = valid_lines.groupBy(
        "customer_id", "order_id", month_number("order_date").alias("month")
    ).agg(F.max("order_date").alias("day"))
    superseded_month = F.lead("month").over(
        Window.partitionBy("customer_id", "order_id").orderBy("month")
    )
    exit_months = {}
    for name, months in WINDOW_MONTHS.items():
        spans_extra_month = F.col("day") >= F.add_months(
            F.last_day(month_start(month + months)), -months
        )
        exit_months[name] = F.least(
            month + months + spans_extra_month.cast("int"), "taken_over"
        )
    exit_months["qty_orders_to_date"] = F.col("taken_over")

    intervals = (
        orders.withColumn("taken_over", superseded_month)
        .withColumns(exit_months)
        .withColumnRenamed("month", "enters")
    )
    events = intervals.withColumn(
        "month", F.explode(F.array_distinct(F.array("enters", *exit_months)))
    )
    entry_count = F.count_if(month == F.col("enters"))
    deltas = (
        events.filter(month <= last_month)
        .groupBy("customer_id", "month")
        .agg(
            *(
                (entry_count - F.count_if(month == F.col(name))).alias(name)
                for name in exit_months
            )
        )
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    running_counts = deltas.select(
        "customer_id",
        "month",
        F.coalesce(F.lead("month").over(window) - 1, last_month).alias("holds_through"),
        *(F.sum(name).over(window).alias(name) for name in exit_months),
    )
    monthly_counts = running_counts.withColumn(
        "month", F.explode(F.sequence("month", "holds_through"))
    )
    return monthly_counts.select(
        "customer_id", F.last_day(month_start(month)).alias("as_of"), *exit_months
    )
