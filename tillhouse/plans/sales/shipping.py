"""Shipping lead time and open order backlog reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.calendar import date_range, month_label
from tillhouse.functions.measures import SPEED_BUCKETS, speed_bucket
from tillhouse.operators.lines import shipments, to_typed_lines
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed buckets and lead times per ship mode, country and order month."""
    return lead_time_report(to_typed_lines(order_feed(spark, data_dir)))


def lead_time_report(lines_df: DataFrame) -> DataFrame:
    """Aggregate shipment counts and lead time statistics.

    The mean and percentiles exclude negative lead times, which are data errors. Lead times are whole days, so a
    small histogram per group gives exact percentiles.
    """
    group_cols = ["ship_mode_norm", "country", "order_yyyymm"]
    lead_times_df = shipments(lines_df).withColumns(
        {
            "order_yyyymm": month_label(F.col("order_date")),
            "days": F.date_diff("ship_date", "order_date"),
        }
    )
    days, count = F.col("days"), F.col("count")
    valid_count = F.when(days >= 0, count)
    histogram_df = (
        lead_times_df.groupBy(*group_cols, "days")
        .count()
        .withColumns(
            {
                "up_to_here": F.sum(valid_count).over(
                    Window.partitionBy(group_cols).orderBy("days")
                ),
                "in_all": F.sum(valid_count).over(Window.partitionBy(group_cols)),
            }
        )
    )

    def count_shipments(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to_here") * 100 >= F.col("in_all") * percent, days)
        )

    return histogram_df.groupBy(group_cols).agg(
        F.sum(count).alias("shipments"),
        *(
            count_shipments(speed_bucket(days) == bucket).alias(bucket)
            for bucket in SPEED_BUCKETS
        ),
        count_shipments(days == 0).alias("same_day"),
        count_shipments(days < 0).alias("negative"),
        (F.sum(days * valid_count) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of orders placed, shipped and still open at end of day."""
    return daily_backlog(to_typed_lines(order_feed(spark, data_dir)))


def daily_backlog(lines_df: DataFrame) -> DataFrame:
    """Compute the daily backlog. An order is open from its earliest order date until its latest ship date.

    Orders still open at year end are carried forward to January 1, so the running total can be partitioned by year.
    """
    orders_df = (
        lines_df.filter(not_null("order_id"))
        .groupBy("order_id")
        .agg(F.min("order_date").alias("placed"), F.max("ship_date").alias("shipped"))
    )
    intervals_df = materialize(
        orders_df.filter("placed <= shipped").groupBy("placed", "shipped").count()
    )
    years_df = intervals_df.withColumn(
        "year", F.explode(F.sequence(F.year("placed"), F.year("shipped")))
    )
    event_dfs = (
        intervals_df.agg(
            date_range(F.min("placed"), F.max("shipped")).alias("days")
        ).select(F.explode("days").alias("day")),
        intervals_df.selectExpr("placed AS day", "count AS placed_orders"),
        intervals_df.selectExpr("shipped AS day", "count AS shipped_orders"),
        years_df.filter("year > year(placed)").selectExpr(
            "make_date(year, 1, 1) AS day", "count AS carried"
        ),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    ).fillna(0)
    daily_df = combined_df.groupBy("day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("placed_orders", "shipped_orders", "carried")
        )
    )
    net_change = F.col("carried") + F.col("placed_orders") - F.col("shipped_orders")
    open_orders = F.sum(net_change).over(
        Window.partitionBy(F.year("day")).orderBy("day")
    )
    return daily_df.select(
        F.col("day").alias("calendar_date"),
        "placed_orders",
        "shipped_orders",
        open_orders.alias("open_orders"),
    )
