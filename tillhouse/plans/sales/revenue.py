"""Revenue over time. Returns count as negative amounts; lines without an order date are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.calendar import (
    calendar_features,
    date_range,
    month_label,
    month_number,
    month_start,
)
from tillhouse.functions.measures import round_amount
from tillhouse.operators.lines import get_distinct_lines
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line, order and customer counts and revenue per category by month, quarter, year and overall."""
    columns = ("category", "order_date", "order_id", "customer_id", "sales")
    return category_rollup(get_distinct_lines(order_feed(spark, data_dir), columns))


def category_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales by category and period without duplicating input lines for each rollup level.

    Distinct counts are not additive across levels, so each order and customer is first aggregated to its set
    of months, then counted once in every period containing any of them. Line counts and revenue go through
    the same aggregation, keyed by month.
    """
    month = F.trunc("order_date", "month")
    dated_lines = lines.filter(not_null("order_date")).withColumns(
        {"month": month, "lines": month.cast("string")}
    )
    unpivoted = dated_lines.unpivot(
        ["category", "month", "sales"],
        ["lines", "order_id", "customer_id"],
        "kind",
        "id",
    )
    months_per_id = (
        unpivoted.filter(not_null("id"))
        .groupBy("id", "kind", "category")
        .agg(
            F.collect_set("month").alias("months"),
            F.count("*").alias("lines"),
            F.sum("sales").alias("sales"),
        )
    )
    month_set_totals = months_per_id.groupBy("category", "kind", "months").agg(
        F.count("*").alias("members"),
        F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"),
    )
    periods = month_set_totals.select(
        "*",
        F.inline(F.array_distinct(F.flatten(F.transform("months", _rollup_periods)))),
    )

    def sum_for_kind(column: str, kind: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, F.col(column))))

    return periods.groupBy("category", "level", "period").agg(
        sum_for_kind("lines", "lines").alias("line_count"),
        sum_for_kind("members", "order_id").alias("orders"),
        sum_for_kind("members", "customer_id").alias("customers"),
        round_amount(sum_for_kind("sales", "lines")).alias("revenue"),
    )


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category and calendar day, with rolling 7-day, rolling 28-day and year-to-date totals."""
    columns = ("category", "order_date", "order_id", "sales")
    return daily_series(get_distinct_lines(order_feed(spark, data_dir), columns))


def daily_series(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per category on a shared, gap-free date spine so rolling totals can use row frames."""
    dated_lines = lines.filter(not_null("category", "order_date"))
    daily_totals = materialize(
        dated_lines.groupBy("category", "order_date").agg(
            F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales")
        )
    )
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in daily_totals.agg(F.min("order_date"), F.max("order_date")).first()
    )
    date_spine = (
        daily_totals.select("category")
        .distinct()
        .withColumn("order_date", F.explode(date_range(start_date, end_date)))
    )
    daily_window = Window.partitionBy("category").orderBy("order_date")
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(
        "order_date"
    )
    return date_spine.join(daily_totals, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        F.zeroifnull("orders").alias("orders"),
        round_amount("sales").alias("revenue"),
        round_amount(F.sum("sales").over(daily_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        round_amount(F.sum("sales").over(daily_window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        round_amount(F.sum("sales").over(ytd_window)).alias("revenue_ytd"),
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country and segment with month-over-month and year-over-year comparisons."""
    columns = ("country", "segment", "order_date", "sales")
    return monthly_growth(get_distinct_lines(order_feed(spark, data_dir), columns))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compare monthly revenue with prior months by calendar offset, so a prior month with no sales yields null."""
    dated_lines = lines.filter(not_null("order_date"))
    monthly_totals = dated_lines.groupBy(
        "country", "segment", month_number("order_date").alias("month")
    ).agg(round_amount(F.sum("sales")).alias("revenue"))
    monthly_window = Window.partitionBy("country", "segment").orderBy("month")
    comparison = monthly_totals.select(
        "country",
        "segment",
        month_label(month_start(F.col("month"))).alias("order_yyyymm"),
        "revenue",
        F.max("revenue")
        .over(monthly_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.max("revenue")
        .over(monthly_window.rangeBetween(-12, -12))
        .alias("previous_year_revenue"),
    )
    previous_year_revenue = F.col("previous_year_revenue")
    return comparison.withColumn(
        "year_ratio",
        F.when(previous_year_revenue > 0, F.col("revenue") / previous_year_revenue),
    )


def calendar_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by quarter, day of week and month start or end, across all years."""
    return calendar_profile(
        get_distinct_lines(
            order_feed(spark, data_dir), ("order_date", "order_id", "sales")
        )
    )


def calendar_profile(lines: DataFrame) -> DataFrame:
    """Aggregate sales to one row per observed combination of calendar features, as defined in silver."""
    features = calendar_features(F.col("order_date"), "order")
    group_columns = [
        f"order_{name}"
        for name in (
            "quarter",
            "day_of_week",
            "is_month_start",
            "is_month_end",
            "is_workday",
        )
    ]
    dated_lines = lines.filter(not_null("order_date")).withColumns(
        {name: features[name] for name in group_columns}
    )
    profile = dated_lines.groupBy(group_columns).agg(
        F.count_distinct("order_date").alias("trading_days"),
        F.count_distinct("order_id").alias("orders"),
        round_amount(F.sum("sales")).alias("revenue"),
    )
    return profile.withColumn(
        "revenue_per_day", F.col("revenue") / F.col("trading_days")
    )


def _rollup_periods(month: Column) -> Column:
    year = F.substring(month_label(month), 1, 4)
    periods = {
        "month": month_label(month),
        "quarter": F.concat(year, F.lit("-Q"), F.quarter(month).cast("string")),
        "year": year,
        "all": F.lit("all"),
    }
    return F.array(
        *(
            F.struct(F.lit(level).alias("level"), label.alias("period"))
            for level, label in periods.items()
        )
    )
