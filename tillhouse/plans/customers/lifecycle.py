"""Customer lifecycle reports: profile history, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.calendar import month_label, month_number, month_start
from tillhouse.functions.measures import round_amount
from tillhouse.operators.lines import get_distinct_lines, to_typed_lines
from tillhouse.operators.order_counts import latest_order_date
from tillhouse.operators.ordering import with_running_total
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

TOP_SCORE = 5


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's name, segment and country; gold keeps only the latest."""
    return profile_versions(to_typed_lines(order_feed(spark, data_dir)))


def profile_versions(lines: DataFrame) -> DataFrame:
    """Build profile versions, starting a new one whenever the attributes differ from the previous order date.

    Lines are first aggregated per customer and day, so window partition size is bounded by the number of days.
    """
    valid_lines = lines.filter(not_null("customer_id", "order_date"))
    daily_profiles = valid_lines.groupBy(
        "customer_id", F.col("order_date").alias("valid_from")
    ).agg(F.max(F.struct("customer_name", "segment", "country")).alias("state"))
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = daily_profiles.withColumn("before", F.lag("state").over(window)).filter(
        "state IS DISTINCT FROM before"
    )
    valid_to = F.lead("valid_from").over(window)
    return changes.select(
        "customer_id",
        F.row_number().over(window).alias("version"),
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    columns = ("customer_id", "order_id", "order_date", "sales")
    return rfm_scores(get_distinct_lines(order_feed(spark, data_dir), columns))


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Compute each RFM score as 1 plus the number of full quintiles of customers that rank strictly lower.

    Only the four quintile boundaries are needed. They are computed exactly from cumulative counts over the
    distinct values, so scoring is a comparison against literals.
    """
    valid_lines = lines.filter(not_null("customer_id", "order_date"))
    customers = materialize(
        valid_lines.groupBy("customer_id").agg(
            F.max("order_date").alias("order_date"),
            F.count_distinct("order_id").alias("orders"),
            round_amount(F.sum("sales")).alias("revenue"),
        )
    )
    metrics = {
        "r_score": F.unix_date("order_date"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue"),
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    cumulative_counts = with_running_total(
        values.groupBy("score", "value").count(), ["score"], ["value"], "count"
    )
    customer_count = customers.count()
    boundaries = [
        F.min(
            F.when(
                F.col("running_total") * TOP_SCORE >= quintile * customer_count,
                F.col("value"),
            )
        )
        for quintile in range(1, TOP_SCORE)
    ]
    boundaries_by_score = dict(
        cumulative_counts.groupBy("score").agg(F.array(*boundaries)).collect()
    )
    scores = [
        sum(
            (
                (metric > boundary).cast("int")
                for boundary in boundaries_by_score.get(score, ())
            ),
            F.lit(1),
        ).alias(score)
        for score, metric in metrics.items()
    ]
    recency = F.date_diff(latest_order_date(customers), "order_date").alias(
        "recency_days"
    )
    return customers.select("customer_id", recency, "orders", "revenue", *scores)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's first-time customers who order in each subsequent month."""
    return retention_by_cohort(to_typed_lines(order_feed(spark, data_dir)))


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Return one row per cohort and month through the latest order month, including months with no orders."""
    valid_lines = lines.filter(not_null("customer_id", "order_date"))
    customer_months = valid_lines.select(
        "customer_id", month_number("order_date").alias("month")
    ).distinct()
    # With one row per customer and month, window partition size is bounded by the number of months.
    with_cohort = customer_months.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    active_counts = materialize(
        with_cohort.groupBy("first_month", "month").agg(F.count("*").alias("active"))
    )
    last_month = F.lit(active_counts.agg(F.max("month")).first()[0]).cast("int")
    month_spine = active_counts.filter("month = first_month").select(
        "first_month",
        F.col("active").alias("cohort_size"),
        F.explode(F.sequence("first_month", last_month)).alias("month"),
    )
    return month_spine.join(active_counts, ["first_month", "month"], "left").select(
        month_label(month_start(F.col("first_month"))).alias("cohort"),
        (F.col("month") - F.col("first_month")).alias("months_since"),
        "cohort_size",
        F.zeroifnull("active").alias("active_customers"),
        (F.zeroifnull("active") / F.col("cohort_size")).alias("retention"),
    )
