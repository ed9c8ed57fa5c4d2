"""A four-week forecast of daily revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.measures import round_amount
from tillhouse.operators.lines import get_distinct_lines
from tillhouse.operators.order_counts import latest_order_date
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 28
# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
_YEAR_DAYS = 364
# Prior years are noisy, so the seasonal ratio is damped by this exponent and clamped to [1 / limit, limit].
_SEASON_DAMPING = 0.75
_SEASON_LIMIT = 1.5


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's last four weeks, returning the forecast, actuals and a flat mean baseline."""
    return backtest(
        get_distinct_lines(
            order_feed(spark, data_dir), ("category", "order_date", "sales")
        )
    )


def backtest(lines: DataFrame) -> DataFrame:
    """Hold out the :data:`HORIZON_DAYS` up to the latest order date and forecast them."""
    valid_lines = lines.filter(not_null("category", "order_date"))
    daily_revenue = materialize(
        valid_lines.groupBy("category", "order_date").agg(
            round_amount(F.sum("sales")).alias("revenue")
        )
    )
    predictions = forecast(
        daily_revenue, F.date_sub(latest_order_date(daily_revenue), HORIZON_DAYS)
    )
    return predictions.join(daily_revenue, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        round_amount("revenue").alias("revenue"),
        "baseline",
        "forecast",
    )


def forecast(daily_revenue: DataFrame, cutoff: Column) -> DataFrame:
    """Predict ``revenue`` per ``category`` for the days after ``cutoff``, ignoring any revenue after that date.

    The forecast is the recent daily mean (the ``baseline``), multiplied by a seasonal factor from the same
    period in prior years and a day-of-week factor from the last year's revenue.
    """
    age = F.col("age")
    history = daily_revenue.withColumn("age", F.date_diff(cutoff, "order_date"))
    history = history.withColumn(
        "oldest", F.max("age").over(Window.partitionBy("category"))
    )
    years_back = F.floor((age + HORIZON_DAYS) / _YEAR_DAYS)
    days_before_anniversary = age - years_back * _YEAR_DAYS
    is_comparable_year = (years_back > 0) & (
        F.col("oldest") >= years_back * _YEAR_DAYS + HORIZON_DAYS - 1
    )

    def sum_revenue_if(condition: Column) -> Column:
        return round_amount(F.sum(F.when(condition, F.col("revenue"))))

    in_last_year = age.between(0, _YEAR_DAYS - 1) & (F.col("revenue") > 0)
    weekday_revenue = [
        sum_revenue_if(in_last_year & (F.weekday("order_date") == weekday))
        for weekday in range(7)
    ]
    category_stats = history.groupBy("category").agg(
        (sum_revenue_if(age.between(0, HORIZON_DAYS - 1)) / HORIZON_DAYS).alias(
            "baseline"
        ),
        sum_revenue_if(
            is_comparable_year & days_before_anniversary.between(0, HORIZON_DAYS - 1)
        ).alias("before_turn"),
        sum_revenue_if(is_comparable_year & (days_before_anniversary < 0)).alias(
            "after_turn"
        ),
        F.array(*weekday_revenue).alias("by_weekday"),
        sum_revenue_if(in_last_year).alias("last_year"),
        F.count_if(in_last_year).alias("trading_days"),
    )

    seasonal_ratio = F.when(
        F.least("before_turn", "after_turn") > 0,
        F.col("after_turn") / F.col("before_turn"),
    )
    damped_ratio = F.pow(F.coalesce(seasonal_ratio, F.lit(1)), _SEASON_DAMPING)
    seasonal_factor = F.greatest(
        F.least(damped_ratio, F.lit(_SEASON_LIMIT)), F.lit(1 / _SEASON_LIMIT)
    )
    weekday_share = F.zeroifnull(
        F.try_divide(F.get("by_weekday", F.weekday("order_date")), "last_year")
    )
    # Smooth with a uniform prior worth one week, to avoid overfitting weekly seasonality to a short history.
    weekday_factor = (7 * weekday_share * F.col("trading_days") + 7) / (
        F.col("trading_days") + 7
    )
    forecast_steps = category_stats.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    )
    return forecast_steps.withColumn("order_date", F.date_add(cutoff, "step")).select(
        "category",
        "order_date",
        "baseline",
        round_amount(
            F.greatest(F.col("baseline") * seasonal_factor * weekday_factor, F.lit(0))
        ).alias("forecast"),
    )
