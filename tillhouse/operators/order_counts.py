"""Each customer's orders in the last 1, 6 and 12 months and ever, and who the customer is.

Every function takes typed lines, repeats allowed. Lines are first reduced to one row per customer and order,
which spreads even the largest account over all tasks; only partial counts are then shuffled by customer.
:func:`gathered_summary` goes that way for large accounts alone, and shuffles the others once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.packing import with_packed_text
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.features import name_parts
from tillhouse.operators.skew import MAX_HOT_KEYS, ROWS_PER_TASK
from tillhouse.storage.scratch import Materializer

WINDOW_MONTHS = {
    "qty_orders_last_1m": 1,
    "qty_orders_last_6m": 6,
    "qty_orders_last_12m": 12,
}
ORDER_COUNT_COLUMNS = (*WINDOW_MONTHS, "qty_orders_all_time")
OLDEST_DATE_COLUMNS = {
    f"oldest_in_{months}m": months for months in WINDOW_MONTHS.values()
}
PROFILE_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "customer_segment",
    "country",
)
_DETAIL_COLUMNS = ("order_date", "customer_name", "segment", "country")

# The day for which the business reports its customer figures.
REPORTING_DAY = date(2018, 12, 30)

# An account is large from a tenth of a task's lines on, judging by a sample with so many lines for each task.
_SAMPLE_ROWS_PER_TASK = 500
_LARGE_ACCOUNT_SAMPLE_THRESHOLD = 50

# From so many order days per customer on, looking up the profiles afterwards moves less than carrying them along.
_MIN_AVG_ORDER_DAYS = 4
_CUSTOMER_DAY_KEY = ("customer_id", "order_date")


def order_counts(
    lines: DataFrame,
    as_of: date | None = None,
    grain: Sequence[str] = ("customer_id",),
    oldest_days: bool = False,
) -> DataFrame:
    """The :data:`ORDER_COUNTS` and ``last_order_date`` per ``grain``, for lines with a customer.

    The windows end on ``as_of``, by default the latest order date, and include both their ends. An order is
    in a window if any of its dates is. Undated and later orders count only towards the lifetime total.

    Args:
        oldest_days: Add the :data:`OLDEST_DAYS`, the date of the order that will be the next to leave each window.
    """
    known = lines.filter(not_null("customer_id"))
    day = F.col("order_date")
    counted_day = F.when(day <= as_of, day) if as_of else day
    orders = known.groupBy(*grain, "order_id").agg(F.max(counted_day).alias("last_day"))
    last_day = F.col("last_day")
    window_end = F.lit(as_of) if as_of else latest_order_date(known)
    counts = _order_count_exprs(last_day, window_end)
    for name, months in OLDEST_DATE_COLUMNS.items() if oldest_days else ():
        counts.append(
            F.min(
                F.when(last_day >= F.add_months(window_end, -months), last_day)
            ).alias(name)
        )
    return orders.groupBy(*grain).agg(
        F.max("last_day").alias("last_order_date"), *counts
    )


def customer_profiles(lines: DataFrame) -> DataFrame:
    """One row per customer with the :data:`PROFILE` of their most recent line."""
    customers = (
        lines.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(_latest_line_details())
    )
    return _with_profile(customers).select("customer_id", *PROFILE_COLUMNS)


def customer_summary(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """One row per customer with profile and order counts, both from one aggregation and without a join."""
    known = lines.filter(not_null("customer_id"))
    return _build_summary(
        known, as_of, F.lit(as_of) if as_of else latest_order_date(known)
    )


def repartitioned_customer_summary(
    lines: DataFrame, as_of: date | None = None, store: Materializer | None = None
) -> DataFrame:
    """The :func:`customer_summary` of stored lines, which are cheap to count and to read again.

    Among many tasks a customer's few orders hardly ever meet, so partial counts are nearly as many as the orders.
    Here all lines of an ordinary account go to one task at once. The sample that finds the large accounts affects
    only the balance, never the result.

    Args:
        store: Keeps the counts until the result is used. Where customers order on many days, their orders are then
            counted without name, segment and country, which are fetched from the lines of each one's newest day.
    """
    tasks = math.ceil(lines.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return customer_summary(lines, as_of)
    tasks = max(tasks, lines.sparkSession.sparkContext.defaultParallelism)
    known = lines.filter(not_null("customer_id")).select(
        "customer_id", "order_id", *_DETAIL_COLUMNS
    )
    window_end = F.lit(as_of) if as_of else latest_order_date(known)
    account = F.xxhash64("customer_id")
    sampled = known.select("customer_id").sample(
        min(1.0, _SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK), seed=0
    )
    sizes = (
        sampled.groupBy(account)
        .count()
        .filter(F.col("count") >= _LARGE_ACCOUNT_SAMPLE_THRESHOLD)
    )
    is_large = account.isin(
        [row[0] for row in sizes.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]
    )

    def per_account(
        rows: DataFrame,
        summarise: Callable[[DataFrame, date | None, Column], DataFrame],
    ) -> DataFrame:
        ordinary = rows.filter(~is_large)
        gathered = with_packed_text(
            ordinary,
            lambda packed: packed.repartition(tasks, "customer_id"),
            ["customer_id"],
        )
        return summarise(gathered, as_of, window_end).union(
            summarise(rows.filter(is_large), as_of, window_end)
        )

    if store is None or not _has_frequent_orders(known):
        return per_account(known, _build_summary)
    counts = store(
        per_account(
            known.select(*_CUSTOMER_DAY_KEY, "order_id"), _counts_and_latest_date
        )
    )
    maybe_newest, _ = split_by_keys(known, counts, _CUSTOMER_DAY_KEY)
    return customer_profiles(maybe_newest).join(
        counts.drop("order_date"), "customer_id"
    )


def latest_order_date(lines: DataFrame) -> Column:
    """The latest order date as a constant, so that the window bounds fold into the plan."""
    return F.lit(lines.agg(F.max("order_date").cast("string")).first()[0]).cast("date")


def _has_frequent_orders(known: DataFrame) -> bool:
    """Whether customers order on many days each. The estimate picks the cheaper of two ways to the same result."""
    estimates = known.agg(
        F.approx_count_distinct("customer_id"),
        F.approx_count_distinct(F.xxhash64(*_CUSTOMER_DAY_KEY)),
    )
    customers, visits = estimates.first()
    return visits >= _MIN_AVG_ORDER_DAYS * customers


def _build_summary(
    known: DataFrame, as_of: date | None, window_end: Column
) -> DataFrame:
    customers = _aggregate_per_customer(
        known, as_of, window_end, _latest_line_details()
    )
    return _with_profile(customers).select(
        "customer_id", *PROFILE_COLUMNS, *ORDER_COUNT_COLUMNS
    )


def _counts_and_latest_date(
    known: DataFrame, as_of: date | None, window_end: Column
) -> DataFrame:
    customers = _aggregate_per_customer(
        known, as_of, window_end, F.max("order_date").alias("newest")
    )
    return customers.withColumnRenamed("newest", "order_date")


def _aggregate_per_customer(
    known: DataFrame, as_of: date | None, window_end: Column, newest: Column
) -> DataFrame:
    day = F.col("order_date")
    counted_day = F.when(day <= as_of, day) if as_of else day
    orders = known.groupBy("customer_id", "order_id").agg(
        F.max(counted_day).alias("last_day"), newest
    )
    counts = _order_count_exprs(F.col("last_day"), window_end)
    return orders.groupBy("customer_id").agg(F.max("newest").alias("newest"), *counts)


def _order_count_exprs(last_day: Column, window_end: Column) -> list[Column]:
    """Aggregates over one row per order: an order reaches into a window exactly if its last day does."""
    in_windows = [
        F.count(
            F.when(last_day >= F.add_months(window_end, -months), F.col("order_id"))
        ).alias(name)
        for name, months in WINDOW_MONTHS.items()
    ]
    return [*in_windows, F.count("order_id").alias("qty_orders_all_time")]


def _latest_line_details() -> Column:
    """The latest-dated line's details; ties go to the greatest text so that reruns agree."""
    return F.max(F.struct(*_DETAIL_COLUMNS)).alias("newest")


def _with_profile(customers: DataFrame) -> DataFrame:
    details = customers.select("*", "newest.*").withColumnRenamed(
        "segment", "customer_segment"
    )
    return details.withColumns(name_parts())
