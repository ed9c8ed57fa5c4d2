"""Date arithmetic and calendar features, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

CALENDAR_FEATURES = (
    "year",
    "quarter",
    "month",
    "day",
    "weekofyear",
    "day_of_week_num",
    "day_of_week",
    "is_workday",
    "is_month_start",
    "is_month_end",
    "yyyymm",
)


def midnight_utc(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_label(date_col: Column) -> Column:
    """Format a date as a year-month string, such as ``2018-03``."""
    return F.substring(date_col.cast("string"), 1, 7)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, for use in month arithmetic."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by :func:`month_number`."""
    return F.add_months(F.lit("1970-01-01").cast("date"), month_index)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)),
        lambda n: F.date_from_unix_date(n),
    )


def calendar_features(date_col: Column, prefix: str) -> dict[str, Column]:
    """Return the :data:`CALENDAR_FEATURES` expressions for a date, keyed by ``<prefix>_<feature>``.

    Weeks are ISO weeks, weekday numbers start with Sunday as 1, and workdays are Monday to Friday.
    """
    features = {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.day(date_col),
        "weekofyear": F.weekofyear(date_col),
        "day_of_week_num": F.dayofweek(date_col),
        "day_of_week": F.get(F.lit(list(_DAY_NAMES)), F.dayofweek(date_col) - 1),
        "is_workday": F.weekday(date_col) < 5,
        "is_month_start": date_col == F.trunc(date_col, "month"),
        "is_month_end": date_col == F.last_day(date_col),
        "yyyymm": month_label(date_col),
    }
    return {f"{prefix}_{name}": features[name] for name in CALENDAR_FEATURES}
