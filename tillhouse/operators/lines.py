"""Typed order lines: the sale fields under their source names, with dates and sales amounts parsed.

This is the input schema for reports. It can be built from either the raw feed or the silver table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS, SILVER_NAMES, not_null, quoted
from tillhouse.functions.calendar import midnight_utc, utc_day
from tillhouse.functions.keys import hash_columns
from tillhouse.functions.text import normalize_text
from tillhouse.operators.quality import SALE_RULES


def to_typed_lines(feed: DataFrame) -> DataFrame:
    """Cast the feed to typed lines without deduplicating. Use this when duplicates cannot affect the result."""
    return SALE_RULES.cast(feed)


def get_distinct_lines(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for each distinct typed line, matching the rows that silver would contain.

    The remaining string fields are only needed for deduplication, so they are shuffled as a single hash.
    """
    retained_columns = [
        name for name in SALE_FIELDS if name in columns or name in SALE_RULES.columns
    ]
    remaining_hash = hash_columns(
        name for name in SALE_FIELDS if name not in retained_columns
    )
    return (
        to_typed_lines(feed)
        .select(*retained_columns, remaining_hash)
        .distinct()
        .select(*columns)
    )


def shipments(lines: DataFrame) -> DataFrame:
    """Return one row per order, order date, ship date, ship mode and country, skipping lines with a null date."""
    ship_mode = normalize_text("ship_mode").alias("ship_mode_norm")
    dated_lines = lines.filter(not_null("order_date", "ship_date"))
    return dated_lines.select(
        "order_id", "order_date", "ship_date", ship_mode, "country"
    ).distinct()


def dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Convert every date column to a timestamp at midnight UTC, which is how published tables store dates."""
    date_columns = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns(
        {name: midnight_utc(F.col(quoted(name))) for name in date_columns}
    )


def to_silver_form(lines: DataFrame) -> DataFrame:
    """Convert typed lines to the column names and types of the silver table."""
    return dates_to_timestamps(lines).withColumnsRenamed(SILVER_NAMES)


def from_silver_form(silver: DataFrame) -> DataFrame:
    """Convert rows of the silver table to typed lines."""
    lines = silver.withColumnsRenamed({new: old for old, new in SILVER_NAMES.items()})
    return lines.withColumns(
        {name: utc_day(name) for name in ("order_date", "ship_date")}
    )
