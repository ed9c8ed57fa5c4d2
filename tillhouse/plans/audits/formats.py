"""Audits of source dates and amounts that do not match the expected formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.parsing import (
    DATE_FORMAT,
    is_filled,
    parse_date,
    repair_amount,
    repair_date,
)
from tillhouse.operators.quality import SALE_RULES
from tillhouse.sources.tables import order_feed

MONTH_FIRST = "MM/dd/yyyy"
# Candidate date formats for a delivery. Ties are resolved in favour of the format listed first.
DATE_FORMATS = (DATE_FORMAT, MONTH_FIRST, "yyyy-MM-dd", "dd.MM.yyyy")


def failed_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable values by pattern, such as ``9999-99-99``, to show which repair rule to add next.

    ``repairable_rows`` counts the rows whose value a quarantine replay can already parse.
    """
    failures = {
        name: F.when(SALE_RULES.fails(name), F.col(name)) for name in SALE_RULES.columns
    }
    unpivoted = (
        order_feed(spark, data_dir)
        .withColumns(failures)
        .unpivot("file_path", list(failures), "column_name", "value")
    )
    value = F.col("value")
    is_date = F.col("column_name").isin(*SALE_RULES.dates)
    repairable = F.when(is_date, repair_date(value).isNotNull()).otherwise(
        repair_amount(value).isNotNull()
    )
    patterns = unpivoted.filter(not_null("value")).withColumns(
        {"pattern": _value_pattern(value), "repairable": repairable}
    )
    return patterns.groupBy("column_name", "pattern").agg(
        F.count("*").alias("failed_rows"),
        F.count_if("repairable").alias("repairable_rows"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("value").alias("example_value"),
    )


def date_format_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's date format as the one that parses the most order dates.

    Month-first files cause silent errors: dates up to the 12th of a month parse with day and month swapped, so
    they are never quarantined. ``misread_rows`` counts the rows that get the wrong date this way.
    """
    dated_df = order_feed(spark, data_dir).filter(is_filled(F.col("order_date")))
    counts = dated_df.groupBy("file_path", "batch_no", "order_date").count()
    parsed_df = counts.withColumn(
        "readings",
        F.array(*(parse_date(F.col("order_date"), fmt) for fmt in DATE_FORMATS)),
    )
    date_by_format = {
        fmt: F.col("readings")[index] for index, fmt in enumerate(DATE_FORMATS)
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    deliveries = parsed_df.groupBy("file_path", "batch_no").agg(
        F.sum("count").alias("dated_rows"),
        F.array(
            *(
                count_rows_where(parsed_date.isNotNull())
                for parsed_date in date_by_format.values()
            )
        ).alias("fits"),
        count_rows_where(
            date_by_format[DATE_FORMAT] != date_by_format[MONTH_FIRST]
        ).alias("ambiguous_rows"),
    )
    max_matches = F.array_max("fits")
    best_format = F.get(
        F.lit(list(DATE_FORMATS)), F.array_position("fits", max_matches).cast("int") - 1
    )
    return deliveries.select(
        "file_path",
        "batch_no",
        "dated_rows",
        F.when(max_matches > 0, best_format).alias("date_format"),
        max_matches.alias("matching_rows"),
        F.when(best_format == MONTH_FIRST, F.col("ambiguous_rows"))
        .otherwise(0)
        .alias("misread_rows"),
    )


def _value_pattern(value: Column) -> Column:
    """Replace each digit with ``9`` and each run of letters with ``a``."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), r"\d", "9")
