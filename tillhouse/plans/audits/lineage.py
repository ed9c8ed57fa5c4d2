"""Lineage audits for order lines: source files, duplicates, removals and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import ROW_KEY, SALE_FIELDS, not_null
from tillhouse.functions.calendar import utc_day
from tillhouse.functions.keys import hash_columns, legacy_row_key
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.distinct import distinct_rows
from tillhouse.operators.increment import first_per_key, anti_join, prefilter_by_keys
from tillhouse.operators.quality import SALE_RULES
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import order_feed, split_off_last_batch
from tillhouse.storage.scratch import materialize


def row_key_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct lines with the legacy concatenation-based row key, for matching against older tables."""
    lines = distinct_rows(order_feed(spark, data_dir).select(*SALE_FIELDS))
    return lines.withColumn(ROW_KEY, legacy_row_key(SALE_FIELDS))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy row key collisions and count the lines that a load using that key would drop.

    A line is dropped if a different line with the same key arrived in an earlier batch.
    """
    grouped = order_feed(spark, data_dir).groupBy(
        F.unhex(legacy_row_key(SALE_FIELDS)).alias("key"), _line_fingerprint()
    )
    lines = grouped.agg(F.min("batch_no").alias("arrived"))
    batch_counts = lines.groupBy("key", "arrived").count()
    key_stats = batch_counts.groupBy("key").agg(
        F.sum("count").alias("line_count"),
        F.min("arrived").alias("first_batch"),
        (F.sum("count") - F.min_by("count", "arrived")).alias("lost_lines"),
    )
    hex_key = F.translate(F.hex("key"), "ABCDEF", "abcdef")
    return key_stats.filter("line_count > 1").select(
        hex_key.alias(ROW_KEY), "line_count", "first_batch", "lost_lines"
    )


def duplicate_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated line with its copy, file and batch counts and its first and last arrival times.

    Aggregates on fingerprints, so full rows are sorted or shuffled only for likely duplicates.
    """
    feed = order_feed(spark, data_dir).select("*", _line_fingerprint())
    deliveries = feed.groupBy("line", "file_path", "batch_no").agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_at"),
        F.max("landed_at").alias("last_at"),
    )
    duplicates = (
        deliveries.groupBy("line")
        .agg(
            F.sum("copies").alias("copies"),
            F.count_distinct("file_path").alias("file_count"),
            F.size(F.collect_set("batch_no")).cast("bigint").alias("batch_count"),
            F.min("first_at").alias("first_landed_at"),
            F.max("last_at").alias("last_landed_at"),
            F.min(F.struct("first_at", "file_path")).file_path.alias("first_file_path"),
        )
        .filter("copies > 1")
    )
    duplicates = materialize(duplicates)
    candidates, _ = split_by_keys(
        feed.select("line", *SALE_FIELDS), duplicates, ["line"]
    )
    distinct_candidates = first_per_key(candidates, ["line"], ["line"])
    return distinct_candidates.join(duplicates, "line").drop("line")


def new_rows_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: return the lines first seen in the latest batch, with their copy counts."""
    stored, incoming = split_off_last_batch(order_feed(spark, data_dir))
    lines = (
        incoming.groupBy(*SALE_FIELDS)
        .agg(F.count("*").alias("incoming_copies"))
        .select("*", _line_fingerprint())
    )
    return anti_join(
        lines, stored.select(_line_fingerprint()).distinct(), ["line"]
    ).drop("line")


def vanished_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines missing from a file's next delivery and flag those that also appear in another file.

    Deliveries are compared by fingerprint; field values and source files are then looked up for the missing lines.
    """
    feed = order_feed(spark, data_dir).select("*", _line_fingerprint())
    delivery_keys = ["file_path", "batch_no"]
    next_batch = F.lead("batch_no").over(
        Window.partitionBy("file_path").orderBy("batch_no")
    )
    deliveries = (
        feed.groupBy(delivery_keys).count().withColumn("next_batch", next_batch)
    )
    superseded = materialize(deliveries.filter(not_null("next_batch")))

    delivered = feed.select(*delivery_keys, "line").distinct()
    expected = salted_join(
        delivered, superseded.drop("count"), delivery_keys, key_rows=superseded
    ).withColumnsRenamed({"batch_no": "previous_batch", "next_batch": "batch_no"})
    missing = materialize(anti_join(expected, delivered, [*delivery_keys, "line"]))

    by_line = prefilter_by_keys(feed, missing, "line").groupBy("line", *SALE_FIELDS)
    details = by_line.agg(
        (F.min("file_path") != F.max("file_path")).alias("held_elsewhere")
    )
    return salted_join(missing, details, ["line"]).select(
        *delivery_keys, "previous_batch", *SALE_FIELDS, "held_elsewhere"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new lines, previously stored lines and the maximum arrival delay per batch and order date.

    ``reopened`` flags dates whose partition already had data from an earlier batch.
    """
    arrival = F.struct("batch_no", utc_day("landed_at").alias("day"))
    lines = (
        order_feed(spark, data_dir)
        .groupBy(_line_fingerprint(), "order_date")
        .agg(F.min(arrival).alias("arrival"))
    )
    raw_date_counts = lines.groupBy("arrival.batch_no", "order_date").agg(
        F.count("*").alias("new_lines"), F.max("arrival.day").alias("last_arrival")
    )
    daily_counts = SALE_RULES.cast(raw_date_counts).filter(not_null("order_date"))
    stored_before = F.sum("new_lines").over(
        Window.partitionBy("order_date").orderBy("batch_no")
    ) - F.col("new_lines")
    return daily_counts.withColumn("stored_before", stored_before).select(
        "batch_no",
        "order_date",
        "new_lines",
        "stored_before",
        (F.col("stored_before") > 0).alias("reopened"),
        F.date_diff("last_arrival", "order_date").alias("max_days_late"),
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share lines, directly or transitively, and must therefore be withdrawn together."""
    file_keys = order_feed(spark, data_dir).select(
        F.col("file_path").alias("node"), _line_fingerprint().alias("mark")
    )
    return group_by_shared_keys(file_keys).toDF("file_path", "group_path", "group_size")


def _line_fingerprint() -> Column:
    return hash_columns(SALE_FIELDS).alias("line")
