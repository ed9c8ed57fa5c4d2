"""Cheap sketch-based estimates, for profiles where an exact result would require shuffling every value.

Distinct counts use theta sketches. They are exact at low cardinality, and unlike merged HLL sketches their
estimate depends only on the set of values, not on the order or number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import SALE_FIELDS, not_null
from tillhouse.functions.calendar import month_label, month_number, month_start
from tillhouse.functions.keys import hash_columns
from tillhouse.operators.bloom import BloomTable
from tillhouse.operators.lines import get_distinct_lines, to_typed_lines
from tillhouse.operators.order_counts import WINDOW_MONTHS
from tillhouse.sources.tables import order_feed, split_off_last_batch
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table

# 2**14 entries per theta sketch give a standard error of 0.8%.
_THETA_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_KEY_COLUMNS = ("customer_id", "product_id", "city", "order_id")
# With this many counters, a key's count error is below 0.1% of all rows. A 0.75% threshold therefore
# includes every key with at least 1% and none below 0.5%, and fewer than 200 keys can reach it.
_KEY_COUNTERS = 4_096
_HOT_KEY_MIN_SHARE = 0.0075
_MAX_HOT_KEYS = 200


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale field's cardinality per batch and to date, in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null_rows"),
            _theta_sketch(name),
        )
        for name in SALE_FIELDS
    ]
    batch_profiles = (
        order_feed(spark, data_dir)
        .groupBy("batch_no")
        .agg(F.array(*profiles).alias("profiles"))
    )
    cumulative_sketch = _union_sketches(F.col("sketch")).over(
        Window.partitionBy("column_name").orderBy("batch_no")
    )
    return batch_profiles.select("batch_no", F.inline("profiles")).select(
        "batch_no",
        "column_name",
        "non_null_rows",
        F.theta_sketch_estimate("sketch").alias("approx_distinct"),
        F.theta_sketch_estimate(cumulative_sketch).alias("approx_distinct_to_date"),
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per country and month over the trailing 1, 6 and 12 calendar months.

    Sketches are built once per month and then merged for each rolling window.
    """
    lines = to_typed_lines(order_feed(spark, data_dir)).filter(
        not_null("customer_id", "order_date")
    )
    sketches = lines.groupBy("country", month_number("order_date").alias("month")).agg(
        _theta_sketch("customer_id")
    )
    window_sizes = sorted(WINDOW_MONTHS.values())
    exploded = sketches.withColumn(
        "age", F.explode(F.lit(list(range(window_sizes[-1]))))
    )
    estimates = {
        f"customers_{months}m": F.theta_sketch_estimate(
            _union_sketches(F.when(F.col("age") < months, F.col("sketch")))
        )
        for months in window_sizes
    }
    report_month = month_label(month_start(F.col("month") + F.col("age"))).alias(
        "order_yyyymm"
    )
    rolling_counts = exploded.groupBy("country", report_month).agg(
        F.min("age").alias("age"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    return rolling_counts.filter("age = 0").drop("age")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line amounts per category, to establish plausible ranges."""
    amounts = get_distinct_lines(
        order_feed(spark, data_dir), ("category", "sales")
    ).filter(not_null("sales"))
    quantiles = F.percentile_approx("sales", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    ]
    return amounts.groupBy("category").agg(
        F.count("*").alias("value_count"), *quantile_cols
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products, cities and orders that account for about 1% of rows or more and skew joins."""
    top_k_exprs = [
        F.expr(f"approx_top_k({name}, {_MAX_HOT_KEYS}, {_KEY_COUNTERS})").alias(name)
        for name in _KEY_COLUMNS
    ]
    summary = order_feed(spark, data_dir).agg(
        F.count("*").alias("total_rows"), *top_k_exprs
    )
    top_keys = summary.unpivot(
        "total_rows", list(_KEY_COLUMNS), "column_name", "leaders"
    ).select(
        "column_name",
        F.inline("leaders").alias("key_value", "approx_rows"),
        "total_rows",
    )
    return top_keys.filter(not_null("key_value")).filter(
        F.col("approx_rows") >= F.col("total_rows") * _HOT_KEY_MIN_SHARE
    )


def approx_new_row_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to flag lines in the latest batch that may already exist; only those need an exact check."""
    stored, incoming = split_off_last_batch(order_feed(spark, data_dir))
    line_hash = F.xxhash64(hash_columns(SALE_FIELDS))
    root = new_workspace(spark, "row-screen")
    hashes = Table(spark, f"{root}/line_hashes")
    hashes.append(stored.select(line_hash.alias("line_hash")))
    bloom_filter = BloomTable.stored(
        Table(spark, f"{root}/summary"), hashes, F.col("line_hash")
    )
    return bloom_filter.probe(
        incoming.select(*SALE_FIELDS).distinct(), line_hash, "maybe_stored"
    )


def _theta_sketch(name: str) -> Column:
    """Build a theta sketch of a column, hashing values first because the sketch ignores empty strings."""
    hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.theta_sketch_agg(hashed, _THETA_BITS).alias("sketch")


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, _THETA_BITS)
