"""Detect anomalous deliveries by comparing them with their store's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import round_amount
from tillhouse.functions.text import concat_matching_names, top_folder
from tillhouse.operators.quality import BAD_COLUMNS, SALE_RULES
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

# Absolute z-score, relative to the store's baseline, at which a delivery is flagged.
THRESHOLD = 4.0
# Minimum number of deliveries a store needs before its volume and amounts are scored.
MIN_HISTORY = 5

# Lower bounds for the standard deviation of a log volume or log amount, and for the baseline reject rate.
_MIN_STDDEV = 0.25
_MIN_REJECT_RATE = 0.02
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def delivery_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivery against its store's baseline volume, amounts and reject rate, and flag outliers."""
    return score_deliveries(order_feed(spark, data_dir))


def score_deliveries(feed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row per file and batch, with its z-scores and the ``reasons`` for any anomaly flag.

    Scores use only the current and earlier batches, so the check can run before the gold layer is published.
    """
    deliveries = materialize(_compute_delivery_metrics(feed))
    baselines = _compute_store_baselines(deliveries)
    joined = salted_join(deliveries, baselines, ["store", "batch_no"])

    row_count = F.col("total_rows")
    reject_rate = F.col("reject_rate")
    baseline_rate = F.least(
        F.greatest("usual_rejects", F.lit(_MIN_REJECT_RATE)),
        F.lit(1 - _MIN_REJECT_RATE),
    )
    # The mean amount has a larger standard error when a delivery has fewer rows than the store's baseline.
    small_sample_factor = F.sqrt(
        F.greatest(F.exp("usual_volume") / row_count, F.lit(1))
    )
    volume_score = (F.col("volume") - F.col("usual_volume")) / F.col("volume_spread")
    amount_score = (F.col("amount") - F.col("usual_amount")) / (
        F.col("amount_spread") * small_sample_factor
    )
    # The arcsine square root transform makes a proportion's variance independent of its expected value.
    reject_score = (
        2
        * F.sqrt(row_count)
        * (F.asin(F.sqrt(reject_rate)) - F.asin(F.sqrt(baseline_rate)))
    )
    has_min_history = F.col("history") >= MIN_HISTORY
    scores = {
        "volume": F.when(has_min_history, volume_score),
        "amount": F.when(has_min_history, amount_score),
        "reject": F.greatest(reject_score, F.lit(0)),
    }
    scored = joined.select(
        "file_path",
        "batch_no",
        "store",
        "total_rows",
        "revenue",
        "reject_rate",
        *(F.round(score, 3).alias(f"{name}_score") for name, score in scores.items()),
    )
    reasons = concat_matching_names(
        {name: F.abs(f"{name}_score") >= threshold for name in scores}
    )
    return scored.withColumns({"is_anomaly": reasons != "", "reasons": reasons})


def _compute_delivery_metrics(feed: DataFrame) -> DataFrame:
    """Aggregate per delivery. ``volume`` and ``amount`` are log-scaled, so 0.1x and 10x are equally anomalous."""
    typed_feed = SALE_RULES.cast(SALE_RULES.tag(feed))
    return typed_feed.groupBy("file_path", "batch_no").agg(
        top_folder("file_path").alias("store"),
        F.count("*").alias("total_rows"),
        round_amount(F.sum("sales")).alias("revenue"),
        F.avg((F.col(BAD_COLUMNS) != "").cast("int")).alias("reject_rate"),
        F.ln(F.count("*")).alias("volume"),
        F.avg(F.log1p(F.abs("sales"))).alias("amount"),
    )


def _compute_store_baselines(deliveries: DataFrame) -> DataFrame:
    """Compute each store's baseline statistics as of each batch.

    Per-batch statistics use medians and quartiles, which are robust to outliers. They are then combined into a
    cumulative average weighted by each batch's delivery count.
    """
    aggregations = {"usual_rejects": F.percentile_approx("reject_rate", 0.5)}
    for name in ("volume", "amount"):
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75])
        aggregations[f"usual_{name}"] = quartiles[1]
        aggregations[f"{name}_spread"] = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(_MIN_STDDEV)
        )
    batch_stats = deliveries.groupBy("store", "batch_no").agg(
        F.count("*").alias("weight"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    running_window = Window.partitionBy("store").orderBy("batch_no")
    averages = []
    for name in aggregations:
        weight = F.when(F.col(name).isNotNull(), F.col("weight"))
        averages.append(
            (
                F.sum(weight * F.col(name)).over(running_window)
                / F.sum(weight).over(running_window)
            ).alias(name)
        )
    return batch_stats.select(
        "store",
        "batch_no",
        F.sum("weight").over(running_window).alias("history"),
        *averages,
    )
