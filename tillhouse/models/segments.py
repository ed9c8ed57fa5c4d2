"""Behavioural customer segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.order_counts import ORDER_COUNT_COLUMNS, order_counts
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

N_SEGMENTS = 5
# K-means can converge to a poor local optimum, so fit it with several seeds and keep the best model.
_N_INIT = 3


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order counts and one of five segments, numbered by ascending lifetime orders."""
    return with_segments(
        order_counts(to_typed_lines(order_feed(spark, data_dir))).drop(
            "last_order_date"
        )
    )


def with_segments(customers: DataFrame, num_segments: int = N_SEGMENTS) -> DataFrame:
    """Add ``cluster_no`` from k-means on the log-transformed order counts.

    Many customers have identical counts, so the model is fitted to the distinct combinations, weighted by
    customer count. This is equivalent to fitting it to all customers.
    """
    customers = materialize(customers)
    log_counts = [F.log1p(name) for name in ORDER_COUNT_COLUMNS]
    weighted = customers.groupBy(*ORDER_COUNT_COLUMNS).count()
    points = materialize(
        weighted.select(
            array_to_vector(F.array(*log_counts)).alias("features"), "count"
        )
    )
    centroids = [row.features.toArray() for row in points.take(num_segments + 1)]
    if not centroids:
        return customers.withColumn("cluster_no", F.lit(0))
    if len(centroids) > num_segments:
        models = [
            KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.01).fit(points)
            for seed in range(_N_INIT)
        ]
        best_model = min(
            models,
            key=lambda model: (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
            ),
        )
        centroids = best_model.clusterCenters()

    distances = [
        F.struct(
            sum((x - float(c)) ** 2 for x, c in zip(log_counts, centroid)),
            F.lit(cluster_no).alias("number"),
        )
        for cluster_no, centroid in enumerate(
            sorted(centroids, key=lambda centroid: tuple(reversed(centroid)))
        )
    ]
    return customers.withColumn("cluster_no", F.array_min(F.array(*distances)).number)
