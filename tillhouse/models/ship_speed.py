"""Predict a shipment's speed bucket from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import speed_bucket
from tillhouse.operators.lines import shipments, to_typed_lines
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

FIRST_TEST_DAY = date(2019, 1, 1)

_FEATURE_COLUMNS = ["service", "market", "weekday"]
# Feature hashing keeps the model size fixed regardless of the cardinality of ship modes and countries.
_N_HASHED_FEATURES = 4_096


def ship_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted speed bucket of every shipment ordered in 2019 or later."""
    return predict_speed(to_typed_lines(order_feed(spark, data_dir)), FIRST_TEST_DAY)


def predict_speed(lines: DataFrame, first_test_day: date) -> DataFrame:
    """Train on shipments ordered before ``first_test_day`` and predict those ordered on or after it.

    Naive Bayes on ship mode, country and order weekday needs only counts, so it is fitted to one weighted
    row per combination. Unseen feature values have almost no effect, so the other features drive the prediction.
    """
    bucket = speed_bucket(F.date_diff("ship_date", "order_date"))
    labelled_df = shipments(lines).withColumn("ship_speed_bucket", bucket)
    features_df = labelled_df.withColumns(
        {
            "service": F.regexp_replace("ship_mode_norm", r"\s+", ""),
            "market": F.lower("country"),
            "weekday": F.dayofweek("order_date").cast("string"),
        }
    )
    is_test = F.col("order_date") >= first_test_day
    counts_df = materialize(
        features_df.filter(~is_test)
        .groupBy(*_FEATURE_COLUMNS, "ship_speed_bucket")
        .count()
    )
    classes = sorted(
        row[0] for row in counts_df.select("ship_speed_bucket").distinct().collect()
    )
    if not classes:
        return labelled_df.filter(is_test).withColumn(
            "predicted_bucket", F.lit("standard")
        )

    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    train_df = counts_df.withColumn(
        "label", F.array_position(F.lit(classes), F.col("ship_speed_bucket")) - 1
    )
    model = NaiveBayes(weightCol="count", smoothing=0.01).fit(
        hasher.transform(train_df)
    )
    prediction = F.get(F.lit(classes), F.col("prediction").cast("int")).alias(
        "predicted_bucket"
    )
    return model.transform(hasher.transform(features_df.filter(is_test))).select(
        *labelled_df.columns, prediction
    )
