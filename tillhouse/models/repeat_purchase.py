"""Predict whether a customer will order again soon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.order_counts import REPORTING_DAY
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

HORIZON = timedelta(days=90)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering in the 90 days after the reporting day, and the outcome."""
    return predict_repeat_purchase(
        to_typed_lines(order_feed(spark, data_dir)), REPORTING_DAY
    )


def predict_repeat_purchase(lines: DataFrame, cutoff: date) -> DataFrame:
    """Score the customers known as of ``cutoff`` with a logistic regression on their order history.

    The model is trained on a snapshot from one horizon earlier, so all labels are known by ``cutoff``.
    If the training set is empty or has only one class, every customer gets the smoothed base rate.
    """
    key_columns = ("customer_id", "order_date")
    order_days = materialize(
        lines.filter(not_null(*key_columns)).select(*key_columns).distinct()
    )
    train_df = materialize(_build_feature_snapshot(order_days, cutoff - HORIZON))
    customer_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    probability = F.lit((positive_count + 1) / (customer_count + 2))
    if 0 < positive_count < customer_count:
        labelled_df = train_df.select(
            array_to_vector(F.col("features")), F.col("ordered_again").cast("double")
        )
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
            labelled_df.toDF("features", "label")
        )
        # Apply the model as a column expression so that scoring runs in whole-stage codegen.
        terms = (
            F.col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    scoring_df = _build_feature_snapshot(order_days, cutoff)
    return scoring_df.select(
        "customer_id", "ordered_again", F.round(probability, 6).alias("probability")
    )


def _build_feature_snapshot(order_days: DataFrame, as_of_date: date) -> DataFrame:
    """Build each known customer's ``features`` at ``as_of_date`` and ``ordered_again`` label for the next horizon."""
    age = F.date_diff(F.lit(as_of_date), "order_date")
    past_order_age = F.when(age >= 0, age)
    customer_stats = order_days.groupBy("customer_id").agg(
        F.min(past_order_age).alias("silence"),
        F.max(past_order_age).alias("tenure"),
        F.count(past_order_age).alias("visits"),
        F.count_if(past_order_age < HORIZON.days).alias("recent_visits"),
        F.count_if(past_order_age < 365).alias("visits_in_year"),
        F.bool_or(age.between(-HORIZON.days, -1)).alias("ordered_again"),
    )
    # Expected number of visits since the last order, given the customer's historical order frequency.
    missed_visits = F.expr("silence * visits / (tenure - silence + 30)")
    raw_features = (
        "silence",
        "tenure",
        "visits",
        "recent_visits",
        "visits_in_year",
        missed_visits,
    )
    features = F.array(*map(F.log1p, raw_features))
    return customer_stats.filter("visits > 0").select(
        "customer_id", "ordered_again", features.alias("features")
    )
