"""Test that models outperform their baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.helpers import collect_rows, make_sale, create_string_df
from tillhouse.models import anomalies, forecast, repeat_purchase, segments, ship_speed
from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.order_counts import ORDER_COUNT_COLUMNS, REPORTING_DAY
from tillhouse.plans.customers.identity import customer_fuzzy_match, probable_matches
from tillhouse.sources.tables import order_feed


@pytest.fixture
def odd_lines(spark, odd_dir):
    return to_typed_lines(order_feed(spark, odd_dir))


def test_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    daily_pdf = forecast.daily_sales_forecast(spark, large_sample_dir).toPandas()
    assert set(daily_pdf.groupby("category").size()) == {forecast.HORIZON_DAYS}
    assert (daily_pdf.forecast - daily_pdf.revenue).abs().sum() <= 0.9 * (
        daily_pdf.baseline - daily_pdf.revenue
    ).abs().sum()


def test_forecast_reports_actual_revenue_and_baseline(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """WITH known AS (SELECT * FROM silver_lines WHERE order_date IS NOT NULL AND category IS NOT NULL),
        days AS (SELECT max(order_date) AS last, last - unnest(range(28))::INT AS day FROM known)
        SELECT category, day, coalesce(sum(sales) FILTER (order_date = day), 0),
            coalesce(sum(sales) FILTER (order_date BETWEEN last - 55 AND last - 28), 0) / 28
        FROM known, days GROUP BY ALL ORDER BY ALL""",
    )
    actual = forecast.daily_sales_forecast(spark, odd_dir).select(
        "category", "order_date", "revenue", "baseline"
    )
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose(
        [row[2:] for row in actual], [row[2:] for row in expected], atol=1e-4
    )


def test_forecast_ignores_holdout_sales(odd_lines):
    is_holdout = F.col("order_date") > date(2019, 3, 3)
    inflated_df = odd_lines.withColumn(
        "sales", F.when(is_holdout, 1e6).otherwise(F.col("sales"))
    )
    columns = ("category", "order_date", "baseline", "forecast")
    predictions = collect_rows(forecast.backtest(odd_lines), *columns)
    assert predictions == collect_rows(forecast.backtest(inflated_df), *columns)
    assert min(row[-1] for row in predictions) >= 0


def test_repeat_purchase_model_meets_auc_threshold(spark, large_sample_dir):
    scored_pdf = repeat_purchase.repeat_purchase_model(
        spark, large_sample_dir
    ).toPandas()
    expected_labels = run_sql(
        large_sample_dir,
        """SELECT customer_id, bool_or(ordered BETWEEN '2018-12-31' AND '2019-03-30') FROM checked_feed
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(ordered) <= '2018-12-30'""",
    )
    assert Counter(zip(scored_pdf.customer_id, scored_pdf.ordered_again)) == Counter(
        expected_labels
    )
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.ordered_again]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored_pdf) - len(positive_ranks)
    )
    assert roc_auc >= 0.75


def test_repeat_purchase_scores_ignore_orders_after_cutoff(odd_lines):
    def predict_scores(df):
        return dict(
            repeat_purchase.predict_repeat_purchase(df, REPORTING_DAY)
            .drop("ordered_again")
            .collect()
        )

    scores = predict_scores(odd_lines)
    assert scores == predict_scores(
        odd_lines.where(F.col("order_date") <= REPORTING_DAY)
    )
    assert all(0 <= probability <= 1 for probability in scores.values())


def test_ship_speed_model_outperforms_majority_class_baseline(spark, large_sample_dir):
    shipments_pdf = ship_speed.ship_speed_model(spark, large_sample_dir).toPandas()
    baseline_accuracy = shipments_pdf.ship_speed_bucket.value_counts(
        normalize=True
    ).max()
    assert (
        shipments_pdf.predicted_bucket == shipments_pdf.ship_speed_bucket
    ).mean() >= baseline_accuracy + 0.15


def test_ship_speed_model_returns_all_holdout_shipments_with_labels(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """SELECT DISTINCT order_id, order_date::DATE, shipment_date::DATE, ship_mode_norm, country, ship_speed_bucket
        FROM silver_table WHERE order_date >= '2019-01-01' AND shipment_date IS NOT NULL""",
    )
    assert collect_rows(
        ship_speed.ship_speed_model(spark, odd_dir).drop("predicted_bucket")
    ) == Counter(expected)


def test_ship_speed_predictions_ignore_holdout_ship_dates(odd_lines):
    def predict_buckets(df):
        result_df = ship_speed.predict_speed(df, ship_speed.FIRST_TEST_DAY)
        return set(
            collect_rows(
                result_df,
                "order_id",
                "order_date",
                "ship_mode_norm",
                "country",
                "predicted_bucket",
            )
        )

    delay_days = F.when(
        F.col("order_date") >= ship_speed.FIRST_TEST_DAY, 5000
    ).otherwise(0)
    predictions = predict_buckets(odd_lines)
    assert predictions == predict_buckets(
        odd_lines.withColumn("ship_date", F.date_add("ship_date", delay_days))
    )
    assert predictions and all(row[-1] for row in predictions)


def test_five_clusters_explain_most_variance(spark, large_sample_dir):
    customers_pdf = segments.customer_clusters(spark, large_sample_dir).toPandas()
    features = np.log1p(customers_pdf[list(ORDER_COUNT_COLUMNS)])
    squared_errors = (
        features - features.groupby(customers_pdf.cluster_no).transform("mean")
    ) ** 2
    assert set(customers_pdf.cluster_no) == set(range(5))
    assert (
        squared_errors.to_numpy().sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 2, 6])
def test_clustering_handles_few_distinct_points(spark, distinct_points):
    counts_df = spark.range(distinct_points * 3).withColumns(
        dict.fromkeys(ORDER_COUNT_COLUMNS, F.expr("id div 3"))
    )
    assignments = collect_rows(
        segments.with_segments(counts_df), "qty_orders_all_time", "cluster_no"
    )
    assert len(assignments) == distinct_points
    assert {cluster for _, cluster in assignments} == set(
        range(min(distinct_points, 5))
    )


def test_anomalous_deliveries_are_flagged_with_reasons(spark):
    # Synthetic store: normal files, plus one with 50x the rows, one priced in cents and one with ISO dates.
    files = {f"usual {n}": (18 + n % 5, f"{20 + n}", "05/03/2018") for n in range(15)}
    files |= {
        "huge": (1000, "25", "05/03/2018"),
        "cents": (20, "2500", "05/03/2018"),
        "iso": (20, "25", "2018-03-05"),
    }
    rows = [
        make_sale("O-1", day, sales=amount, file_path=f"store/{name}")
        for name, (row_count, amount, day) in files.items()
        for _ in range(row_count)
    ]
    rows.append(make_sale(None, None, file_path="new store/first"))
    scored_rows = anomalies.score_deliveries(
        create_string_df(spark, *rows).withColumn("batch_no", F.lit(1))
    ).collect()
    assert len(scored_rows) == len(files) + 1
    reasons_by_file = {
        row.file_path: row.reasons for row in scored_rows if row.is_anomaly
    }
    assert reasons_by_file == {
        "store/huge": "volume",
        "store/cents": "amount",
        "store/iso": "reject",
    }


def test_fuzzy_match_handles_typos_and_name_or_address_changes(spark):
    # Synthetic customers, each with an old account and a new one.
    cases = {
        "typo": [("Maribel Ostrander", "100"), ("Maribel Ostrandre", "100")],
        "accents": [("Zoé  Lefèvre", "200"), ("ZOE LEFEVRE", " 200")],
        "married": [("Ingrid Halvor", "300"), ("Ingrid Castellan", "300")],
        "moved": [("Tobias Quennell", "400"), ("Tobias Quennell", "999")],
        "neighbours": [("Ana Brel", "500"), ("Yusuf Tarn", "500")],
        "nameless": [(None, "600"), (None, "600")],
    }
    rows = [
        make_sale(
            "O",
            day,
            customer_id=f"{label} {suffix}",
            customer_name=name,
            postal_code=postcode,
            segment="Trade",
        )
        for label, accounts in cases.items()
        for suffix, day, (name, postcode) in zip(
            ("old", "new"), ("01/01/2017", "01/01/2018"), accounts
        )
    ]
    matches_df = probable_matches(to_typed_lines(create_string_df(spark, *rows)))
    expected = [
        (f"{label} old", f"{label} new")
        for label in ("typo", "accents", "married", "moved")
    ]
    assert collect_rows(
        matches_df, "earlier_customer_id", "later_customer_id"
    ) == Counter(expected)


def test_fuzzy_match_uses_all_profiles_and_handles_name_collisions(spark):
    # Synthetic customers: one matches on a profile that is not their first, most frequent or latest;
    # the other shares a name with an unrelated customer.
    history = [
        ("Ada One", "1"),
        ("Ada One", "1"),
        ("Wren Tallow", "7"),
        ("Cy Three", "3"),
        ("Di Four", "4"),
    ]
    orders = [
        ("changer old", f"0{day}/01/2017", *profile)
        for day, profile in enumerate(history, 1)
    ]
    orders += [
        ("changer new", "01/01/2018", "Wren Tallow", "7"),
        ("mover old", "01/01/2017", "Tobias Quennell", "40"),
    ]
    orders += [
        ("namesake", "01/06/2017", "Tobias Quennell", "5"),
        ("mover new", "01/01/2018", "Tobias Quennell", "9"),
    ]
    rows = [
        make_sale(
            "O",
            day,
            customer_id=customer_id,
            customer_name=name,
            postal_code=postcode,
            segment=customer_id[0],
        )
        for customer_id, day, name, postcode in orders
    ]
    matches_df = probable_matches(
        to_typed_lines(create_string_df(spark, *rows)), tile=2
    )
    expected = [("changer old", "changer new"), ("mover old", "mover new")]
    assert collect_rows(
        matches_df, "earlier_customer_id", "later_customer_id"
    ) == Counter(expected)


def test_anomaly_and_match_scoring_handle_edge_cases(spark, odd_dir):
    deliveries_df = anomalies.delivery_anomaly_detection(spark, odd_dir).where(
        "is_anomaly IS NOT NULL"
    )
    expected = run_sql(
        odd_dir, "SELECT file_path, batch_no, count(*) FROM order_feed GROUP BY ALL"
    )
    assert collect_rows(
        deliveries_df, "file_path", "batch_no", "total_rows"
    ) == Counter(expected)
    assert all(
        0.5 <= score <= 1
        for score in collect_rows(customer_fuzzy_match(spark, odd_dir), "match_score")
    )
