"""Tests for type casting, data quality rules and derived columns. Names and malformed values are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from tests.helpers import collect_rows, create_string_df
from tillhouse.operators.features import FeatureInputs, with_features
from tillhouse.operators.lines import from_silver_form, to_silver_form
from tillhouse.operators.quality import SALE_RULES, CastRules


def test_calendar_features_match_python_datetime(spark):
    days = [date(2015, 12, 20) + timedelta(days=n) for n in range(450)]
    expected = [
        (
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.day,
            day.isocalendar().week,
            day.isoweekday() % 7 + 1,
            f"{day:%A}",
            day.weekday() < 5,
            day.day == 1,
            (day + timedelta(days=1)).day == 1,
            f"{day:%Y-%m}",
        )
        for day in days
    ]
    lines_df = spark.createDataFrame(
        [(day,) for day in (*days, None)], "order_date date"
    )
    assert collect_rows(with_features(lines_df)) == Counter([*expected, (None,) * 12])


def test_lead_times_and_speed_buckets(spark):
    order_date = date(2018, 3, 10)
    ship_dates = [*(order_date + timedelta(days=n) for n in range(-1, 5)), None]
    lines_df = spark.createDataFrame(
        [(order_date, day) for day in ship_dates], "placed date, sent date"
    )
    features_df = with_features(
        lines_df, FeatureInputs(order_date="placed", ship_date="sent")
    )
    actual = collect_rows(
        features_df,
        "days_to_ship",
        "same_day_shipping",
        "is_negative_leadtime",
        "ship_speed_bucket",
    )
    assert set(actual) == {
        (-1, False, True, "express"),
        (0, True, False, "express"),
        (1, False, False, "express"),
        (2, False, False, "standard"),
        (3, False, False, "standard"),
        (4, False, False, "slow"),
        (None, None, None, None),
    }


def test_names_split_on_ascii_whitespace(spark):
    expected = {
        ("Ana de\t Brel", "Ana", "Brel", 12),
        ("Tov", "Tov", None, 3),
        (" Tov", "", "Tov", 4),
        ("Tov ", "Tov", "", 4),
        ("Ana\u00a0Brel", "Ana\u00a0Brel", None, 8),
        ("\U00020bb7 田", "\U00020bb7", "田", 3),
        ("", "", None, 0),
        (None, None, None, None),
    }
    lines_df = create_string_df(spark, *({"customer_name": row[0]} for row in expected))
    assert set(collect_rows(with_features(lines_df))) == expected


def test_skips_features_with_missing_input_columns(spark):
    features_df = with_features(
        create_string_df(spark, {"ship_mode": " First CLASS ", "city": "Ulm"})
    )
    assert features_df.first().asDict() == {
        "ship_mode": " First CLASS ",
        "city": "Ulm",
        "ship_mode_norm": "first class",
    }


def test_invalid_row_is_rejected_once_with_raw_values(spark):
    raw_df = create_string_df(
        spark,
        {"order_date": "soon", "ship_date": "07/03/2018", "sales": "N/A"},
        {"order_date": "05/03/2018", "ship_date": "  ", "sales": "1.5"},
    )
    assert list(collect_rows(SALE_RULES.rejected(raw_df))) == [
        ("soon", "07/03/2018", "N/A", "order_date,sales")
    ]
    assert list(collect_rows(SALE_RULES.passed(raw_df))) == [
        ("05/03/2018", "  ", "1.5")
    ]
    expected = {(None, date(2018, 3, 7), None), (date(2018, 3, 5), None, 1.5)}
    assert set(collect_rows(SALE_RULES.cast(SALE_RULES.cast(raw_df)))) == expected
    assert (
        set(collect_rows(from_silver_form(to_silver_form(SALE_RULES.cast(raw_df)))))
        == expected
    )


def test_cast_rules_support_custom_columns_formats_and_types(spark):
    rules = CastRules(
        dates=("paid.on", "absent"),
        amounts=("tax",),
        date_format="yyyy-MM-dd",
        amount_type="float",
    )
    raw_df = create_string_df(spark, {"paid.on": "2018-03-05", "tax": "0.5"})
    assert rules.cast(raw_df).dtypes == [("paid.on", "date"), ("tax", "float")]
    assert list(collect_rows(rules.cast(raw_df))) == [(date(2018, 3, 5), 0.5)]
    assert CastRules(dates=(), amounts=()).rejected(raw_df).isEmpty()
