"""Tests for parsing dates, amounts, timestamps and JSON. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import evaluate_on_texts
from tillhouse.functions import parsing
from tillhouse.session import scoped_settings

MARCH_5 = date(2018, 3, 5)


def _parse_expected_date(text):
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_calendar_dates(spark, ansi):
    years = (0, 1, 4, 1582, 1600, 1900, 2000, 2008, 2016, 2018, 2020, 9999)
    texts = [
        f"{day:02}/{month:02}/{year:04}"
        for day in (*range(34), 99)
        for month in range(14)
        for year in years
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_on_texts(spark, parsing.parse_date, texts) == {
            text: _parse_expected_date(text) for text in texts
        }


def test_parse_date_returns_null_on_format_mismatch(spark):
    texts = [
        "5/3/2018",
        " 05/03/2018",
        "05/03/2018\n",
        "05/03/18",
        "05/03/2018 10:00",
        "٠٥/٠٣/٢٠١٨",
        "",
        None,
    ]
    assert set(evaluate_on_texts(spark, parsing.parse_date, texts).values()) == {None}


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        ("MM/dd/yyyy", "03/05/2018"),
        ("dd.MM.yyyy", "05.03.2018"),
        ("d MMM yyyy", "5 Mar 2018"),
    ],
)
def test_parse_date_supports_custom_formats(spark, date_format, text):
    parse = partial(parsing.parse_date, date_format=date_format)
    assert evaluate_on_texts(spark, parse, [text, "05x03x2018"]) == {
        text: MARCH_5,
        "05x03x2018": None,
    }


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    expected = {"12.5": 12.5, " -12.50 ": -12.5, "+1e2": 100.0, ".5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "12d",
            "0x1p3",
            "1,5",
            "$1",
            "\t1",
            "1 2",
            "1e999",
            ".",
            "",
            None,
        ]
    )
    assert evaluate_on_texts(spark, parsing.parse_amount, expected) == expected


def test_parse_amount_normalizes_negative_zero(spark):
    assert (
        str(evaluate_on_texts(spark, parsing.parse_amount, ["-0.0"])["-0.0"]) == "0.0"
    )


def test_is_filled_trims_only_spaces(spark):
    expected = {
        None: False,
        "": False,
        "  ": False,
        "\t": True,
        "\u00a0": True,
        " x": True,
    }
    assert evaluate_on_texts(spark, parsing.is_filled, expected) == expected


def test_repair_date_does_not_infer_month_first_format(spark):
    expected = dict.fromkeys(
        ["5/3/2018", " 05/3/2018 ", "2018-03-05", "05.03.2018"], MARCH_5
    )
    expected |= dict.fromkeys(
        ["03/25/2018", "5.3.2018", "2018-3-5", "5/3/18", "31/2/2018"]
    )
    assert evaluate_on_texts(spark, parsing.repair_date, expected) == expected


def test_repair_amount_does_not_infer_decimal_commas(spark):
    expected = {" $12.5": 12.5, "1,012.50": 1012.5, "$-1,234,567": -1234567.0}
    expected |= dict.fromkeys(["12,50", "1,0123", ",123", "$$1", "-$1"])
    assert evaluate_on_texts(spark, parsing.repair_amount, expected) == expected


def test_naive_timestamps_are_parsed_as_utc(spark):
    expected = {"1970-01-01T00:00:01": 1_000_000, "1970-01-01T00:00:00.25": 250_000}
    expected |= dict.fromkeys(
        ["1970-01-01", "1970-02-30T00:00:00", "1970-01-01T00:00:00+01:00"]
    )
    assert (
        evaluate_on_texts(
            spark, lambda col: F.unix_micros(parsing.parse_utc_time(col)), expected
        )
        == expected
    )


def test_is_json_requires_single_complete_value(spark):
    expected = dict.fromkeys(['{"a": [1]}', " [] ", "null"], True)
    expected |= dict.fromkeys(
        [
            "",
            '{"a": [1]',
            '{"a": 1}}',
            "{} {}",
            "{},{}",
            "{'a': 1}",
            '{"a": NaN}',
            None,
        ],
        False,
    )
    assert evaluate_on_texts(spark, parsing.is_json, expected) == expected
