"""Tests for row keys and fingerprints."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import create_string_df
from tillhouse.functions.keys import hash_columns, legacy_row_key
from tillhouse.operators.increment import with_row_key
from tillhouse.session import scoped_settings

# Synthetic values that mimic delimiters, length prefixes and null markers to provoke key collisions.
_EDGE_CASE_VALUES = [
    None,
    "",
    "x",
    "xx",
    "||",
    "x||",
    "1:b1:x",
    "1:",
    "\\",
    "\x00",
    "þ",
    "null",
]


def _get_first_row_key(df):
    return with_row_key(df).first().nk


def test_distinct_rows_have_unique_keys_and_fingerprints(spark):
    df = spark.createDataFrame(
        list(product(_EDGE_CASE_VALUES, repeat=3)), "a string, b string, c string"
    )
    hashed_rows = with_row_key(df).select("nk", F.hex(hash_columns("abc"))).collect()
    keys, fingerprints = zip(*hashed_rows)
    assert len(set(keys)) == len(set(fingerprints)) == len(_EDGE_CASE_VALUES) ** 3
    assert all(re.fullmatch("[0-9a-f]{64}", key) for key in keys)


def test_stored_key_format_is_stable(spark):
    assert (
        _get_first_row_key(create_string_df(spark, {"id": "é", "city": ""}))
        == hashlib.sha256("4:city0:2:id2:é".encode()).hexdigest()
    )


def test_row_key_ignores_column_order_and_null_columns(spark):
    base_key = _get_first_row_key(create_string_df(spark, {"a": "1", "b": "2"}))
    assert (
        _get_first_row_key(create_string_df(spark, {"b": "2", "new": None, "a": "1"}))
        == base_key
    )
    assert _get_first_row_key(create_string_df(spark, {"a": "1", "c": "2"})) != base_key


def test_row_key_is_independent_of_session_time_zone(spark):
    def get_timestamp_key():
        return _get_first_row_key(
            spark.range(1).select(F.timestamp_seconds("id").alias("at"))
        )

    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        tokyo_key = get_timestamp_key()
    assert get_timestamp_key() == tokyo_key


def test_legacy_row_key_skips_nulls_but_not_empty_strings(spark):
    df = create_string_df(
        spark, {"a": "x", "b": None, "c": "y"}, {"a": "x", "b": "", "c": "y"}, {}
    )
    keys = [row[0] for row in df.select(legacy_row_key("abc")).collect()]
    assert keys == [
        hashlib.sha256(text).hexdigest() for text in (b"x||y", b"x||||y", b"")
    ]
