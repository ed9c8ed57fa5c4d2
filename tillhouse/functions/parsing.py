"""Strict parsers for dates, amounts and JSON. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "dd/MM/yyyy"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# With no exponent, up to 30 integer digits cannot overflow any floating-point type.
_SIMPLE_DECIMAL_PATTERN = r"^-?\d{1,30}+(?:\.\d++)?\z"

_DATE_FORMAT_TOKENS = ("yyyy", "MM", "dd")
_ANY_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
# (year, month, day) patterns for all valid dates: days 1-28, days 29-30, day 31 and leap days.
_VALID_DATE_PARTS = (
    (_ANY_YEAR, "0[1-9]|1[0-2]", r"0[1-9]|1\d|2[0-8]"),
    (_ANY_YEAR, "0[13-9]|1[0-2]", "29|30"),
    (_ANY_YEAR, "0[13578]|1[02]", "31"),
    (rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00", "02", "29"),
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_filled(text: Column) -> Column:
    """Return true unless the text is null, empty or only spaces. Tabs are not treated as blank."""
    return text.isNotNull() & (F.trim(text) != "")


def parse_date(text: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and matches ``date_format`` exactly.

    Formats made of ``dd``, ``MM`` and ``yyyy`` are validated with a single regex and parsed by position. This
    avoids an exception per invalid value and does not depend on the session's time zone or parser policy. Other
    formats fall back to Spark's date parser.
    """
    if sorted(re.findall(r"[A-Za-z']+", date_format)) != sorted(_DATE_FORMAT_TOKENS):
        return F.try_to_date(text, date_format)
    iso = F.concat_ws(
        "-",
        *(
            F.substring(text, date_format.index(token) + 1, len(token))
            for token in _DATE_FORMAT_TOKENS
        ),
    )
    # The cast cannot fail. The coalesce makes it non-nullable, so Spark only evaluates the regex for null checks.
    return F.when(
        text.rlike(_build_valid_date_pattern(date_format)),
        F.coalesce(iso.cast("date"), F.expr("DATE'1970'")),
    )


def parse_amount(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal. Values that overflow the
    type return null. Negative zero is normalized to zero so that both produce the same row key.
    """
    number = text.try_cast(data_type) + F.lit(0).cast(data_type)
    is_finite = text.rlike(_SIMPLE_DECIMAL_PATTERN) | (
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf)
    )
    return F.when(is_finite, number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces, returning null on overflow."""
    return F.when(text.rlike(r"^ *[+-]?\d++ *\z"), text.try_cast("int"))


def repair_date(text: Column) -> Column:
    """Parse a date leniently, allowing surrounding spaces, a single-digit day or month, or ISO or dotted format.

    Month-first formats are never inferred because they are ambiguous with day-first formats.
    """
    trimmed = F.trim(text)
    zero_padded = F.regexp_replace(trimmed, r"(?<![^/])(\d)(?=/)", "0$1")
    return F.coalesce(
        parse_date(zero_padded),
        parse_date(trimmed, "yyyy-MM-dd"),
        parse_date(trimmed, "dd.MM.yyyy"),
    )


def repair_amount(text: Column) -> Column:
    """Parse an amount with a leading dollar sign or thousands separators. Decimal commas are not inferred."""
    return parse_amount(
        F.regexp_replace(F.trim(text), r"^\$|(?<=\d),(?=\d{3}(?!\d))", "")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone and optional fractional seconds as UTC."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer."""
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def is_json(text: Column) -> Column:
    """Return true if the entire text is exactly one JSON value.

    Spark's parser stops after the first value, so the text is wrapped in an array with a trailing sentinel. The
    sentinel is parsed as the second element only if the value is complete and has no trailing content.
    """
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(F.lit("end")))


def _build_valid_date_pattern(date_format: str) -> str:
    """Build a regex that matches exactly the valid calendar dates in ``date_format``."""
    alternatives = []
    for patterns in _VALID_DATE_PARTS:
        token_patterns = dict(zip(_DATE_FORMAT_TOKENS, patterns))
        parts = re.split(f"({'|'.join(_DATE_FORMAT_TOKENS)})", date_format)
        alternatives.append(
            "".join(
                (
                    f"(?:{token_patterns[part]})"
                    if part in token_patterns
                    else re.escape(part)
                )
                for part in parts
            )
        )
    return rf"^(?:{'|'.join(alternatives)})\z"
