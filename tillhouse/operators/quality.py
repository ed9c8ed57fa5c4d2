"""Cast raw string columns and flag the rows with values that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import quoted
from tillhouse.functions.parsing import (
    DATE_FORMAT,
    is_filled,
    parse_amount,
    parse_date,
    parse_integer,
)
from tillhouse.functions.text import concat_matching_names

BAD_COLUMNS = "bad_columns"
# Maps each supported column type to its CastRules field.
DECLARABLE_TYPES = {"date": "dates", "double": "amounts", "int": "integers"}


@dataclass(frozen=True)
class CastRules:
    """Rules for parsing string columns as dates, amounts and integers.

    A value fails if it is non-blank and cannot be parsed; null and blank strings simply become null.
    Columns that are missing from a DataFrame or already typed are skipped.
    """

    dates: tuple[str, ...] = ("order_date", "ship_date")
    amounts: tuple[str, ...] = ("sales",)
    date_format: str = DATE_FORMAT
    amount_type: str = "double"
    integers: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.dates + self.amounts + self.integers

    def declaring(self, column_types: Mapping[str, str]) -> CastRules:
        """Return these rules extended with new columns, whose types must be in :data:`DECLARABLE_TYPES`."""
        rules = self
        for name, dtype in column_types.items():
            if dtype not in DECLARABLE_TYPES or name in rules.columns:
                raise ValueError(
                    f"{name} must be a further column, of type {', '.join(DECLARABLE_TYPES)}"
                )
            rules = replace(
                rules,
                **{
                    DECLARABLE_TYPES[dtype]: (
                        *getattr(rules, DECLARABLE_TYPES[dtype]),
                        name,
                    )
                },
            )
        return rules

    def parsed(self, name: str) -> Column:
        """Return the parsed value of one of the :attr:`columns`, or null if it cannot be parsed."""
        return self._parsers[name]

    def fails(self, name: str) -> Column:
        """Check whether the column is non-blank but cannot be parsed. The result is never null."""
        return self.parsed(name).isNull() & is_filled(F.col(quoted(name)))

    def cast(self, df: DataFrame) -> DataFrame:
        """Cast the configured columns, keeping all rows and replacing unparseable values with null."""
        return df.withColumns(
            {name: self.parsed(name) for name in self._raw_columns(df)}
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``bad_columns``, the names of the columns that fail to parse, leaving the raw values unchanged."""
        failures = {name: self.fails(name) for name in self._raw_columns(df)}
        return df.withColumn(BAD_COLUMNS, concat_matching_names(failures))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the tagged rows with at least one parse failure. A row with several failures appears once."""
        return self.tag(df).filter(F.col(BAD_COLUMNS) != "")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows with no parse failures, leaving the raw values unchanged."""
        return self.tag(df).filter(F.col(BAD_COLUMNS) == "").drop(BAD_COLUMNS)

    @cached_property
    def _parsers(self) -> dict[str, Column]:
        dates = {
            name: parse_date(F.col(quoted(name)), self.date_format)
            for name in self.dates
        }
        amounts = {
            name: parse_amount(F.col(quoted(name)), self.amount_type)
            for name in self.amounts
        }
        return (
            dates
            | amounts
            | {name: parse_integer(F.col(quoted(name))) for name in self.integers}
        )

    def _raw_columns(self, df: DataFrame) -> list[str]:
        column_types = dict(df.dtypes)
        return [name for name in self.columns if column_types.get(name) == "string"]


SALE_RULES = CastRules()
