"""Feature columns that the pipeline layers derive from order lines."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, quoted
from tillhouse.functions.calendar import CALENDAR_FEATURES, calendar_features
from tillhouse.functions.measures import speed_bucket
from tillhouse.functions.text import first_name, normalize_text, last_name

FEATURES = (
    *(f"order_{name}" for name in CALENDAR_FEATURES),
    *(f"ship_{name}" for name in CALENDAR_FEATURES),
    "days_to_ship",
    "same_day_shipping",
    "is_negative_leadtime",
    "ship_speed_bucket",
    "ship_mode_norm",
    "customer_first_name",
    "customer_last_name",
    "customer_name_len",
    "city_country",
)


@dataclass(frozen=True)
class FeatureInputs:
    """Input column names for the features. Override them for DataFrames that use different names."""

    order_date: str = "order_date"
    ship_date: str = "ship_date"
    ship_mode: str = "ship_mode"
    customer_name: str = "customer_name"
    city: str = "city"
    country: str = "country"


SALE_INPUTS = FeatureInputs()


def with_features(
    lines: DataFrame, inputs: FeatureInputs = SALE_INPUTS, given: Collection[str] = ()
) -> DataFrame:
    """Add the :data:`FEATURES` whose input columns exist in ``lines``. Date columns must already be parsed.

    Args:
        given: Features already in ``lines``. They are not recomputed, so Spark retains any known sort order on them.
    """
    columns = set(lines.columns)
    derivable = (
        features
        for required, features in _features_by_inputs(inputs)
        if columns.issuperset(required)
    )
    new_columns = {
        name: column
        for features in derivable
        for name, column in features.items()
        if name not in given
    }
    return lines.withColumns(new_columns)


def day_parts(order_date: Column) -> dict[str, Column]:
    """Return the partition columns for an order date as integers."""
    return dict(
        zip(
            DAY_PARTITION_COLUMNS,
            (F.year(order_date), F.month(order_date), F.day(order_date)),
        )
    )


def padded_day_parts(order_date: Column) -> dict[str, Column]:
    """Return the partition columns for an order date as zero-padded strings, as stored in bronze."""
    iso = order_date.cast("string")
    return dict(
        zip(
            DAY_PARTITION_COLUMNS,
            (iso.substr(1, 4), iso.substr(6, 2), iso.substr(9, 2)),
        )
    )


def name_parts(name: Column | str = "customer_name") -> dict[str, Column]:
    """Split a customer name into first and last name columns."""
    return {
        "customer_first_name": first_name(name),
        "customer_last_name": last_name(name),
    }


@cache
def _features_by_inputs(
    inputs: FeatureInputs,
) -> list[tuple[list[str], dict[str, Column]]]:
    """Return (required columns, feature expressions) pairs, cached so that every load reuses the expressions."""
    order_date = F.col(quoted(inputs.order_date))
    ship_date = F.col(quoted(inputs.ship_date))
    lead_days = F.date_diff(ship_date, order_date)
    lead_time_features = {
        "days_to_ship": lead_days,
        "same_day_shipping": ship_date == order_date,
        "is_negative_leadtime": ship_date < order_date,
        "ship_speed_bucket": speed_bucket(lead_days),
    }
    name = quoted(inputs.customer_name)
    location_columns = [inputs.city, inputs.country]
    return [
        ([inputs.order_date], calendar_features(order_date, "order")),
        ([inputs.ship_date], calendar_features(ship_date, "ship")),
        ([inputs.order_date, inputs.ship_date], lead_time_features),
        (
            [inputs.ship_mode],
            {"ship_mode_norm": normalize_text(quoted(inputs.ship_mode))},
        ),
        (
            [inputs.customer_name],
            {**name_parts(name), "customer_name_len": F.char_length(name)},
        ),
        (
            location_columns,
            {"city_country": F.concat_ws(", ", *map(quoted, location_columns))},
        ),
    ]
