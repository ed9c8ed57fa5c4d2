"""Column names shared across layers, and helpers for handling source column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order line fields, in the order the stores export them.
SALE_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "postal_code",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)

# Additional fields in newer exports.
EXTRA_FIELDS = ("quantity", "discount", "sales_channel")

# Fields that silver and gold reference by name.
REQUIRED_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "sales",
)

# Source fields that are renamed in silver and downstream tables.
SILVER_NAMES = {
    "ship_date": "shipment_date",
    "ship_mode": "shipment_mode",
    "segment": "customer_segment",
}
SILVER_FIELDS = tuple(SILVER_NAMES.get(name, name) for name in SALE_FIELDS)

# Order-level fields that make up a row of the gold sales table.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "shipment_date",
    "shipment_mode",
    "city",
)

# Key fields shared by all duplicates and versions of an order line. No layer modifies or erases them.
LINE_KEY = ("order_id", "product_id")

ROW_KEY = "nk"
LINE_NUMBER = "row_id"
LINEAGE_COLUMNS = ("file_path", "batch_no", "execution_datetime")
# The row's key in a migrated legacy warehouse, and the flag for rows whose customer has been erased.
ORIGINAL_KEY = "original_nk"
ERASED = "erased"
# Metadata columns do not identify a row, so they are excluded from the row key.
METADATA_COLUMNS = (*LINEAGE_COLUMNS, ORIGINAL_KEY, ERASED)
DAY_PARTITION_COLUMNS = ("order_year", "order_month", "order_day")
MONTH_PARTITION_COLUMNS = ("order_year", "order_month")


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not in any of ``dfs``, ignoring the case of their columns."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_erased(df: DataFrame) -> Column:
    """Return a null-safe predicate for erased rows. It is always false if ``df`` has no erasure flag column."""
    return F.col(ERASED).eqNullSafe(True) if ERASED in df.columns else F.lit(False)


def with_normalised_names(df: DataFrame) -> DataFrame:
    """Normalise column names like CSV headers: lowercase, with spaces and hyphens replaced by underscores."""
    names = [name.lower().replace(" ", "_").replace("-", "_") for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def add_missing_columns(
    df: DataFrame, columns: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add any ``columns`` missing from ``df``, filled with nulls."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    return (
        df.withColumns(dict.fromkeys(missing, F.lit(None).cast(data_type)))
        if missing
        else df
    )


def select_documented_fields(bronze_df: DataFrame, *other_columns: str) -> DataFrame:
    """Select the sale and extra fields, null-filling any that are missing, followed by ``other_columns``."""
    fields = (*SALE_FIELDS, *EXTRA_FIELDS)
    return add_missing_columns(bronze_df, fields).select(*fields, *other_columns)
