"""Gold layer: the append-only, order-level ``sales`` table and the fully refreshed ``customer`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import (
    DAY_PARTITION_COLUMNS,
    ORDER_FIELDS,
    SILVER_FIELDS,
    is_erased,
    add_missing_columns,
)
from tillhouse.functions.keys import row_key
from tillhouse.operators.increment import with_row_key
from tillhouse.operators.lines import from_silver_form
from tillhouse.operators.order_counts import repartitioned_customer_summary
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import WRITE_SETTINGS, Table
from tillhouse.warehouse.loading import append_new_rows, load_incremental

GOLD_DATASETS = ("sales", "customer")


class Gold:
    """Manages the gold ``sales`` and ``customer`` tables.

    Args:
        as_of: End date of the customer order windows. Defaults to the latest order date.
    """

    def __init__(
        self, sales: Table, customer: Table, as_of: date | None = None
    ) -> None:
        self.sales = sales
        self.customer = customer
        self._as_of = as_of

    def publish(self, dataset: str, silver: Table, batch_no: int) -> Manifest:
        """Update one of the :data:`GOLD_DATASETS` from the silver table."""
        if dataset not in GOLD_DATASETS:
            raise ValueError(
                f"Unknown gold dataset {dataset!r}; choose from {', '.join(GOLD_DATASETS)}"
            )
        if dataset == "customer":
            return self.refresh_customers(
                silver.read(), batch_no, silver.manifest().version
            )
        return load_incremental(self.sales, silver, self.store_sales, batch_no)

    def store_sales(
        self, silver_df: DataFrame, batch_no: int, source_version: int = 0
    ) -> Manifest:
        """Append order rows not yet in the table. Lines with conflicting order fields produce multiple rows."""
        orders = build_order_rows(silver_df, repeats=True).withColumn(
            "batch_no", F.lit(batch_no)
        )
        return append_new_rows(
            self.sales,
            orders,
            batch_no,
            source_version,
            key=row_key(orders.schema, ORDER_FIELDS),
        )

    def refresh_customers(
        self,
        silver_df: DataFrame,
        batch_no: int,
        source_version: int = 0,
        note: str | None = None,
    ) -> Manifest:
        """Fully refresh the customer table. Its rolling windows shift on every run, so no rows can be reused."""
        lines = from_silver_form(add_missing_columns(silver_df, SILVER_FIELDS))
        with scratch_tables(
            lines.sparkSession, "customers", WRITE_SETTINGS
        ) as checkpoint:
            customers = with_row_key(
                repartitioned_customer_summary(lines, self._as_of, checkpoint)
            )
            return self.customer.replace(customers, batch_no, source_version, note)


def build_order_rows(
    silver_df: DataFrame, *extra_columns: str, repeats: bool = False
) -> DataFrame:
    """Return distinct order-level rows from non-erased silver rows, keyed by a hash of the order fields only.

    Args:
        repeats: Keep duplicates (one row per line), which avoids a shuffle when the caller deduplicates anyway.
    """
    active_df = add_missing_columns(
        silver_df.filter(~is_erased(silver_df)), ORDER_FIELDS
    )
    orders = active_df.select(*ORDER_FIELDS, *DAY_PARTITION_COLUMNS, *extra_columns)
    return with_row_key(orders if repeats else orders.distinct(), ORDER_FIELDS)
