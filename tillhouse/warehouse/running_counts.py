"""Incrementally maintained customer order counts, with a change log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.operators.increment import anti_join, prefilter_by_keys
from tillhouse.operators.order_counts import (
    OLDEST_DATE_COLUMNS,
    ORDER_COUNT_COLUMNS,
    order_counts,
)
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.warehouse.loading import (
    BUCKETS,
    bucket_partition_columns,
    load_incremental,
    with_bucket,
)


class RunningOrderCounts:
    """Maintains current order counts in ``customers`` and logs each batch's inserts and updates in ``changes``.

    Counts are not additive: an order may span several batches, and the rolling windows shift for all customers.
    ``orders`` therefore stores three narrow columns per order and batch. Each customer row records the oldest order
    date in each window, so affected customers can be identified without scanning the history. ``orders`` and
    ``customers`` are bucketed by customer, and only the affected buckets are read and rewritten.

    Args:
        buckets: Bucket count for new tables. Choose enough that a typical batch leaves most buckets untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_written: Callable[[str], None] | None = None,
        buckets: int = BUCKETS,
    ) -> None:
        self.orders = Table(
            spark,
            f"{root}/customer_orders",
            bucket_partition_columns(buckets),
            on_written,
        )
        self.changes = Table(
            spark, f"{root}/customer_changes", ["batch_no"], on_written
        )
        self.customers = Table(
            spark,
            f"{root}/customer_counts",
            bucket_partition_columns(buckets),
            on_written,
        )

    def current(self) -> DataFrame:
        return self.customers.read().select(
            "customer_id", "last_order_date", *ORDER_COUNT_COLUMNS
        )

    def apply(self, lines: DataFrame, batch_no: int | None = None) -> None:
        """Process one batch of typed order lines. ``batch_no`` defaults to the next batch number.

        Duplicate orders are counted once, so lines can be replayed in any later batch. The customer table is
        written last and commits the batch number; until then, a failed batch can be retried with the same number.
        """
        last_batch_no = self.customers.manifest().batch_no
        batch_no = (last_batch_no or 0) + 1 if batch_no is None else batch_no
        if last_batch_no is not None and batch_no <= last_batch_no:
            raise ValueError(
                f"Batch {batch_no} does not come after batch {last_batch_no}"
            )
        grouped_lines = lines.filter(not_null("customer_id")).groupBy(
            "customer_id", "order_id"
        )
        orders = grouped_lines.agg(F.max("order_date").alias("order_date"))
        self.orders.append(with_bucket(orders, self.orders, "customer_id"), batch_no)
        load_incremental(self.customers, self.orders, self._merge, batch_no)

    def _merge(
        self, new_orders: DataFrame, batch_no: int, source_version: int
    ) -> Manifest:
        if not self.customers.exists():
            inserts_df = materialize(self._counted(new_orders, None))
            self._publish(inserts_df.withColumn("change", F.lit("insert")), batch_no)
            return self.customers.replace(inserts_df, batch_no, source_version)

        affected_customers, window_end = self._affected(new_orders)
        buckets = self.orders.partitions_of(
            with_bucket(affected_customers, self.orders, "customer_id")
        )
        recomputed_df = self._counted(
            prefilter_by_keys(
                self.orders.read(buckets), affected_customers, "customer_id"
            ),
            window_end,
        )
        counts = F.struct(*ORDER_COUNT_COLUMNS)
        dates = F.struct("last_order_date", *OLDEST_DATE_COLUMNS)
        previous_df = self.customers.read(buckets).select(
            "customer_id", counts.alias("old_counts"), dates.alias("old_days")
        )
        change_type = F.when(F.col("old_counts").isNull(), "insert").when(
            F.col("old_counts") != counts, "update"
        )
        comparison_df = recomputed_df.join(
            previous_df, "customer_id", "left"
        ).withColumn("change", change_type)
        changed_df = materialize(
            comparison_df.filter(not_null("change") | (F.col("old_days") != dates))
        )
        self._publish(changed_df.filter(not_null("change")), batch_no)

        changed_buckets = self.customers.partitions_of(changed_df)
        existing_df = self.customers.read(changed_buckets)
        merged_df = anti_join(existing_df, changed_df, ["customer_id"]).unionByName(
            changed_df.select(*existing_df.columns)
        )
        return self.customers.replace_partitions(
            merged_df, changed_buckets, batch_no, source_version=source_version
        )

    def _affected(self, new_orders: DataFrame) -> tuple[DataFrame, date | None]:
        """Return the customers with a new order or one that expires from a window, and the new window end date."""
        existing_df = self.customers.read()
        max_date_df = (
            new_orders.select("order_date")
            .union(existing_df.select("last_order_date"))
            .agg(F.max("order_date"))
        )
        window_end = max_date_df.first()[0]
        expiry_checks = (
            F.col(name) < F.add_months(F.lit(window_end), -months)
            for name, months in OLDEST_DATE_COLUMNS.items()
        )
        customers_with_expired_orders = existing_df.filter(
            reduce(or_, expiry_checks)
        ).select("customer_id")
        return (
            materialize(
                customers_with_expired_orders.union(
                    new_orders.select("customer_id")
                ).distinct()
            ),
            window_end,
        )

    def _counted(self, orders: DataFrame, window_end: date | None) -> DataFrame:
        return with_bucket(
            order_counts(orders, window_end, oldest_days=True),
            self.customers,
            "customer_id",
        )

    def _publish(self, changed_df: DataFrame, batch_no: int) -> None:
        change_log_df = changed_df.select(
            F.lit(batch_no).alias("batch_no"),
            "customer_id",
            "change",
            *ORDER_COUNT_COLUMNS,
        )
        self.changes.replace_partitions(change_log_df, [str(batch_no)], batch_no)
