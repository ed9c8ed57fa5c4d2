"""Orchestrate the bronze, silver and gold layers under a single root directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, with_normalised_names
from tillhouse.operators.quality import SALE_RULES, CastRules
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.table import Table
from tillhouse.warehouse.bronze import Bronze
from tillhouse.warehouse.gold import GOLD_DATASETS, Gold
from tillhouse.warehouse.silver import SILVER_DATASETS, Silver

# Default partition columns for each table.
PARTITION_COLUMNS = {
    "bronze": DAY_PARTITION_COLUMNS,
    "ledger": (),
    "silver": DAY_PARTITION_COLUMNS,
    "quarantine": DAY_PARTITION_COLUMNS,
    "sales": DAY_PARTITION_COLUMNS,
    "customer": (),
}
DATE_PARTITIONED_TABLES = tuple(
    name for name, partition_by in PARTITION_COLUMNS.items() if partition_by
)


class Warehouse:
    """Manages ``bronze``, ``ledger``, ``silver``, ``quarantine``, ``sales`` and ``customer`` under ``root``.

    All state is persisted in the table directories, so a new process can resume any run. Exceptions always
    propagate: a failing layer aborts the run, and the next run resumes from the stored state.

    Args:
        layouts: Coarser partition columns for tables where daily partitioning would produce small files.
        rules: Date and amount formats used in the source files.
        as_of: End date of the customer order windows. Defaults to the latest order date.
        on_written: Called with a table's name after its data is written and before its manifest is committed.
        keep_receipts: Record every batch that delivers a line, so batches can be rolled back; see :class:`Bronze`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layouts: Mapping[str, Sequence[str]] | None = None,
        rules: CastRules = SALE_RULES,
        as_of: date | None = None,
        on_written: Callable[[str], None] | None = None,
        keep_receipts: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = {
            name: Table(spark, f"{root}/{name}", partition_by, on_written)
            for name, partition_by in {**PARTITION_COLUMNS, **(layouts or {})}.items()
        }
        rejected_table = Table(spark, f"{root}/refused")
        receipts = Table(spark, f"{root}/receipts", ["batch_no"], on_written)
        self.bronze = Bronze(
            self.tables["bronze"],
            self.tables["ledger"],
            rejected_table,
            receipts,
            rules,
            keep_receipts,
        )
        self.silver = Silver(self.tables["silver"], self.tables["quarantine"], rules)
        self.gold = Gold(self.tables["sales"], self.tables["customer"], as_of)

    def run(
        self,
        landing: str,
        batch_no: int | None = None,
        listing: DataFrame | None = None,
    ) -> None:
        """Ingest the landing folder and process new data through all layers."""
        self.run_bronze(landing, batch_no, listing)
        self.run_silver()
        self.run_gold()

    def run_records(self, records: DataFrame, batch_no: int | None = None) -> None:
        """Process already parsed records (string columns plus ``file_path``) through all layers."""
        self.bronze.store(with_normalised_names(records), self._batch_or_next(batch_no))
        self.run_silver()
        self.run_gold()

    def run_bronze(
        self,
        landing: str,
        batch_no: int | None = None,
        listing: DataFrame | None = None,
    ) -> None:
        """Ingest the landing folder into bronze as ``batch_no``, which defaults to the next batch number."""
        self.bronze.ingest(
            LandingFolder(self.spark, landing), self._batch_or_next(batch_no), listing
        )

    def run_silver(self, datasets: Sequence[str] = SILVER_DATASETS) -> None:
        """Update the silver and quarantine tables from bronze."""
        for dataset in datasets:
            self.silver.publish(
                dataset, self.bronze.table, self.bronze.table.manifest().batch_no
            )

    def run_gold(self, datasets: Sequence[str] = GOLD_DATASETS) -> None:
        """Update the gold tables from silver."""
        for dataset in datasets:
            self.gold.publish(
                dataset, self.silver.table, self.silver.table.manifest().batch_no
            )

    def history(self) -> DataFrame:
        """Return the manifest history of all tables."""
        return reduce(
            DataFrame.unionByName, (table.history() for table in self._written_tables())
        )

    def unneeded_files(self) -> DataFrame:
        """Return the ``dataset``, ``path`` and ``size_bytes`` of data files that no current manifest references."""
        return self._per_table(Table.unneeded_files)

    def release_files(self) -> DataFrame:
        """Delete and return the :meth:`unneeded_files` written by this instance.

        All manifests are read first, so an unreadable one raises before anything is deleted.
        """
        return self._per_table(Table.release_files)

    def _per_table(self, operation: Callable[[Table], DataFrame]) -> DataFrame:
        tables = self._written_tables(self.bronze.receipts)
        return reduce(
            DataFrame.union,
            (
                operation(table).select(F.lit(table.name).alias("dataset"), "*")
                for table in tables
            ),
        )

    def _written_tables(self, *extra_tables: Table) -> list[Table]:
        existing_tables = [
            table for table in (*self.tables.values(), *extra_tables) if table.exists()
        ]
        if not existing_tables:
            raise FileNotFoundError(f"No table has been written below {self.root}")
        return existing_tables

    def _batch_or_next(self, batch_no: int | None) -> int:
        return (
            (self.bronze.table.manifest().batch_no or 0) + 1
            if batch_no is None
            else batch_no
        )
