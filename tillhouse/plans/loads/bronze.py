"""Bronze loads from the branches' CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, ROW_KEY, select_documented_fields
from tillhouse.operators.ledger import get_latest_per_path
from tillhouse.plans.loads.replay import replay_file_deliveries, stop_and_restart
from tillhouse.sources.archive import restore_files
from tillhouse.sources.tables import landing_files
from tillhouse.storage.scratch import new_workspace
from tillhouse.warehouse import Warehouse


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze in one run from the latest version of each file, and return the stored table."""
    root = new_workspace(spark, "bronze-initial")
    landing = f"{root}/landing"
    archive = landing_files(spark, data_dir)
    restore_files(get_latest_per_path(archive), landing)
    warehouse = Warehouse(spark, root)
    warehouse.run_bronze(landing, listing=get_latest_per_path(archive.drop("content")))
    return select_documented_fields(
        warehouse.bronze.table.read(), *DAY_PARTITION_COLUMNS, "file_path", ROW_KEY
    )


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of files into bronze, and return the table with the batch number that wrote each record."""
    root = new_workspace(spark, "bronze-incremental")
    landing = f"{root}/landing"
    warehouse = Warehouse(spark, root)
    for batch_no, listing in replay_file_deliveries(spark, data_dir, landing):
        warehouse.run_bronze(landing, batch_no, listing)
    return select_documented_fields(
        warehouse.bronze.table.read(), "batch_no", "file_path", ROW_KEY
    )


def bronze_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between the data write and the ledger update of every bronze run, then restart the run.

    Returns the final ledger with the number of stored rows attributed to each file, which must match
    the result of uninterrupted runs.
    """
    root = new_workspace(spark, "bronze-restart")
    landing = f"{root}/landing"
    for batch_no, listing in replay_file_deliveries(spark, data_dir, landing):
        run = partial(
            Warehouse.run_bronze, landing=landing, batch_no=batch_no, listing=listing
        )
        stop_and_restart(spark, root, "bronze", run)
    bronze = Warehouse(spark, root).bronze
    rows_per_file = (
        bronze.table.read().groupBy(F.col("file_path").alias("path")).count()
    )
    return (
        bronze.ledger.read()
        .join(rows_per_file, "path", "left")
        .select(
            "path",
            "modified",
            "size_bytes",
            "data_written",
            F.zeroifnull("count").alias("stored_rows"),
        )
    )
