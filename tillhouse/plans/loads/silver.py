"""Silver loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import (
    DAY_PARTITION_COLUMNS,
    EXTRA_FIELDS,
    LINEAGE_COLUMNS,
    ROW_KEY,
    SALE_FIELDS,
    SILVER_FIELDS,
    quoted,
    add_missing_columns,
)
from tillhouse.operators.features import FEATURES
from tillhouse.operators.lines import dates_to_timestamps
from tillhouse.operators.quality import BAD_COLUMNS, SALE_RULES
from tillhouse.plans.loads.replay import (
    feed_records,
    replay_file_deliveries,
    create_replay_warehouse,
)
from tillhouse.sources.tables import batches, order_feed
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.silver import cast_and_key_lines

DECLARED_TYPES = {"quantity": "int", "discount": "double"}


def silver_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into bronze, build silver from it, and return silver with all its features."""
    warehouse = create_replay_warehouse(
        spark, new_workspace(spark, "silver-initial"), staging="bronze"
    )
    warehouse.bronze.store(feed_records(spark, data_dir), batch_no=1)
    warehouse.run_silver()
    return warehouse.silver.table.read().select(*SILVER_FIELDS, *FEATURES, ROW_KEY)


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver after each feed batch, and return the table with the batch number that wrote each line."""
    warehouse = create_replay_warehouse(
        spark, new_workspace(spark, "silver-incremental"), staging="bronze"
    )
    for batch_no, records in batches(feed_records(spark, data_dir)):
        warehouse.bronze.store(records, batch_no)
        warehouse.run_silver()
    return warehouse.silver.table.read().select(
        *SILVER_FIELDS, "days_to_ship", "batch_no", ROW_KEY
    )


def silver_quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the quarantine after each batch, and return its lines with the columns that failed validation."""
    warehouse = Warehouse(
        spark, new_workspace(spark, "quarantine"), layouts={"bronze": ()}
    )
    for batch_no, records in batches(feed_records(spark, data_dir)):
        warehouse.bronze.store(records, batch_no)
        warehouse.run_silver(["quarantine"])
    return warehouse.silver.quarantine.read().select(
        *SALE_FIELDS, BAD_COLUMNS, *DAY_PARTITION_COLUMNS
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with an evolving schema, and report null and non-null counts for each source column in silver.

    ``first_batch`` is the first batch that wrote a non-null value to the column. All-null columns are omitted.
    """
    root = new_workspace(spark, "schema-evolution")
    landing = f"{root}/landing"
    warehouse = create_replay_warehouse(spark, root)
    for batch_no, listing in replay_file_deliveries(spark, data_dir, landing):
        warehouse.run_bronze(landing, batch_no, listing)
        warehouse.run_silver()

    silver = warehouse.silver.table.read()
    source_columns = [
        name
        for name in silver.columns
        if name not in (ROW_KEY, *LINEAGE_COLUMNS, *FEATURES)
    ]
    non_null_counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count(quoted(name)).alias("filled")
        )
        for name in source_columns
    ]
    batch_counts = silver.groupBy("batch_no").agg(
        F.count("*").alias("rows"), F.array(*non_null_counts).alias("columns")
    )
    totals = (
        batch_counts.select("batch_no", "rows", F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.min(F.when(F.col("filled") > 0, F.col("batch_no"))).alias("first_batch"),
            F.sum("filled").alias("filled_rows"),
            F.sum(F.col("rows") - F.col("filled")).alias("null_rows"),
        )
    )
    return totals.filter("filled_rows > 0")


def silver_declared_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with ``quantity`` and ``discount`` declared as numeric, quarantining rows that fail to cast.

    Returns the silver table with the batch number that wrote each line and its count of quarantined source records.
    """
    root = new_workspace(spark, "declared-types")
    landing = f"{root}/landing"
    rules = SALE_RULES.declaring(DECLARED_TYPES)
    warehouse = Warehouse(spark, root, {"bronze": (), "quarantine": ()}, rules)
    for batch_no, listing in replay_file_deliveries(spark, data_dir, landing):
        warehouse.run_bronze(landing, batch_no, listing)
        warehouse.run_silver()

    silver = warehouse.silver.table.read()
    for name in EXTRA_FIELDS:
        silver = add_missing_columns(silver, [name], DECLARED_TYPES.get(name, "string"))
    silver = add_missing_columns(
        add_missing_columns(silver, ["sales"], rules.amount_type), SILVER_FIELDS
    )
    quarantine_counts = (
        cast_and_key_lines(warehouse.silver.quarantine.read(), rules)
        .groupBy(ROW_KEY)
        .count()
    )
    lines = silver.select(ROW_KEY, *SILVER_FIELDS, *EXTRA_FIELDS, "batch_no").join(
        quarantine_counts, ROW_KEY, "left"
    )
    return lines.withColumn("quarantined_lines", F.zeroifnull("count")).drop(
        ROW_KEY, "count"
    )


def strict_cast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed for consumers that need fully parsed rows; lines with any cast failure go only to quarantine.

    Returns the distinct typed lines, each with the number of distinct raw lines that map to it.
    """
    feed = order_feed(spark, data_dir).select(*SALE_FIELDS)
    quarantine = Table(spark, f"{new_workspace(spark, 'strict-split')}/quarantine")
    quarantine.replace(SALE_RULES.rejected(feed).distinct())
    typed_lines = SALE_RULES.cast(SALE_RULES.passed(feed).distinct())
    return dates_to_timestamps(
        typed_lines.groupBy(*SALE_FIELDS).agg(F.count("*").alias("line_count"))
    )
