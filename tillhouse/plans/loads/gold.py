"""Gold loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, ORDER_FIELDS, ROW_KEY
from tillhouse.operators.order_counts import ORDER_COUNT_COLUMNS
from tillhouse.plans.loads.replay import feed_records, create_replay_warehouse
from tillhouse.sources.tables import batches
from tillhouse.storage.scratch import new_workspace
from tillhouse.warehouse.bronze import with_key_and_partitions


def gold_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into silver, publish both gold tables, and return their union."""
    warehouse = create_replay_warehouse(
        spark, new_workspace(spark, "gold-full"), staging="silver"
    )
    warehouse.silver.store(
        with_key_and_partitions(feed_records(spark, data_dir)), batch_no=1
    )
    warehouse.run_gold()
    sales = warehouse.gold.sales.read().withColumn("dataset", F.lit("sales"))
    customers = warehouse.gold.customer.read().withColumn("dataset", F.lit("customer"))
    combined = sales.unionByName(customers, allowMissingColumns=True)
    return combined.select("dataset", *ORDER_FIELDS, *ORDER_COUNT_COLUMNS, ROW_KEY)


def gold_sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the sales table after each batch, and return it with the batch number that wrote each order row."""
    sales = _publish_after_each_batch(spark, data_dir, "sales")
    return sales.select(*ORDER_FIELDS, *DAY_PARTITION_COLUMNS, "batch_no", ROW_KEY)


def gold_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer table after each batch, and return the final version."""
    return _publish_after_each_batch(spark, data_dir, "customer")


def _publish_after_each_batch(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    warehouse = create_replay_warehouse(
        spark, new_workspace(spark, f"gold-{dataset}"), staging="silver"
    )
    for batch_no, records in batches(
        with_key_and_partitions(feed_records(spark, data_dir))
    ):
        warehouse.silver.store(records, batch_no)
        warehouse.run_gold([dataset])
    return warehouse.tables[dataset].read()
