"""Register warehouse tables as external tables in the Spark catalog, without copying data."""

from __future__ import annotations

from tillhouse.columns import quoted, sql_text
from tillhouse.storage.table import Table
from tillhouse.warehouse.gold import Gold


def publish_gold(gold: Gold, prefix: str = "") -> dict[str, str]:
    """Register or refresh both gold tables and return the catalog name of each.

    Args:
        prefix: Prepended to ``sales`` and ``customer``, for example ``retail.`` to select a database.
    """
    return {
        table.name: register(table, prefix + table.name)
        for table in (gold.sales, gold.customer)
    }


def register(table: Table, name: str) -> str:
    """Create or update the external table ``name`` to match the current data directories of ``table``.

    New partitions are added to the catalog entry, and an unpartitioned table's location is switched atomically.
    After a schema change or partition rewrite, the entry is dropped and recreated, so it is briefly unavailable.
    """
    spark, manifest = table.spark, table.manifest()
    target = ".".join(map(quoted, name.split(".")))
    location = sql_text(manifest.data_path)
    if spark.catalog.tableExists(target):
        if spark.catalog.getTable(target).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing its entry could remove data"
            )
        details = dict(
            spark.sql(f"DESCRIBE EXTENDED {target}")
            .select("col_name", "data_type")
            .collect()
        )
        location_changed = (
            details["Location"].replace(":///", ":/") != manifest.data_path
        )
        if (
            set(spark.table(target).dtypes) != set(table.read().dtypes)
            or location_changed
            and manifest.partition_by
        ):
            spark.sql(f"DROP TABLE {target}")
        elif location_changed:
            spark.sql(f"ALTER TABLE {target} SET LOCATION {location}")

    partition_clause = (
        f"PARTITIONED BY ({', '.join(manifest.partition_by)})"
        if manifest.partition_by
        else ""
    )
    schema_ddl = manifest.schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    partition_specs = [
        f"PARTITION ({_partition_spec_sql(manifest.partition_by, partition)}) LOCATION {sql_text(path)}"
        for partition, path in table.partition_folders().items()
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    spark.catalog.refreshTable(target)
    return name


def _partition_spec_sql(columns: list[str], partition: str) -> str:
    values = (
        value if value == "null" else sql_text(value) for value in partition.split("/")
    )
    return ", ".join(f"{column} = {value}" for column, value in zip(columns, values))
