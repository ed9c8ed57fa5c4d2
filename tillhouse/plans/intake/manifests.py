"""Queries on manifest history across tables. Each table's runs are ordered by execution time, then by run id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.parsing import is_json
from tillhouse.operators.ordering import with_previous
from tillhouse.sources.tables import read_table
from tillhouse.storage.schemas import SAFE_WIDENINGS
from tillhouse.storage.scratch import materialize, new_workspace
from tillhouse.storage.table import Table

_RUN_ORDER = ("execution_time", "run_id")


def manifest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows added per successful run, flag each table's latest run, and check column counts against schemas."""
    runs = _successful_runs(spark, data_dir).filter(not_null("total_rows_written"))
    columns_match = F.col("total_columns_written") == F.array_size("fields")
    checked_runs = runs.select(
        "data_path",
        *_RUN_ORDER,
        "total_rows_written",
        columns_match.alias("columns_match"),
    )
    history = with_previous(
        checked_runs.distinct(), ["data_path"], _RUN_ORDER, ["total_rows_written"]
    )
    return history.select(
        "run_id",
        "data_path",
        "execution_time",
        (
            F.col("total_rows_written") - F.zeroifnull("previous.total_rows_written")
        ).alias("rows_added"),
        F.col("is_last").alias("is_current"),
        "columns_match",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's new columns and type changes since the table's previous run, ignoring dropped columns."""
    runs = with_previous(
        _run_schemas(spark, data_dir), ["data_path"], _RUN_ORDER, ["run_id", "fields"]
    )
    columns = runs.filter("fields != previous.fields").select(
        "run_id", "data_path", "previous", F.inline("fields")
    )
    old_position = F.array_position("previous.fields.name", F.col("name")).cast("int")
    old_type = F.get("previous.fields.type", old_position - 1)
    change = F.when(old_position == 0, "added").when(
        old_type != F.col("type"), "retyped"
    )
    report = columns.select(
        "run_id",
        F.col("name").alias("column_name"),
        "data_path",
        F.col("previous.run_id").alias("previous_run_id"),
        change.alias("change"),
        old_type.alias("old_type"),
        F.col("type").alias("new_type"),
    )
    return report.filter(not_null("change"))


def schema_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's schemas across runs, returning a compatible type or a conflict flag per column.

    Schemas of tables without conflicts are written to a registry table.
    """
    columns = materialize(merge_run_schemas(_run_schemas(spark, data_dir)))
    Table(spark, f"{new_workspace(spark, 'registry')}/schema_registry").replace(
        registry_entries(columns)
    )
    return columns.drop("first_seen")


def merge_run_schemas(run_schemas: DataFrame) -> DataFrame:
    """Aggregate per-run ``fields`` arrays into one row per table and column."""
    run_order = F.struct(*_RUN_ORDER)
    tables = run_schemas.groupBy("data_path").agg(
        F.count("*").alias("table_runs"), F.max(run_order).alias("table_last")
    )
    fields = run_schemas.select(
        "data_path", *_RUN_ORDER, F.posexplode("fields").alias("position", "field")
    )
    columns = fields.groupBy("data_path", F.col("field.name").alias("column_name")).agg(
        F.array_join(F.sort_array(F.collect_set("field.type")), ",").alias(
            "types_seen"
        ),
        (F.min("field.type") == F.max("field.type")).alias("one_type"),
        F.min(F.struct(*_RUN_ORDER, "position")).alias("first_seen"),
        F.max(run_order).alias("last_run"),
        F.count("*").alias("runs"),
        F.bool_or("field.nullable").alias("marked_nullable"),
    )
    merged_type = F.when(F.col("one_type"), F.col("types_seen"))
    for narrow_type, wide_type in SAFE_WIDENINGS.items():
        merged_type = merged_type.when(
            F.col("types_seen") == ",".join(sorted((narrow_type, wide_type))), wide_type
        )
    return columns.join(tables, "data_path").select(
        "data_path",
        "column_name",
        "types_seen",
        merged_type.alias("merged_type"),
        merged_type.isNull().alias("conflict"),
        F.col("first_seen.run_id").alias("first_run_id"),
        (F.col("last_run") == F.col("table_last")).alias("in_latest"),
        (
            F.col("marked_nullable").eqNullSafe(True)
            | (F.col("runs") < F.col("table_runs"))
        ).alias("nullable"),
        "first_seen",
    )


def registry_entries(columns: DataFrame) -> DataFrame:
    """Return the merged schema of each conflict-free table as JSON compatible with ``StructType.fromJson``."""
    field = F.struct(
        F.create_map().cast("map<string, string>").alias("metadata"),
        F.col("column_name").alias("name"),
        "nullable",
        F.col("merged_type").alias("type"),
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("first_seen", F.to_json(field).alias("json")))
    )
    tables = columns.groupBy("data_path").agg(
        sorted_fields.alias("fields"), F.bool_or("conflict").alias("conflict")
    )
    schema = F.format_string(
        '{"fields":[%s],"type":"struct"}', F.array_join("fields.json", ",")
    )
    return tables.filter("NOT conflict").select(
        "data_path", schema.alias("schema_json")
    )


def _successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs with their schema's ``fields``, which is null if the schema cannot be parsed."""
    runs = read_table(spark, data_dir, "run_manifests").filter("data_written")
    return runs.withColumn("fields", _schema_fields(F.col("schema_json")))


def _run_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _successful_runs(spark, data_dir).select("data_path", *_RUN_ORDER, "fields")
    return materialize(runs.distinct()).filter(not_null("fields"))


def _schema_fields(schema_json: Column) -> Column:
    schema = F.from_json(
        schema_json,
        "fields array<struct<name: string, type: string, nullable: boolean>>",
    )
    return F.when(is_json(schema_json), schema.fields)
