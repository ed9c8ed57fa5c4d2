"""Test that merged schemas deserialize as Spark schemas."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from tillhouse.plans.intake.manifests import merge_run_schemas, registry_entries

_RUNS_SCHEMA = (
    "data_path string, execution_time int, run_id int, "
    "fields array<struct<name: string, type: string, nullable: boolean>>"
)


def test_registers_only_tables_without_schema_conflicts(spark):
    runs = [
        ("widened", 1, 1, [("id", "integer", False), ('é."b"', "float", False)]),
        ("widened", 2, 2, [("note", "string", False), ("id", "long", False)]),
        ("torn", 1, 3, [("id", "integer", True)]),
        ("torn", 2, 4, [("id", "string", True)]),
    ]
    [(path, schema_json)] = registry_entries(
        merge_run_schemas(spark.createDataFrame(runs, _RUNS_SCHEMA))
    ).collect()
    expected = (
        StructType()
        .add("id", "long", False)
        .add('é."b"', "float")
        .add("note", "string")
    )
    assert (path, StructType.fromJson(json.loads(schema_json))) == ("widened", expected)
