"""Migrate a legacy warehouse that uses concatenated bronze keys and stores its ledger in JSON state files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.columns import (
    DAY_PARTITION_COLUMNS,
    LINE_NUMBER,
    LINEAGE_COLUMNS,
    ORIGINAL_KEY,
    ROW_KEY,
    quoted,
)
from tillhouse.functions.parsing import is_json
from tillhouse.operators.increment import first_per_key
from tillhouse.operators.ledger import parse_ledger_entries
from tillhouse.warehouse.bronze import (
    Bronze,
    with_key_and_partitions,
    record_key,
    update_ledger,
)
from tillhouse.warehouse.loading import append_new_rows

ADOPTED_BATCH = 0


def adopt(bronze: Bronze, legacy_table_path: str, state_path: str) -> None:
    """Copy the legacy bronze rows and ledger entries into ``bronze``, so its next run loads only pending files.

    Rows get a collision-free key and keep their legacy key as ``original_nk``, which is also set on later rows. Legacy
    files are never modified, and missing or unreadable ones raise an error. An interrupted migration is safe to retry.

    Args:
        legacy_table_path: The Parquet directory of the legacy bronze table, with its key in ``nk``.
        state_path: A JSON state file, or a directory of them, with ``bronze_files_list`` and ``bronze_schema``.
    """
    if bronze.ledger.manifest().batch_no not in (None, ADOPTED_BATCH):
        raise ValueError("Only a warehouse that has not run yet can adopt another")
    spark = bronze.table.spark
    state_files_df = spark.read.text(state_path, wholetext=True)
    documents_df = state_files_df.selectExpr(
        "_metadata.file_path AS doc_path", "value AS body"
    )
    data_fields = [
        field
        for field in _widest_schema(documents_df)
        if field.name
        not in (LINE_NUMBER, ROW_KEY, *LINEAGE_COLUMNS, *DAY_PARTITION_COLUMNS)
    ]
    metadata_fields = [
        StructField(name, StringType()) for name in (ROW_KEY, "file_path")
    ]
    legacy_df = spark.read.schema(StructType(data_fields + metadata_fields)).parquet(
        legacy_table_path, ignoreCorruptFiles=False
    )
    string_columns = (F.col(quoted(field.name)).cast("string") for field in data_fields)
    records_df = legacy_df.select(
        *string_columns, F.col(ROW_KEY).alias(ORIGINAL_KEY), "file_path"
    )
    lineage = {
        "batch_no": F.lit(ADOPTED_BATCH),
        "execution_datetime": F.current_timestamp(),
    }
    keyed_df = with_key_and_partitions(records_df, bronze.rules).withColumns(lineage)
    append_new_rows(bronze.table, keyed_df, ADOPTED_BATCH, key=record_key(records_df))

    # If state files conflict, keep the latest entry per path; on ties, prefer the one that triggers re-ingestion.
    entries_df = first_per_key(
        parse_ledger_entries(documents_df),
        ["path"],
        [F.desc("modified"), "data_written", "doc_path"],
    )
    update_ledger(
        bronze.ledger,
        entries_df.withColumn("batch_no", F.lit(ADOPTED_BATCH)),
        ADOPTED_BATCH,
    )


def _widest_schema(documents_df: DataFrame) -> StructType:
    """Return the widest bronze schema in the state files. Schema evolution is additive, so it has every column."""
    schema_json = F.get_json_object("body", "$.bronze_schema")
    invalid_path_expr = F.min(F.when(~is_json(F.col("body")), F.col("doc_path")))
    invalid_path, widest_json = documents_df.agg(
        invalid_path_expr, F.max_by(schema_json, F.length(schema_json))
    ).first()
    if invalid_path or not widest_json:
        raise ValueError(
            f"{invalid_path} is not valid JSON"
            if invalid_path
            else "No state file holds the bronze schema"
        )
    return StructType.fromJson(json.loads(widest_json))
