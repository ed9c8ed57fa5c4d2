"""Read and profile the archived CSV files. Each version of a file is treated as a separate file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import (
    EXTRA_FIELDS,
    LINE_NUMBER,
    LINEAGE_COLUMNS,
    REQUIRED_FIELDS,
    SALE_FIELDS,
)
from tillhouse.functions import csv
from tillhouse.functions.keys import hash_columns
from tillhouse.functions.parsing import DECIMAL_PATTERN
from tillhouse.functions.text import top_folder
from tillhouse.operators.features import with_features
from tillhouse.sources import csv_text
from tillhouse.sources.tables import landing_files
from tillhouse.storage.scratch import materialize, new_workspace
from tillhouse.storage.table import Table
from tillhouse.warehouse.bronze import as_source_rows, source_column_names
from tillhouse.warehouse.refusals import colliding_files, report_rejected_files

FILE_KEY = ("path", "batch_no")

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ("integer", "long", "double", "string")


def csv_union_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all accepted files, aligning columns by header name.

    Rejected files are recorded in a table whose location is logged.
    """
    rejected_files = materialize(
        colliding_files(csv_text.with_header(landing_files(spark, data_dir)))
    )
    report_rejected_files(
        rejected_files, Table(spark, f"{new_workspace(spark, 'csv-union')}/refused")
    )
    return csv_text.read_columns(
        _read_files_with_headers(spark, data_dir),
        (LINE_NUMBER, *SALE_FIELDS, *EXTRA_FIELDS),
        FILE_KEY,
    )


def features_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ship mode, name and location features per record; null if the file lacks a feature's input columns."""
    has_location = F.array_contains("names", "city") & F.array_contains(
        "names", "country"
    )
    files = _read_files_with_headers(spark, data_dir).withColumn(
        "has_place", has_location
    )
    input_columns = ("ship_mode", "customer_name", "city", "country")
    features = with_features(
        csv_text.read_columns(
            files, ("order_id", *input_columns), (*FILE_KEY, "has_place")
        )
    )
    result = features.withColumn(
        "city_country", F.when(F.col("has_place"), F.col("city_country"))
    )
    return result.drop("has_place", *input_columns)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status, malformed records and missing required columns before it is loaded."""
    return audit_files(_read_files_with_headers(spark, data_dir))


def audit_files(files_with_headers: DataFrame) -> DataFrame:
    """Compute audit metrics per file. Map-side aggregation shuffles only one row per file or file split."""
    header = csv.header_fields("content")
    parsed = files_with_headers.select(
        *FILE_KEY,
        "names",
        header.alias("header"),
        csv.records("content").alias("lines"),
    )

    def check_line(line: Column) -> Column:
        # A line can only be a repeated header if it matches the header text with all quotes removed.
        matches_header_text = F.replace(line, F.lit('"')) == F.replace(
            F.col("lines")[0], F.lit('"')
        )
        is_repeated_header = F.when(
            matches_header_text, csv.fields(line) == F.col("header")
        ).otherwise(False)
        return F.struct(
            (F.size(csv.fields(line)) - F.size("header")).alias("surplus"),
            is_repeated_header.alias("repeats"),
        )

    line_checks = F.transform(F.slice("lines", 2, F.size("lines")), check_line)
    records = parsed.select(*FILE_KEY, "names", F.inline_outer(line_checks))
    column_names = F.coalesce("names", F.array())
    field_count_diff = F.col("surplus")
    status = (
        F.when(F.col("names").isNull(), "empty")
        .when(csv.names_collide("names"), "refused")
        .when(F.count(field_count_diff) == 0, "header_only")
        .otherwise("ok")
    )
    return (
        records.groupBy(*FILE_KEY, "names")
        .agg(
            status.alias("status"),
            F.size(column_names).alias("header_fields"),
            F.count(field_count_diff).alias("records"),
            F.count_if(field_count_diff < 0).alias("short_records"),
            F.count_if(field_count_diff > 0).alias("long_records"),
            F.count_if("repeats").alias("repeated_headers"),
            F.array_join(
                F.array_except(F.lit(list(REQUIRED_FIELDS)), column_names), ","
            ).alias("missing_columns"),
        )
        .drop("names")
    )


def header_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header name to its column name, and count the files where it collides with another field."""
    header = csv.header_fields("content")
    header_counts = (
        landing_files(spark, data_dir)
        .groupBy(header.alias("header"))
        .agg(F.count("*").alias("files"), F.min("batch_no").alias("first_batch"))
    )
    raw_names = header_counts.select(
        "*", F.explode(F.array_distinct("header")).alias("raw_name")
    )
    normalised = raw_names.withColumn("column_name", csv.column_name(F.col("raw_name")))
    matching_fields = F.filter(
        "header", lambda field: csv.column_name(field) == F.col("column_name")
    )
    return normalised.groupBy("raw_name", "column_name").agg(
        F.sum("files").alias("file_count"),
        F.sum(F.when(F.size(matching_fields) > 1, F.col("files")).otherwise(0)).alias(
            "colliding_files"
        ),
        F.min("first_batch").alias("first_batch"),
        (F.col("column_name") != LINE_NUMBER).alias("in_row_key"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, defaulting to ``string`` for empty columns."""
    files = csv_text.filter_valid_headers(_read_files_with_headers(spark, data_dir))
    lines = files.select(
        *FILE_KEY, "names", F.posexplode(csv.records("content")).alias("line", "record")
    )
    fields = F.slice(csv.fields(F.col("record")), 1, F.size("names"))
    cells = lines.select(
        *FILE_KEY, "names", "line", F.posexplode(fields).alias("index", "field")
    )
    # Keep the header line as a row of nulls so that columns with no values are still reported.
    values = cells.select(
        *FILE_KEY,
        F.get("names", "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        F.when(F.col("line") > 0, F.trim("field")).alias("value"),
    )
    value_types = values.withColumn("width", _narrowest_type(F.col("value")))
    widest_type_index = F.coalesce(
        F.max("width"), F.lit(INFERRED_TYPES.index("string"))
    )
    return value_types.groupBy(*FILE_KEY, "column_name", "position").agg(
        F.count("width").alias("value_count"),
        F.get(F.lit(list(INFERRED_TYPES)), widest_type_index).alias("inferred_type"),
    )


def incremental_write_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write action for each run, assuming one target table per branch folder.

    Runs with no new rows are skipped. The first run with new rows overwrites, and later ones append.
    ``append_evolve`` marks an append whose headers add a column that no earlier write registered.
    """
    files = _read_files_with_headers(spark, data_dir)
    headers = materialize(
        files.select(top_folder("path").alias("folder"), "batch_no", "names").distinct()
    )
    column_names = source_column_names(headers)
    rows = as_source_rows(
        csv_text.body_records(files, column_names, FILE_KEY), column_names
    )
    record_hash = hash_columns(
        name for name in rows.columns if name not in LINEAGE_COLUMNS
    )
    hashed_rows = rows.select(
        top_folder("file_path").alias("folder"), record_hash.alias("record"), "batch_no"
    )
    record_batches = hashed_rows.groupBy("folder", "record").agg(
        F.sort_array(F.collect_set("batch_no")).alias("batches")
    )
    counts = materialize(
        record_batches.select(
            "folder", F.posexplode("batches").alias("seen_before", "batch_no")
        )
        .groupBy("folder", "batch_no")
        .agg(
            F.count("*").alias("incoming_rows"),
            F.count_if(F.col("seen_before") == 0).alias("new_rows"),
        )
    )

    run_key = ["folder", "batch_no"]
    runs_with_new_columns = (
        csv_text.filter_valid_headers(headers)
        .join(counts.filter("new_rows > 0"), run_key, "left_semi")
        .select(*run_key, F.explode(F.array_remove("names", LINE_NUMBER)).alias("name"))
        .groupBy("folder", "name")
        .agg(F.min("batch_no").alias("batch_no"))
        .select(*run_key, F.lit(True).alias("brings_column"))
        .distinct()
    )
    runs = (
        headers.select(run_key)
        .distinct()
        .join(counts, run_key, "left")
        .join(runs_with_new_columns, run_key, "left")
        .fillna(0)
    )
    cumulative_rows = F.sum("new_rows").over(
        Window.partitionBy("folder").orderBy("batch_no")
    )
    action = (
        F.when(F.col("new_rows") == 0, "skip")
        .when(F.col("new_rows") == cumulative_rows, "overwrite")
        .when(F.col("brings_column"), "append_evolve")
        .otherwise("append")
    )
    return runs.select(*run_key, "incoming_rows", "new_rows", action.alias("action"))


def _read_files_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.with_header(
        csv_text.split_and_repartition(landing_files(spark, data_dir))
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index of the first type in :data:`INFERRED_TYPES` that fits, or null for a null or empty value."""
    is_integer = value.rlike(r"^[+-]?\d+\z")
    return F.when(
        value != "",
        F.when(~value.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("string"))
        .when(
            is_integer & value.try_cast("int").isNotNull(),
            INFERRED_TYPES.index("integer"),
        )
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            INFERRED_TYPES.index("long"),
        )
        .otherwise(INFERRED_TYPES.index("double")),
    )
