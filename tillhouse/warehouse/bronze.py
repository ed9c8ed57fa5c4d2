"""Bronze layer: every distinct record ever ingested, stored as raw text with lineage metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import (
    METADATA_COLUMNS,
    DAY_PARTITION_COLUMNS,
    LINE_NUMBER,
    LINEAGE_COLUMNS,
    ORIGINAL_KEY,
    ROW_KEY,
    SILVER_NAMES,
    add_missing_columns,
)
from tillhouse.functions import csv
from tillhouse.functions.keys import legacy_row_key, row_key, with_packed_keys
from tillhouse.operators.bloom import filter_by_keys
from tillhouse.operators.features import FEATURES, padded_day_parts
from tillhouse.operators.increment import first_per_key, with_row_key
from tillhouse.operators.ledger import LEDGER_COLUMNS, pending_files
from tillhouse.operators.quality import BAD_COLUMNS, SALE_RULES, CastRules
from tillhouse.sources import csv_text
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.landing import LandingFolder, is_marker_file
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import materialize, scratch_tables
from tillhouse.storage.table import GENERATION, WRITE_SETTINGS, Table
from tillhouse.warehouse.loading import append_new_rows
from tillhouse.warehouse.refusals import (
    colliding_files,
    with_rejection_reason,
    report_rejected_files,
)

_RESERVED_COLUMNS = {
    "",
    ROW_KEY,
    BAD_COLUMNS,
    GENERATION,
    "_metadata",
    *METADATA_COLUMNS,
    *FEATURES,
    *SILVER_NAMES.values(),
}


class Bronze:
    """Manages the bronze ``table``, the ``ledger`` of ingested files and the ``refused`` table of rejected files.

    Args:
        keep_receipts: Record in ``receipts`` every batch that delivers a line, not only the first, so that batches
            can be rolled back. Must be enabled on the initial load, and stays enabled automatically afterwards.
    """

    def __init__(
        self,
        table: Table,
        ledger: Table,
        rejected_table: Table,
        receipts: Table,
        rules: CastRules = SALE_RULES,
        keep_receipts: bool = False,
    ) -> None:
        self.table = table
        self.ledger = ledger
        self.refused = rejected_table
        self.receipts = receipts
        self.rules = rules
        self._keep_receipts = keep_receipts

    def ingest(
        self, folder: LandingFolder, batch_no: int, listing: DataFrame | None = None
    ) -> Manifest:
        """Ingest the folder's new, modified or not yet loaded files, then record them in the ledger.

        The ledger is written once, at the end. An interrupted run leaves its files pending, and reprocessing them
        appends only the missing rows. Rejected files also stay pending and are reported on every run.

        Args:
            listing: Candidate files (``path``, ``modified``, ``size_bytes``), such as an object store
                inventory. Defaults to all files in the folder except marker files.
        """
        marker_files = None
        if listing is None:
            all_files = materialize(folder.listing())
            is_marker = is_marker_file(F.col("path"))
            listing = all_files.filter(~is_marker)
            marker_files = with_rejection_reason(
                all_files.filter(is_marker), "marker names"
            )
        files = CsvFiles(folder, self._pending(listing))
        rejected_files = colliding_files(files.headers)
        report_rejected_files(
            rejected_files.union(marker_files) if marker_files else rejected_files,
            self.refused,
            batch_no,
        )
        # An initial load with no files still creates both tables, so that downstream layers can run.
        if not files.count and self.ledger.exists():
            return self.table.skip(batch_no)

        column_names = source_column_names(files.headers)
        manifest = self.store_parsed(
            as_source_rows(files.records(column_names), column_names), batch_no
        )
        status_columns = {
            "batch_no": F.lit(batch_no),
            "data_written": ~csv.names_collide("names"),
        }
        update_ledger(self.ledger, files.headers.withColumns(status_columns), batch_no)
        return manifest

    def ingest_records(
        self, records: DataFrame, listing: DataFrame, batch_no: int
    ) -> Manifest:
        """Like :meth:`ingest`, for listed files whose ``records`` are already parsed and include ``file_path``."""
        pending_df = materialize(self._pending(listing))
        pending_records = filter_by_keys(
            records, pending_df.selectExpr("path AS file_path"), ["file_path"]
        )
        manifest = self.store_parsed(pending_records, batch_no)
        update_ledger(
            self.ledger,
            pending_df.selectExpr(
                "*", f"{batch_no} AS batch_no", "true AS data_written"
            ),
            batch_no,
        )
        return manifest

    def store(self, records: DataFrame, batch_no: int) -> Manifest:
        """Append records not yet in the table, keeping the minimum ``file_path`` among duplicates.

        Args:
            records: Source columns as strings, plus ``file_path``.
        """
        return self._append(
            with_key_and_partitions(records, self.rules), record_key(records), batch_no
        )

    def store_parsed(self, records: DataFrame, batch_no: int) -> Manifest:
        """Like :meth:`store`, but materialize the records first so that expensive inputs are computed only once."""
        with scratch_tables(self.table.spark, "bronze", WRITE_SETTINGS) as checkpoint:
            return self.store(checkpoint(records), batch_no)

    def _pending(self, listing: DataFrame) -> DataFrame:
        listed_files = listing.select("path", "modified", "size_bytes")
        if not self.ledger.exists():
            return listed_files
        if not self.table.exists():
            raise FileNotFoundError(
                "The ledger names stored files, but the bronze table has no manifest"
            )
        return pending_files(listed_files, self.ledger.read())

    def _append(self, keyed_df: DataFrame, key: Column, batch_no: int) -> Manifest:
        existing_columns = self.table.manifest().schema.names
        if self._keep_receipts and existing_columns and not self.receipts.exists():
            raise ValueError("Receipts must be kept from a warehouse's first load on")
        if self._keep_receipts or self.receipts.exists():
            lines = with_packed_keys(
                keyed_df.select(ROW_KEY, *DAY_PARTITION_COLUMNS, "file_path"),
                _deduplicate_by_min_path,
            )
            self.receipts.append(
                lines.withColumn("batch_no", F.lit(batch_no)), batch_no, arranged=True
            )

        def add_metadata_columns(df: DataFrame) -> DataFrame:
            if ORIGINAL_KEY in existing_columns:
                # In a migrated table, the legacy key is computed from the columns that precede it.
                key_columns = existing_columns[: existing_columns.index(ORIGINAL_KEY)]
                df = add_missing_columns(df, key_columns).withColumn(
                    ORIGINAL_KEY, legacy_row_key(key_columns)
                )
            return df.withColumns(
                {
                    "batch_no": F.lit(batch_no),
                    "execution_datetime": F.current_timestamp(),
                }
            )

        return append_new_rows(
            self.table, keyed_df, batch_no, derive=add_metadata_columns, key=key
        )


def with_key_and_partitions(
    records: DataFrame, rules: CastRules = SALE_RULES
) -> DataFrame:
    """Add the row key and order date partition columns. Partition values are null if the date cannot be parsed."""
    keyed_df = with_row_key(*_with_key_fields(records))
    return keyed_df.withColumns(padded_day_parts(rules.parsed("order_date")))


def record_key(records: DataFrame) -> Column:
    """Return an expression for the row key added by :func:`with_key_and_partitions`.

    The key is recomputed from its fields, or read from the key column if an added column overwrote one of them.
    """
    df, key_columns = _with_key_fields(records)
    can_recompute = {ROW_KEY, *DAY_PARTITION_COLUMNS}.isdisjoint(
        name.lower() for name in key_columns
    )
    return row_key(df.schema, key_columns) if can_recompute else F.col(ROW_KEY)


def _with_key_fields(records: DataFrame) -> tuple[DataFrame, list[str]]:
    df = add_missing_columns(records.drop(LINE_NUMBER), ["order_date"])
    return df, [name for name in df.columns if name not in METADATA_COLUMNS]


def _deduplicate_by_min_path(lines: DataFrame) -> DataFrame:
    return lines.groupBy(lines.drop("file_path").columns).agg(
        F.min("file_path").alias("file_path")
    )


def source_column_names(headers: DataFrame) -> list[str]:
    """Return the source column names, excluding the exporter's line number."""
    return [
        name for name in csv_text.collect_column_names(headers) if name != LINE_NUMBER
    ]


def as_source_rows(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split CSV records into the columns that bronze stores.

    A source column with a reserved name is stored as ``source-<name>``. This cannot collide with another
    header, because hyphens in headers are normalised to underscores.
    """
    output_names = [
        f"source-{name}" if name in _RESERVED_COLUMNS else name for name in column_names
    ]
    records = records.withColumnRenamed("path", "file_path")
    return csv_text.split_records(
        records,
        output_names,
        [name for name in LINEAGE_COLUMNS if name in records.columns],
    )


def update_ledger(ledger: Table, entries: DataFrame, batch_no: int) -> Manifest:
    """Upsert ``entries`` into the ledger by path."""
    versions = entries.select(*LEDGER_COLUMNS, F.lit(0).alias("age"))
    if ledger.exists():
        versions = versions.union(ledger.read().select(*LEDGER_COLUMNS, F.lit(1)))
    return ledger.replace(
        first_per_key(versions, ["path"], ["age"]).drop("age"), batch_no
    )
