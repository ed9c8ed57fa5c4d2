"""The file ledger, which tracks the ingested version of each file and whether its rows were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_json, parse_digits, parse_utc_time
from tillhouse.operators.increment import first_per_key

LEDGER_COLUMNS = ("path", "batch_no", "modified", "size_bytes", "data_written")


def get_latest_per_path(versions: DataFrame) -> DataFrame:
    """Return the full row with the highest batch number for each path."""
    return first_per_key(versions, ["path"], [F.desc("batch_no")])


def noted() -> Column:
    """Pack a ledger entry into the struct ``noted``, which is null for unmatched rows after a left join."""
    return F.struct("modified", "size_bytes", "data_written").alias("noted")


def file_metadata_changed(previous: Column) -> Column:
    """Check whether a listed file's modification time or size differs from the ``previous`` struct (null-safe)."""
    return ~(
        F.col("modified").eqNullSafe(previous.modified)
        & F.col("size_bytes").eqNullSafe(previous.size_bytes)
    )


def ingest_reason() -> Column:
    """Return the reason to ingest a listed file, based on its :func:`noted` entry, or null if it is up to date."""
    entry = F.col("noted")
    return (
        F.when(entry.isNull(), "new")
        .when(file_metadata_changed(entry), "changed")
        .when(~entry.data_written.eqNullSafe(True), "unwritten")
    )


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files that are new, changed or not yet written. Both inputs must have one row per path."""
    joined = listing.join(ledger.select("path", noted()), "path", "left")
    return joined.filter(ingest_reason().isNotNull()).drop("noted")


def parse_ledger_entries(documents: DataFrame) -> DataFrame:
    """Parse JSON state files (``doc_path``, ``body``) into one ledger entry per document and file.

    The file list is parsed one level at a time so that a malformed element does not affect the others. If a path
    appears more than once in a document, its last entry is used. Documents that are not valid JSON are skipped.
    """
    file_list = F.from_json("body", "bronze_files_list array<string>").bronze_files_list
    elements = documents.filter(is_json(F.col("body"))).select(
        "doc_path", F.posexplode(file_list).alias("element_no", "element")
    )
    raw_entries = elements.select(
        "doc_path",
        "element_no",
        F.posexplode(F.from_json("element", "map<string, string>")).alias(
            "key_no", "path", "text"
        ),
    )
    deduplicated = first_per_key(
        raw_entries, ["doc_path", "path"], [F.desc("element_no"), F.desc("key_no")]
    )
    entries = deduplicated.withColumn(
        "entry",
        F.from_json("text", "modified string, size_bytes string, data_written boolean"),
    )
    return entries.select(
        "doc_path",
        "path",
        parse_utc_time(F.col("entry.modified")).alias("modified"),
        parse_digits(F.col("entry.size_bytes")).alias("size_bytes"),
        F.col("entry.data_written").eqNullSafe(True).alias("data_written"),
    )
