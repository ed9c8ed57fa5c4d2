"""Queries on the file ledger and the folder scans it is compared with."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.parsing import is_json
from tillhouse.functions.text import top_folder
from tillhouse.operators.ledger import (
    parse_ledger_entries,
    ingest_reason,
    get_latest_per_path,
    noted,
)
from tillhouse.sources.tables import batches, read_table, split_off_last_batch
from tillhouse.storage.scratch import new_workspace
from tillhouse.storage.table import Table
from tillhouse.warehouse.bronze import update_ledger

log = logging.getLogger(__name__)


def ingest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in each scan that needed ingesting and the reason, based on the ledger as of that scan."""
    files = (
        read_table(spark, data_dir, "folder_listing").filter("NOT is_dir").distinct()
    )
    next_batch_no = F.lead("batch_no").over(
        Window.partitionBy("path").orderBy("batch_no")
    )
    entries = (
        read_table(spark, data_dir, "file_ledger")
        .distinct()
        .select(
            F.col("path").alias("noted_path"),
            F.col("batch_no").alias("noted_in"),
            next_batch_no.alias("replaced_in"),
            noted(),
        )
    )
    as_of_condition = F.expr(
        "path = noted_path AND batch_no > noted_in AND batch_no <= coalesce(replaced_in, batch_no)"
    )
    classified = files.join(entries, as_of_condition, "left").withColumn(
        "reason", ingest_reason()
    )
    return classified.filter(not_null("reason")).select(
        "batch_no", "path", "reason", "modified", "size_bytes"
    )


def ingest_backlog_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded, pending and missing files per store folder as of the latest scan."""
    _, latest_scan = split_off_last_batch(read_table(spark, data_dir, "folder_listing"))
    files = latest_scan.filter("NOT is_dir").distinct()
    entries = get_latest_per_path(read_table(spark, data_dir, "file_ledger")).select(
        "path", noted()
    )
    is_listed = F.col("batch_no").isNotNull()
    is_pending = is_listed & ingest_reason().isNotNull()
    return (
        files.join(entries, "path", "full")
        .groupBy(top_folder("path").alias("folder"))
        .agg(
            F.count_if(is_listed & ~is_pending).alias("current_files"),
            F.count_if(is_pending).alias("pending_files"),
            F.zeroifnull(F.sum(F.when(is_pending, F.col("size_bytes")))).alias(
                "pending_bytes"
            ),
            F.count_if(~is_listed).alias("missing_files"),
            F.min(F.when(is_pending, F.col("modified"))).alias("oldest_pending"),
        )
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's entries into a ledger table, and return it with one entry per path."""
    ledger = Table(spark, f"{new_workspace(spark, 'ledger')}/ledger")
    for batch_no, entries in batches(read_table(spark, data_dir, "file_ledger")):
        update_ledger(ledger, entries, batch_no)
    return ledger.read()


def ledger_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON state files into a ledger table, recording files with invalid JSON in a separate table."""
    root = new_workspace(spark, "ledger-import")
    documents = read_table(spark, data_dir, "ledger_documents")
    invalid_documents = documents.filter(~is_json(F.col("body"))).select("doc_path")
    report = Table(spark, f"{root}/unreadable_documents").replace(invalid_documents)
    if report.total_rows_written:
        log.warning(
            "%d state files are not valid JSON; see %s",
            report.total_rows_written,
            report.data_path,
        )
    ledger = Table(spark, f"{root}/ledger")
    ledger.replace(parse_ledger_entries(documents))
    return ledger.read()
