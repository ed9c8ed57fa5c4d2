"""Reprocess quarantined rows with more lenient date and amount parsing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import add_missing_columns
from tillhouse.functions.parsing import is_filled, repair_amount, repair_date
from tillhouse.operators.features import day_parts
from tillhouse.operators.quality import SALE_RULES, CastRules
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.table import Table
from tillhouse.warehouse.loading import append_new_rows


def with_repairs(df: DataFrame, rules: CastRules = SALE_RULES) -> DataFrame:
    """Add ``<column>_value`` for each date and amount, and a ``released`` flag for rows with no parse failures."""
    parsed_columns = {}
    for name in rules.columns:
        repair = repair_date if name in rules.dates else repair_amount
        fallbacks = [] if name in rules.integers else [repair(F.col(name))]
        parsed_columns[f"{name}_value"] = F.coalesce(rules.parsed(name), *fallbacks)
    validity_checks = (
        F.col(f"{name}_value").isNotNull() | ~is_filled(F.col(name))
        for name in rules.columns
    )
    parsed_df = add_missing_columns(df, rules.columns).withColumns(parsed_columns)
    return parsed_df.withColumn("released", reduce(and_, validity_checks))


def replay_quarantine(
    quarantine: Table, released_table: Table, rules: CastRules = SALE_RULES
) -> Manifest:
    """Move repairable rows to ``released_table`` and return its manifest.

    Rows are appended idempotently before they are removed from the quarantine, so a failure
    between the two writes neither loses nor duplicates rows.
    """
    quarantine_manifest = quarantine.manifest()
    quarantined_df = quarantine.read()
    parsed_df = with_repairs(quarantined_df, rules)
    repaired_df = parsed_df.filter("released").withColumns(
        day_parts(F.col("order_date_value"))
    )
    released_manifest = append_new_rows(
        released_table, repaired_df, quarantine_manifest.batch_no
    )
    invalid_df = parsed_df.filter("NOT released").drop(
        *set(parsed_df.columns).difference(quarantined_df.columns)
    )
    quarantine.replace(
        invalid_df, quarantine_manifest.batch_no, quarantine_manifest.source_version
    )
    return released_manifest
