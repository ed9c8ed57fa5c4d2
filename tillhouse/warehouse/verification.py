"""Reconcile the stored tables against their manifests and against each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import ROW_KEY, is_erased, not_null, add_missing_columns
from tillhouse.storage.table import Table
from tillhouse.warehouse.gold import build_order_rows
from tillhouse.warehouse.layers import Warehouse
from tillhouse.warehouse.silver import cast_and_key_lines

_TABLE_KEYS = {"ledger": "path", "customer": "customer_id"}


def verify(warehouse: Warehouse) -> DataFrame:
    """Return one row per ``dataset`` and ``check`` with its ``faults`` count, which is 0 after a complete run.

    Only key columns are shuffled. Tables that have not been written yet are skipped.
    """
    tables = {name: table for name, table in warehouse.tables.items() if table.exists()}
    if not tables:
        raise FileNotFoundError(f"No table has been written below {warehouse.root}")
    check_results = [_check_integrity(table) for table in tables.values()]
    check_results += [
        _compare_with_expected(tables[name], expected_df)
        for name, expected_df in _expected_rows_by_table(warehouse)
        if name in tables
    ]
    return reduce(DataFrame.union, check_results)


def _expected_rows_by_table(warehouse: Warehouse) -> Iterator[tuple[str, DataFrame]]:
    """Yield each derived table's name and expected rows, recomputed from its current source data."""
    bronze = warehouse.bronze.table
    silver = warehouse.silver.table
    if bronze.exists():
        yield "silver", cast_and_key_lines(bronze.read(), warehouse.silver.rules)
    if silver.exists():
        yield "sales", build_order_rows(silver.read())
        yield "customer", add_missing_columns(silver.read(), ["customer_id"]).filter(
            not_null("customer_id")
        )


def _check_integrity(table: Table) -> DataFrame:
    per_key_df = table.read().groupBy(_key_column(table)).count()
    row_count_diff = F.abs(
        F.zeroifnull(F.sum("count")) - table.manifest().total_rows_written
    )
    checks = {
        "rows unlike manifest": row_count_diff,
        "repeated keys": F.count_if(F.col("count") > 1),
    }
    return _count_violations(table, per_key_df, checks)


def _compare_with_expected(table: Table, expected_df: DataFrame) -> DataFrame:
    key_col = _key_column(table)
    non_erased_df = table.read().filter(~is_erased(table.read()))
    tagged_keys_df = non_erased_df.select(key_col, F.lit(True).alias("stored")).union(
        expected_df.select(key_col, F.lit(False))
    )
    per_key_df = tagged_keys_df.groupBy(key_col).agg(
        F.bool_or("stored").alias("stored"), F.bool_and("stored").alias("only_stored")
    )
    checks = {
        "missing rows": F.count_if(~F.col("stored")),
        "rows without source": F.count_if("only_stored"),
    }
    return _count_violations(table, per_key_df, checks)


def _count_violations(
    table: Table, per_key_df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    counts_df = per_key_df.agg(
        F.lit(table.name).alias("dataset"),
        *(count_expr.alias(name) for name, count_expr in checks.items()),
    )
    return counts_df.unpivot("dataset", list(checks), "check", "faults")


def _key_column(table: Table) -> str:
    return _TABLE_KEYS.get(table.name, ROW_KEY)
