"""Silver layer: typed, deduplicated order lines with features, and a quarantine for rows that fail to parse.

A line with an unparseable date or amount stays in silver with null in that column, since it still belongs to
a real order. The quarantine keeps the raw text so that the sender can be notified or the value repaired.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import (
    METADATA_COLUMNS,
    DAY_PARTITION_COLUMNS,
    ROW_KEY,
    is_erased,
    add_missing_columns,
)
from tillhouse.functions.keys import row_key
from tillhouse.operators.by_day import count_rows_per_day, get_new_rows_by_day
from tillhouse.operators.features import day_parts, with_features
from tillhouse.operators.increment import with_row_key
from tillhouse.operators.lines import to_silver_form
from tillhouse.operators.quality import BAD_COLUMNS, SALE_RULES, CastRules
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.table import Table
from tillhouse.warehouse.loading import append_new_rows, load_incremental

SILVER_DATASETS = ("silver", "quarantine")


class Silver:
    """Loads the silver ``table`` and its ``quarantine`` from bronze."""

    def __init__(
        self, table: Table, quarantine: Table, rules: CastRules = SALE_RULES
    ) -> None:
        self.table = table
        self.quarantine = quarantine
        self.rules = rules

    def publish(self, dataset: str, bronze: Table, batch_no: int) -> Manifest:
        """Incrementally load one of the :data:`SILVER_DATASETS` from the bronze rows added since its last load.

        Each table tracks its own progress, so if a run stops between the two, the next run completes the load.
        """
        if dataset not in SILVER_DATASETS:
            raise ValueError(
                f"Unknown silver dataset {dataset!r}; choose from {', '.join(SILVER_DATASETS)}"
            )
        if dataset == "quarantine":
            return load_incremental(
                self.quarantine, bronze, self.refresh_quarantine, batch_no
            )
        return load_incremental(self.table, bronze, self.store, batch_no)

    def store(
        self, raw_df: DataFrame, batch_no: int, source_version: int = 0
    ) -> Manifest:
        """Cast the bronze rows in ``raw_df`` and append those not already in the silver table.

        Features are added last to keep them out of the row key and any shuffle.
        """

        def enrich(lines_df: DataFrame) -> DataFrame:
            return enrich_lines(lines_df, given=DAY_PARTITION_COLUMNS).withColumn(
                "batch_no", F.lit(batch_no)
            )

        keyed_df = cast_and_key_lines(raw_df, self.rules).withColumns(
            day_parts(F.col("order_date"))
        )
        key_expr = row_key(keyed_df.schema, _key_fields(keyed_df))
        return append_new_rows(
            self.table,
            keyed_df,
            batch_no,
            source_version,
            enrich,
            key_expr,
            few_repeats=True,
        )

    def refresh_quarantine(
        self, raw_df: DataFrame, batch_no: int, source_version: int = 0
    ) -> Manifest:
        """Overwrite the quarantine with its existing rows plus the rejected rows from ``raw_df``.

        Reusing the existing quarantine avoids rescanning bronze rows that were already validated. Duplicates are
        dropped in the shuffle that repartitions by day, whose task count scales with the row count.
        """
        rejected_df = self.failing(raw_df)
        if self.quarantine.exists():
            rejected_df = self.quarantine.read().unionByName(
                rejected_df, allowMissingColumns=True
            )
        deduplicated_df = get_new_rows_by_day(
            rejected_df, F.col(ROW_KEY), count_rows_per_day(rejected_df)
        )
        return self.quarantine.replace(
            deduplicated_df, batch_no, source_version, arranged=True
        )

    def extend_quarantine(self, raw_df: DataFrame, batch_no: int) -> Manifest:
        """Append rejected rows not yet quarantined. Used by streams, which write too often for a full overwrite."""
        return append_new_rows(self.quarantine, self.failing(raw_df), batch_no)

    def failing(self, raw_df: DataFrame) -> DataFrame:
        """Return the bronze rows that contain an unparseable value, in the quarantine schema."""
        return self.rules.rejected(_with_numeric_day_parts(raw_df))


def enrich_lines(lines_df: DataFrame, given: Collection[str] = ()) -> DataFrame:
    """Add features to keyed lines and convert them to the silver schema; ``given`` lists features already present."""
    return to_silver_form(with_features(lines_df, given=given))


def cast_and_key_lines(raw_df: DataFrame, rules: CastRules = SALE_RULES) -> DataFrame:
    """Cast bronze or quarantine rows and derive row keys from the typed values, so that 12.5 matches 12.50.

    Erased rows are excluded: they are already in silver, under keys that can no longer be derived from their values.
    """
    raw_df = raw_df.filter(~is_erased(raw_df))
    lines_df = add_missing_columns(
        _with_numeric_day_parts(raw_df).drop(ROW_KEY, BAD_COLUMNS),
        ["order_date", "ship_date"],
    )
    return with_row_key(rules.cast(lines_df), _key_fields(lines_df))


def _key_fields(lines_df: DataFrame) -> list[str]:
    return [
        name
        for name in lines_df.columns
        if name not in (ROW_KEY, *METADATA_COLUMNS, *DAY_PARTITION_COLUMNS)
    ]


def _with_numeric_day_parts(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {name: F.col(name).cast("int") for name in DAY_PARTITION_COLUMNS}
    )
