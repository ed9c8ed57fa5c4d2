"""A bronze table with restatement support: a redelivered file replaces its previous contents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS, ROW_KEY
from tillhouse.operators.bloom import BroadcastKeyFilter
from tillhouse.operators.by_day import count_rows_per_day, get_new_rows_by_day
from tillhouse.operators.increment import first_per_key, prefilter_by_keys
from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import WRITE_SETTINGS, Table
from tillhouse.warehouse.bronze import with_key_and_partitions, record_key

_MEMBERSHIP_KEY = (ROW_KEY, "file_path", *DAY_PARTITION_COLUMNS)


class RestatedBronze:
    """Maintains ``lines``, the distinct lines currently present in at least one file.

    The other two tables are append-only. ``holdings`` is a file membership change log, where ``change`` is 1 when a
    line is added to a file and -1 when it is removed. ``reach`` indexes the month partitions of ``holdings`` by file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self.lines = Table(spark, f"{root}/lines", DAY_PARTITION_COLUMNS, on_written)
        self.holdings = Table(
            spark, f"{root}/holdings", MONTH_PARTITION_COLUMNS, on_written
        )
        self.reach = Table(spark, f"{root}/reach", on_written=on_written)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Replace the contents of each ``file_path`` in ``batch_df`` with its records in this batch.

        Only day partitions with membership changes are rewritten. ``holdings`` is written last, so retrying an
        interrupted run computes the same changes. New lines from a single file and unchanged existing lines
        need no comparison and are written without an additional shuffle.
        """
        key_hash = F.xxhash64(ROW_KEY)
        with scratch_tables(
            batch_df.sparkSession, "restatement", WRITE_SETTINGS
        ) as checkpoint:
            keyed_df = with_key_and_partitions(batch_df)
            rows_per_day = count_rows_per_day(keyed_df)
            incoming_df = checkpoint(
                get_new_rows_by_day(
                    keyed_df, record_key(batch_df), rows_per_day, per=["file_path"]
                )
            )
            existing_df = (
                self.lines.read(list(rows_per_day)) if self.holdings.exists() else None
            )
            conflicts_df, inserts_df = BroadcastKeyFilter.of_contested(
                incoming_df, existing_df, key_hash, checkpoint
            ).split(incoming_df, key_hash)
            changes, additions = (
                df.select(*_MEMBERSHIP_KEY, F.lit(1).alias("change"))
                for df in (conflicts_df, inserts_df)
            )
            new_lines = inserts_df.withColumn("file_count", F.lit(1).cast("bigint"))
            if existing_df is None:
                deduplicated_lines = self.lines.balanced(
                    _active_lines(conflicts_df, changes)
                )
                self.lines.replace(
                    deduplicated_lines.unionByName(new_lines), batch_no, arranged=True
                )
            else:
                self.holdings.recover()
                index_entries = self.reach.read().join(
                    incoming_df.select("file_path").distinct(), "file_path", "left_semi"
                )
                changes = checkpoint(
                    _net_changes(
                        changes.union(self._released_by(checkpoint(index_entries)))
                    )
                )
                affected_days = self.lines.partitions_of(changes.union(additions))
                if not affected_days:
                    self.lines.skip(batch_no)
                    return
                restated_df, unchanged_df = self._restated(
                    affected_days, conflicts_df, changes
                )
                passthrough_df = unchanged_df.unionByName(
                    new_lines, allowMissingColumns=True
                )
                self.lines.replace_partitions(
                    restated_df, affected_days, batch_no, in_place=passthrough_df
                )
            self.reach.append(
                changes.union(additions)
                .groupBy("file_path", *MONTH_PARTITION_COLUMNS)
                .count(),
                batch_no,
            )
            self.holdings.append(
                self.holdings.balanced(changes).union(additions),
                batch_no,
                arranged=True,
            )

    def _released_by(self, index_entries: DataFrame) -> DataFrame:
        """Return the changes that retract all lines of the files in the given ``reach`` entries."""
        files = index_entries.groupBy("file_path").agg(F.sum("count").alias("count"))
        pruned_log = prefilter_by_keys(
            self.holdings.read(self.holdings.partitions_of(index_entries)),
            index_entries,
            "file_path",
        )
        previous_changes = salted_join(
            pruned_log, files, ["file_path"], "left_semi", key_rows=files
        )
        return previous_changes.select(*_MEMBERSHIP_KEY, -F.col("change"))

    def _restated(
        self, days: list[str], incoming_df: DataFrame, changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the lines of ``days`` into possibly changed lines, with file counts recomputed, and unchanged lines."""
        changed_keys = changes.select(ROW_KEY).distinct()
        key_hash = F.xxhash64(ROW_KEY)
        key_filter = BroadcastKeyFilter.of(changes, key_hash)
        possible_matches, unchanged_df = key_filter.split(
            self.lines.read(days), key_hash
        )
        pruned_log = self.holdings.read(self.holdings.partitions_of(changes)).filter(
            self.lines.in_partitions(days)
        )
        previous_changes, _ = key_filter.split(pruned_log, key_hash)
        memberships = _net_changes(
            previous_changes.join(changed_keys, ROW_KEY, "left_semi").unionByName(
                changes
            )
        )
        matched_df = possible_matches.join(changed_keys, ROW_KEY, "left_semi").drop(
            "file_count"
        )
        changed_df = _active_lines(
            matched_df.unionByName(incoming_df, allowMissingColumns=True), memberships
        )
        return (
            changed_df.unionByName(
                possible_matches.join(changed_keys, ROW_KEY, "left_anti"),
                allowMissingColumns=True,
            ),
            unchanged_df,
        )


def _net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_MEMBERSHIP_KEY)
        .agg(F.sum("change").cast("int").alias("change"))
        .filter("change != 0")
    )


def _active_lines(lines: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per line present in at least one file, with its file count and minimum file path."""
    file_stats = memberships.groupBy(ROW_KEY).agg(
        F.count("*").alias("file_count"), F.min("file_path").alias("file_path")
    )
    return first_per_key(lines.drop("file_path"), [ROW_KEY], [ROW_KEY]).join(
        file_stats, ROW_KEY
    )
