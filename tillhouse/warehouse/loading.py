"""Table load strategies: idempotent append and upsert by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, LINE_KEY, ROW_KEY
from tillhouse.operators.bloom import BroadcastKeyFilter, split_by_keys
from tillhouse.operators.by_day import (
    is_clustered_by_day,
    has_balanced_partitions,
    count_rows_per_day,
    get_new_rows_by_day,
)
from tillhouse.operators.increment import first_per_key, anti_join, count_unmatched_keys
from tillhouse.session import scoped_settings
from tillhouse.storage.manifest import Manifest
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import WRITE_SETTINGS, Derivation, Table

BUCKETS = 32
_BUCKET_PREFIX = "bucket_of_"
# Below this row count, shuffling is faster than running extra jobs to check whether it can be skipped.
LARGE_LOAD_ROWS = 100_000


def append_new_rows(
    table: Table,
    keyed_df: DataFrame,
    batch_no: int | None,
    source_version: int = 0,
    derive: Derivation | None = None,
    key: Column | None = None,
    few_repeats: bool = False,
) -> Manifest:
    """Append one row for each key not yet in ``table``, which makes loads idempotent.

    Deduplication and the lookup of existing keys share one shuffle on the row key, which is a hash and so
    cannot be skewed. A row's key determines its order date, so only the key column of the batch's
    partitions is read.

    Args:
        keyed_df: Rows with key and partition columns; may contain duplicates. Among rows that differ only in
            ``file_path``, the one with the minimum path is kept.
        derive: Adds derived columns; see :meth:`Table.append`.
        key: Row key expression, for rows with day partition columns. Unless the table is partitioned by other
            columns, the whole load then needs a single shuffle; see :func:`get_new_rows_by_day`.
        few_repeats: Hint that most keys are new and unique. If a large batch is already clustered by day, or the
            table is unpartitioned, those rows are written directly and only the rest are shuffled. The result is
            the same. The key must include any :data:`LINE_KEY` columns present in the rows.
    """
    if key is not None and set(table.manifest().partition_by) <= set(
        DAY_PARTITION_COLUMNS
    ):
        with scoped_settings(keyed_df.sparkSession, WRITE_SETTINGS):
            return _append_by_day(
                table, keyed_df, key, batch_no, source_version, derive, few_repeats
            )

    new_df = first_per_key(
        keyed_df,
        [ROW_KEY],
        ["file_path" if "file_path" in keyed_df.columns else ROW_KEY],
    )
    if table.exists():
        partitions = (
            table.partitions_of(keyed_df) if table.recover().partition_by else None
        )
        if partitions == []:
            return table.skip(batch_no, source_version)
        new_df = anti_join(new_df, table.read(partitions))
    return table.append(new_df, batch_no, source_version, derive)


def _append_by_day(
    table: Table,
    keyed_df: DataFrame,
    key: Column,
    batch_no: int | None,
    source_version: int,
    derive: Derivation | None,
    few_repeats: bool,
) -> Manifest:
    """Append new rows by day. A retried large batch is compared by key first, as it is often fully written already."""
    rows_per_day = count_rows_per_day(keyed_df)
    existing_df = None
    possible_matches = None
    row_count = sum(rows_per_day.values())
    is_large = row_count >= LARGE_LOAD_ROWS
    if table.exists():
        manifest = table.recover()
        if not rows_per_day:
            return table.skip(batch_no, source_version)
        column_indices = [
            DAY_PARTITION_COLUMNS.index(name) for name in manifest.partition_by
        ]
        partitions = (
            {
                "/".join(day.split("/")[i] for i in column_indices)
                for day in rows_per_day
            }
            if column_indices
            else None
        )
        existing_df = table.read(partitions)
        possible_matches, _ = split_by_keys(existing_df, keyed_df, [ROW_KEY], row_count)
        if (
            is_large
            and manifest.batch_no == batch_no
            and not count_unmatched_keys(keyed_df, possible_matches)[0]
        ):
            return table.skip(batch_no, source_version)
    elif is_large:
        schema = (derive(keyed_df) if derive else keyed_df).schema
        recovered_manifest = table.finish_first_run(
            schema,
            batch_no,
            source_version,
            is_whole=lambda written_df: not any(
                count_unmatched_keys(keyed_df, written_df)
            ),
        )
        if recovered_manifest:
            return recovered_manifest
    is_partitioned = bool(table.manifest().partition_by)
    if (
        few_repeats
        and is_large
        and (
            is_clustered_by_day(keyed_df, rows_per_day)
            if is_partitioned
            else has_balanced_partitions(keyed_df)
        )
    ):
        with scratch_tables(table.spark, "load", WRITE_SETTINGS) as checkpoint:
            key_hash = _dedup_hash(keyed_df, existing_df)
            key_filter = BroadcastKeyFilter.of_contested(
                keyed_df, existing_df, key_hash, checkpoint
            )
            conflicts_df, inserts_df = key_filter.split(keyed_df, key_hash)
            existing_conflicts_df = (
                None
                if existing_df is None
                else key_filter.split(existing_df, key_hash)[0]
            )
            new_df = get_new_rows_by_day(
                conflicts_df,
                key,
                count_rows_per_day(conflicts_df),
                existing_conflicts_df,
            ).unionByName(inserts_df)
            return table.append(new_df, batch_no, source_version, derive, arranged=True)
    return table.append(
        get_new_rows_by_day(keyed_df, key, rows_per_day, possible_matches),
        batch_no,
        source_version,
        derive,
        arranged=True,
    )


def _dedup_hash(keyed_df: DataFrame, existing_df: DataFrame | None) -> Column:
    """Return a hash that is equal for all rows with the same key.

    Uses the line key where possible, to avoid reading and hashing every field.
    """
    common_dtypes = (
        set(keyed_df.dtypes)
        if existing_df is None
        else set(keyed_df.dtypes) & set(existing_df.dtypes)
    )
    return (
        F.xxhash64(*LINE_KEY)
        if all((name, "string") in common_dtypes for name in LINE_KEY)
        else F.xxhash64(ROW_KEY)
    )


def load_incremental(
    table: Table,
    source: Table,
    load: Callable[[DataFrame, int, int], Manifest],
    batch_no: int,
) -> Manifest:
    """Call ``load`` with the rows added to ``source`` since ``table`` was last updated from it, if any.

    ``load`` also receives the batch number and the source version, which it records in the table's manifest.
    """
    processed_version = table.manifest().source_version
    source_manifest = source.manifest()
    if processed_version and processed_version >= source_manifest.data_version:
        return table.skip(batch_no, source_manifest.version)
    return load(source.read_since(processed_version), batch_no, source_manifest.version)


def bucket_partition_columns(buckets: int) -> list[str]:
    """Return the partition column of a hash-bucketed table. Its name encodes the bucket count for later runs."""
    return [f"{_BUCKET_PREFIX}{buckets}"]


def with_bucket(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Add the hash bucket of ``key`` for a table partitioned by :func:`bucket_partition_columns`."""
    (bucket_column,) = table.manifest().partition_by
    return df.withColumn(
        bucket_column,
        F.pmod(F.xxhash64(key), int(bucket_column.removeprefix(_BUCKET_PREFIX))).cast(
            "int"
        ),
    )


def merge_by_key(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    resolve_conflicts: Callable[[DataFrame], DataFrame],
    batch_no: int | None = None,
) -> Manifest:
    """Upsert rows by key, rewriting only partitions with inserted, updated or removed rows.

    Conflicts are resolved only for existing or duplicate keys, and unchanged rows trigger no rewrite. The remaining
    updates are shuffled once, for the write, and the remaining existing rows are not shuffled.

    Args:
        resolve_conflicts: Reduces the union of existing rows and updates to one row per key. If a key has only
            one row, it must be returned unchanged.
    """
    key_hash = F.xxhash64(*keys)
    existing_df = table.read() if table.exists() else None
    with scratch_tables(table.spark, "merge", WRITE_SETTINGS) as checkpoint:
        key_filter = BroadcastKeyFilter.of_contested(
            updates_df, existing_df, key_hash, checkpoint
        )
        conflicts_df, inserts_df = key_filter.split(updates_df, key_hash)
        if existing_df is None:
            return table.replace(
                resolve_conflicts(conflicts_df).unionByName(inserts_df), batch_no
            )
        conflict_keys = conflicts_df.select(*keys).distinct()
        matched_df = checkpoint(
            key_filter.split(existing_df, key_hash)[0].join(
                conflict_keys, list(keys), "left_semi"
            )
        )
        changed_df = checkpoint(
            resolve_conflicts(matched_df.unionByName(conflicts_df))
            .select(*matched_df.columns)
            .subtract(matched_df)
        )
        replaced_df = matched_df.join(changed_df, list(keys), "left_semi")
        upserts_df = changed_df.unionByName(inserts_df)
        affected_partitions = table.partitions_of(replaced_df.unionByName(upserts_df))
        if not affected_partitions:
            return table.skip(batch_no)
        possible_matches, unchanged_df = key_filter.split(
            table.read(affected_partitions), key_hash
        )
        merged_df = anti_join(possible_matches, replaced_df, keys).unionByName(
            upserts_df
        )
        return table.replace_partitions(
            merged_df, affected_partitions, batch_no, in_place=unchanged_df
        )
