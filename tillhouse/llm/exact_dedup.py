"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

All aggregations and joins use narrow rows, except for the byte comparison. That step shuffles the text once by row
key, so large duplicate groups cannot cause skew, and each task emits one text per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_unique_by_row_key, row_key, text_or_empty
from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import materialize, scratch_tables

_HASH_COLUMNS = ["content_hash"]


def find_duplicate_groups(
    docs: DataFrame,
    content: Column | None = None,
    priority: Column | None = None,
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``row_key`` for each row of ``docs``.

    Texts with the same hash but different bytes form separate groups. Null and empty texts form one group. Null IDs
    sort last. Identical rows each count towards ``group_size`` and get the same ``kept`` value.

    Args:
        content: Non-null expression to deduplicate on. Defaults to the text.
        priority: The row with the lowest value is kept, with ties broken by the smallest ID.
        extra_cols: Additional output columns, computed from ``docs`` in the same scan.
    """
    content = (text_or_empty() if content is None else content).cast("binary")
    extra_cols = extra_cols or {}
    rank = F.struct(
        (F.lit(0) if priority is None else priority).alias("priority"),
        row_key().alias("row_key"),
    )
    hashed_df = docs.select(
        rank.alias("rank"),
        content.alias("content"),
        *(column.alias(name) for name, column in extra_cols.items()),
    ).withColumns(
        {"row_key": F.col("rank.row_key"), "content_hash": F.unhex(F.md5("content"))}
    )

    with scratch_tables(docs.sparkSession, "exact-dedup") as write_scratch:
        metadata_df = write_scratch(hashed_df.drop("content"))
        duplicate_hashes_df = write_scratch(
            metadata_df.groupBy(*_HASH_COLUMNS).count().filter("count > 1")
        )
        candidate_keys_df = write_scratch(
            salted_join(
                metadata_df,
                duplicate_hashes_df,
                _HASH_COLUMNS,
                "left_semi",
                key_rows=duplicate_hashes_df,
            ).select("row_key")
        )
        candidates_df = hashed_df.join(
            candidate_keys_df.hint("shuffle_hash"), "row_key", "left_semi"
        )
        content_groups_df = candidates_df.groupBy(*_HASH_COLUMNS, "content").agg(
            F.min("rank").alias("keeper"), F.count("*").alias("size")
        )
        groups_df = write_scratch(content_groups_df.drop("content"))

        collisions_df = (
            groups_df.groupBy(*_HASH_COLUMNS)
            .count()
            .filter("count > 1")
            .select(*_HASH_COLUMNS)
        )
        if collisions_df.isEmpty():
            assigned_df = salted_join(
                metadata_df,
                groups_df,
                _HASH_COLUMNS,
                "left",
                key_rows=duplicate_hashes_df,
            )
        else:
            # A colliding hash does not identify a single group, so those rows also need the content as a join key.
            by_hash_df = salted_join(
                metadata_df,
                groups_df,
                _HASH_COLUMNS,
                "left",
                key_rows=duplicate_hashes_df,
            ).join(collisions_df, _HASH_COLUMNS, "left_anti")
            by_content_df = salted_join(
                candidates_df.join(collisions_df, _HASH_COLUMNS, "left_semi"),
                content_groups_df,
                [*_HASH_COLUMNS, "content"],
            )
            assigned_df = by_hash_df.unionByName(by_content_df.drop("content"))

        canonical_key = F.coalesce("keeper.row_key", "row_key")
        return materialize(
            assigned_df.select(
                "row_key.doc_id",
                canonical_key.doc_id.alias("keep_id"),
                F.coalesce("size", F.lit(1)).alias("group_size"),
                (canonical_key == F.col("row_key")).alias("kept"),
                *extra_cols,
                "row_key",
            )
        )


def drop_duplicates(
    docs: DataFrame, content: Column | None = None, priority: Column | None = None
) -> DataFrame:
    """Keep exactly one row per ``find_duplicate_groups`` group, even for identical rows, preserving all columns."""
    return select_unique_by_row_key(
        docs, find_duplicate_groups(docs, content, priority).filter("kept")
    )
