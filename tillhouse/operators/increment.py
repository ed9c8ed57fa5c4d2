"""Key-based deduplication and change detection between incoming and stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import ROW_KEY
from tillhouse.functions.keys import hash_columns, row_key

# Broadcasting this many short keys takes about 100 MB per executor.
MAX_BROADCAST_KEYS = 2_000_000


def with_row_key(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the row key ``nk``, computed from ``columns`` (all columns by default)."""
    return df.withColumn(
        ROW_KEY, row_key(df.schema, df.columns if columns is None else columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark keeps only each task's first row per key before the shuffle, so a hot key costs one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place in key", row_number)
        .filter("`place in key` = 1")
        .drop("place in key")
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = (ROW_KEY,)
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``. Only the keys of ``right`` are read and shuffled.

    Use this to find inserts (incoming rows not yet stored) or deletes (stored rows missing from a delivery).
    """
    return left.join(right.select(*keys), list(keys), "left_anti")


def count_unmatched_keys(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """Count the row keys found only in ``left`` and only in ``right``. Only key hashes are shuffled."""
    key_hash = hash_columns([ROW_KEY]).alias("key")
    tagged_keys = left.select(key_hash, F.lit(1).alias("side")).union(
        right.select(key_hash, F.lit(2))
    )
    side_masks = tagged_keys.groupBy("key").agg(F.bit_or("side").alias("sides"))
    return tuple(
        side_masks.selectExpr("count_if(sides = 1)", "count_if(sides = 2)").first()
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` if there are few enough to broadcast.

    The broadcast semi join drops unmatched rows at the scan. Above ``broadcast_keys``, ``df`` is returned unfiltered
    and the caller's own join must drop them. ``keys_df`` should be materialized so that it is cheap to count.
    """
    if keys_df.count() > broadcast_keys:
        return df
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
