"""Lookup joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import quoted, unique_column_name

ROWS_PER_TASK = 500_000
# Only this many of the most frequent keys are salted; any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Salted keys are hash-partitioned, so many small buckets spread more evenly than one per task.
_SALTS_PER_TASK = 8
MAX_BROADCAST_ROWS = 50_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Inner join to a ``lookup`` of at most ``lookup_rows`` fixed-width rows: broadcast if small, otherwise salted."""
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), list(keys))
    return salted_join(facts, lookup, keys, key_rows=key_rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    join_type: str = "inner",
    key_rows: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, salting hot keys to spread them across tasks.

    The salt is a hash of the fact row, so it is deterministic across task retries. A hot key's lookup rows are
    replicated once per salt. Identical fact rows get the same salt, so deduplicate first. Without hot keys
    this is a plain join.

    Args:
        join_type: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        key_rows: The join keys with their approximate number of fact rows as ``count``, if that is cheaper to
            obtain than counting ``facts``. It affects only load balancing, never the result.
    """
    if join_type not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {join_type} join would repeat the lookup rows of hot keys")
    key_hash = F.xxhash64(*keys)
    key_counts = facts.groupBy(*keys).count() if key_rows is None else key_rows
    hot_keys_df = key_counts.filter(F.col("count") > rows_per_task).select(
        key_hash, "count"
    )
    hot_keys = dict(hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    if not hot_keys:
        return facts.join(lookup, list(keys), join_type)

    cases = " ".join(
        f"WHEN {key}L THEN {_SALTS_PER_TASK * count // rows_per_task}"
        for key, count in hot_keys.items()
    )
    num_salts = F.expr(
        f"CASE xxhash64({', '.join(map(quoted, keys))}) {cases} ELSE 1 END"
    )
    salt_column = unique_column_name("salt", facts, lookup)
    hashable_columns = [
        quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    salted_facts = facts.withColumn(
        salt_column, F.pmod(F.hash(*hashable_columns), num_salts)
    )
    salted_lookup = lookup.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [*keys, salt_column], join_type).drop(
        salt_column
    )
