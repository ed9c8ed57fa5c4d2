"""Deduplicate wide, mostly unique rows, scaling the number of partitions with the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import quoted

# Deduplicating this many wide rows takes about 150 MB of memory.
ROWS_PER_TASK = 150_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df``, which must be cheap to count and rescan.

    A plain ``distinct`` builds a hash table for each input split and then for each shuffle partition. Repartitioning
    first makes memory use independent of the session's split size and shuffle partition count. Only heavily
    duplicated rows can skew a partition, so rows of skewed partitions are deduplicated map-side before the shuffle.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    # Spark normalises floating-point grouping keys, so partitioning by them would cause a second shuffle.
    partition_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype not in ("float", "double")
    ]
    if num_partitions <= 2 or not partition_columns:
        return df.distinct()
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    partition = F.pmod(F.hash(*partition_columns), num_partitions)
    skewed_ids = [
        row[0]
        for row in df.groupBy(partition)
        .count()
        .filter(F.col("count") > 2 * ROWS_PER_TASK)
        .collect()
    ]
    if not skewed_ids:
        return df.repartition(num_partitions, *partition_columns).distinct()
    balanced_df = df.filter(~partition.isin(skewed_ids)).repartition(
        num_partitions, *partition_columns
    )
    return balanced_df.distinct().union(
        df.filter(partition.isin(skewed_ids)).distinct()
    )
