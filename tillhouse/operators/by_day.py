"""Drop duplicate and already stored rows in the same shuffle that partitions by order day for writing.

A row's key determines its order and day, so partitioning by day co-locates all of its duplicates. Rows are counted
per day first: small days share a task, and large days are split across tasks by row key hash.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import DAY_PARTITION_COLUMNS, ROW_KEY, quoted
from tillhouse.functions.keys import with_packed_keys
from tillhouse.functions.packing import with_packed_text
from tillhouse.operators.increment import first_per_key

# Sorting this many wide rows takes about 200 MB of memory.
ROWS_PER_WRITER = 250_000
# Opening a file takes about as long as writing this many rows.
_ROWS_PER_FILE_OPEN = 1_000
# Write without a shuffle only if that yields few files per day or large files, and the average file is not too small.
MIN_ROWS_PER_FILE = 1_000
_FILES_PER_DAY = 2
_LARGE_FILE_ROWS = 50_000

_WRITER_COLUMN = "writer of row"
_STORED_KEY_COLUMN = "stored key"


def count_rows_per_day(df: DataFrame) -> dict[str, int]:
    """Count rows by day label, such as ``2018/3/5``. With one entry per calendar day, the result is safe to collect."""
    return dict(
        df.groupBy(*DAY_PARTITION_COLUMNS)
        .count()
        .select(_day_label(), "count")
        .collect()
    )


def is_clustered_by_day(df: DataFrame, rows_per_day: Mapping[str, int]) -> bool:
    """Return whether ``df`` can be written by day without a shuffle, in few files and with bounded memory."""
    row_count = sum(rows_per_day.values())
    max_files = min(
        row_count // MIN_ROWS_PER_FILE,
        _FILES_PER_DAY * len(rows_per_day) + row_count // _LARGE_FILE_ROWS,
    )
    if not rows_per_day or len(rows_per_day) > max_files:
        return False
    file_stats = (
        df.select(F.spark_partition_id().alias("task"), *DAY_PARTITION_COLUMNS)
        .groupBy("task", *DAY_PARTITION_COLUMNS)
        .count()
    )
    task_stats = file_stats.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    file_count, max_task_rows = task_stats.agg(F.sum("files"), F.max("rows")).first()
    return file_count <= max_files and max_task_rows <= 2 * ROWS_PER_WRITER


def has_balanced_partitions(df: DataFrame) -> bool:
    """Return whether every partition of ``df`` has at most twice :data:`ROWS_PER_WRITER` rows."""
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .filter(F.col("count") > 2 * ROWS_PER_WRITER)
        .isEmpty()
    )


def get_new_rows_by_day(
    incoming: DataFrame,
    key: Column,
    rows_per_day: Mapping[str, int],
    existing: DataFrame | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the smallest ``file_path`` for each key not in ``existing``, sorted by day and order ID.

    Args:
        incoming: Rows with their key and day columns. May contain duplicates.
        key: Expression for the row key. Digests do not compress, so the key is recomputed rather than shuffled.
        rows_per_day: The :func:`count_rows_per_day` of ``incoming``. Affects only partition balance, never the result.
        per: Additional columns in the deduplication key. Not supported together with ``existing``.
    """
    order_by = ["file_path" if "file_path" in incoming.columns else ROW_KEY]
    cluster_columns = [
        name
        for name in (*DAY_PARTITION_COLUMNS, "order_id")
        if name in incoming.columns
    ]
    allocations, num_writers = _allocate_writers(incoming.sparkSession, rows_per_day)

    def assign_writers(df: DataFrame, row_key: Column) -> DataFrame:
        offset = F.when(
            F.col("writers of day") > 1,
            F.pmod(F.xxhash64(row_key, *per), F.col("writers of day")),
        )
        writer_id = F.coalesce(
            F.col("first writer") + offset.otherwise(0),
            F.pmod(F.hash(*DAY_PARTITION_COLUMNS), num_writers),
        )
        joined = df.join(
            F.broadcast(allocations), _day_label() == F.col("day label"), "left"
        )
        return joined.withColumn(_WRITER_COLUMN, writer_id.cast("int")).drop(
            *allocations.columns
        )

    def repartition_by_writer(df: DataFrame) -> DataFrame:
        # Put the columns that repeat across adjacent rows first to improve shuffle compression.
        columns = map(
            quoted, dict.fromkeys([_WRITER_COLUMN, *cluster_columns, *df.columns])
        )
        return with_packed_text(
            df.select(*columns),
            lambda packed: packed.repartitionById(num_writers, F.col(_WRITER_COLUMN)),
            [_STORED_KEY_COLUMN],
        )

    df = assign_writers(incoming, key)
    if max(rows_per_day.values(), default=0) > ROWS_PER_WRITER:
        # Only a heavily duplicated row key can overload a writer. In that case, deduplicate before the shuffle.
        if (
            not df.groupBy(_WRITER_COLUMN)
            .count()
            .filter(F.col("count") > 2 * ROWS_PER_WRITER)
            .isEmpty()
        ):
            df = first_per_key(df, [ROW_KEY, *per], order_by)
    if existing is None:
        df = df.withColumn(_STORED_KEY_COLUMN, F.lit(None).cast("string"))
    else:
        cast_columns = (
            F.col(name).try_cast(incoming.schema[name].dataType)
            for name in cluster_columns
            if name in existing.columns
        )
        existing_keys = assign_writers(
            existing.select(*cast_columns, F.col(ROW_KEY).alias(_STORED_KEY_COLUMN)),
            F.col(_STORED_KEY_COLUMN),
        )
        df = df.unionByName(existing_keys, allowMissingColumns=True)

    repartitioned = with_packed_keys(
        df, repartition_by_writer, _STORED_KEY_COLUMN
    ).withColumn(ROW_KEY, F.coalesce(_STORED_KEY_COLUMN, key))
    deduplicated = first_per_key(
        repartitioned,
        [*cluster_columns, ROW_KEY, *per, _WRITER_COLUMN],
        [F.desc(_STORED_KEY_COLUMN), *order_by],
    )
    return deduplicated.filter(F.isnull(_STORED_KEY_COLUMN)).select(
        *map(quoted, incoming.columns)
    )


def _allocate_writers(
    spark: SparkSession, rows_per_day: Mapping[str, int]
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each day's first writer ID and writer count, and the total number of writers."""
    total_load = sum(rows_per_day.values()) + _ROWS_PER_FILE_OPEN * len(rows_per_day)
    cores = spark.sparkContext.defaultParallelism
    target_load = total_load / (
        cores * math.ceil((total_load + 1) / (cores * ROWS_PER_WRITER))
    )
    days = sorted(rows_per_day)
    first_writer_ids = []
    writer_counts = []
    num_writers = 0
    load = math.inf
    for day in days:
        day_writer_count = math.ceil(rows_per_day[day] / ROWS_PER_WRITER)
        if load >= target_load or load + rows_per_day[day] > ROWS_PER_WRITER:
            num_writers = num_writers + day_writer_count
            load = 0
        load += rows_per_day[day] + _ROWS_PER_FILE_OPEN
        first_writer_ids.append(num_writers - day_writer_count)
        writer_counts.append(day_writer_count)
    columns = [
        pa.array(days, pa.string()),
        pa.array(first_writer_ids, pa.int32()),
        pa.array(writer_counts, pa.int32()),
    ]
    return spark.createDataFrame(
        pa.table(columns, ["day label", "first writer", "writers of day"])
    ), max(num_writers, 1)


def _day_label() -> Column:
    return F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("null"))
            for name in DAY_PARTITION_COLUMNS
        ),
    )
