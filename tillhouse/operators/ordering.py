"""Ordered window calculations that scale to groups of any size.

A regular window sends each group to a single task. Here rows are range-partitioned by group and sort key, which
splits a large group across consecutive partitions (slices). Windows run within each partition, and one summary
row per partition passes the required state to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.storage.scratch import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``value_columns`` from the group's preceding row, and an ``is_last`` flag.

    ``previous`` is null in a group's first row. Keys must not be null, and ``order_by`` must have no ties.
    """
    partitioned = _with_range_partition_id(df, [*keys, *order_by], slices)
    value_struct = F.struct(*value_columns)
    group_window = Window.partitionBy(*keys).orderBy("slice")
    boundaries = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.max_by(value_struct, F.struct(*order_by)).alias("slice_end"))
        .select(
            *keys,
            "slice",
            F.lag("slice_end").over(group_window).alias("before_slice"),
            F.lead("slice").over(group_window).alias("next_slice"),
        )
        .filter("before_slice IS NOT NULL OR next_slice IS NOT NULL")
    )
    local_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    # Safe to broadcast: only groups that span partitions are in ``boundaries``, at most two rows per partition.
    return partitioned.join(F.broadcast(boundaries), [*keys, "slice"], "left").select(
        *df.columns,
        F.coalesce(F.lag(value_struct).over(local_window), "before_slice").alias(
            "previous"
        ),
        F.coalesce(F.lead("slice").over(local_window), "next_slice")
        .isNull()
        .alias("is_last"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_column`` within each group, including the current row."""
    partitioned = _with_range_partition_id(df, [*keys, *order_by], slices)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.sum(value_column).alias("slice_total"))
        .select(
            *keys, "slice", F.sum("slice_total").over(offset_window).alias("offset")
        )
        .filter(not_null("offset"))
    )
    local_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: only a group continuing from the previous partition has an offset, at most one per partition.
    return partitioned.join(F.broadcast(offsets), [*keys, "slice"], "left").select(
        *df.columns,
        (F.sum(value_column).over(local_window) + F.zeroifnull("offset")).alias(
            "running_total"
        ),
    )


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[str], slices: int | None
) -> DataFrame:
    """Add the range partition ID as ``slice``. Range bounds are sampled, so materialize to keep the IDs stable."""
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))
