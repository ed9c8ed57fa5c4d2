"""Scratch storage in the shared folder set by ``spark.checkpoint.dir``, which survives executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_single_machine, scoped_settings
from tillhouse.storage.folder import Folder

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MATERIALIZE_SETTINGS = {
    # A materialized table's shuffle files are never reread, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace URI under the shared folder."""
    return f"{Folder(spark, shared_folder(spark)).uri}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(
    spark: SparkSession, prefix: str, settings: Mapping[str, str] | None = None
) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike a checkpoint, such a table has size statistics and supports column pruning. The tables are deleted on
    exit, so any result needed afterwards must be written out or passed to ``materialize`` inside the block.
    """
    table_ids = itertools.count()
    with Folder(spark, shared_folder(spark)).temporary_child(prefix) as workspace:

        def materialize_to_parquet(df: DataFrame) -> DataFrame:
            path = f"{workspace}/{next(table_ids)}"
            with scoped_settings(
                df.sparkSession, {**_MATERIALIZE_SETTINGS, **(settings or {})}
            ):
                df.write.parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)

        yield materialize_to_parquet
