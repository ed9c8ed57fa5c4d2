"""Helpers for processing micro-batches with ``foreachBatch`` and replaying a table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.tables import batches


def foreach_batch_writer(
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, int], object],
    reread: bool = True,
) -> DataStreamWriter:
    """Return a writer that calls ``load_batch`` with each micro-batch and its number, 1-based as in batch runs.

    Args:
        reread: Whether ``load_batch`` scans its input more than once. Spark cannot prune a micro-batch's columns
            at the source, so this caches the micro-batch, letting each scan read only the columns it needs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if reread:
            batch_df.persist()
        try:
            load_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_batch)


def replay_as_stream(
    df: DataFrame, root: str, writer_factory: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Write each batch of ``df`` to an input directory under ``root`` and process it with a streaming query.

    The query stops after each batch and restarts from its checkpoint, as a scheduled job would.
    """
    input_dir = f"{root}/inbox"
    for _, batch_df in batches(df):
        batch_df.write.parquet(input_dir, mode="append")
        writer = writer_factory(
            df.sparkSession.readStream.schema(df.schema).parquet(input_dir)
        )
        run_available_now(writer, f"{root}/checkpoint")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
