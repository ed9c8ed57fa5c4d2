"""Replay archived file deliveries into a warehouse, optionally injecting mid-run failures to test recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.ledger import get_latest_per_path
from tillhouse.sources.archive import restore_files
from tillhouse.sources.tables import batches, landing_files, order_feed
from tillhouse.warehouse import Warehouse


class RunStopped(Exception):
    """Raised to simulate a mid-run failure during recovery testing."""


def create_replay_warehouse(
    spark: SparkSession,
    root: str,
    staging: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> Warehouse:
    """Create a warehouse that avoids unnecessary shuffles and small files during a replay.

    Two tables are left unpartitioned because they are never queried by date: the quarantine, which holds a
    small fraction of the rows, and the ``staging`` table, which only feeds the layer being rebuilt.
    """
    unpartitioned = ["quarantine", staging] if staging else ["quarantine"]
    return Warehouse(
        spark, root, dict.fromkeys(unpartitioned, ()), on_written=on_written
    )


def replay_file_deliveries(
    spark: SparkSession, data_dir: str, landing: str
) -> Iterator[tuple[int, DataFrame]]:
    """Restore each batch's files to ``landing``, yielding the batch number and the file listing as of that batch.

    The listing comes from the archive because most storage systems cannot restore a file's modification time.
    """
    archive = landing_files(spark, data_dir)
    for batch_no, files in batches(archive):
        restore_files(files, landing)
        yield batch_no, get_latest_per_path(
            archive.drop("content").filter(archive.batch_no <= batch_no)
        )


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed in the bronze input schema: source fields, file path and batch number."""
    return order_feed(spark, data_dir).drop("landed_at")


def stop_after_writing(table_name: str) -> Callable[[str], None]:
    """Return an ``on_written`` hook that aborts the run between the data and manifest writes of ``table_name``."""

    def abort_run(written_table: str) -> None:
        if written_table == table_name:
            raise RunStopped(table_name)

    return abort_run


def stop_and_restart(
    spark: SparkSession, root: str, table_name: str, run: Callable[[Warehouse], None]
) -> None:
    """Abort ``run`` after it writes data to ``table_name``, then rerun it from persisted state only."""
    with suppress(RunStopped):
        run(
            create_replay_warehouse(
                spark, root, on_written=stop_after_writing(table_name)
            )
        )
    run(create_replay_warehouse(spark, root))
