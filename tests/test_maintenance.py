"""Tests for maintenance jobs that modify stored rows. Malformed values are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.helpers import collect_rows, make_sale, create_string_df
from tillhouse.plans.loads.maintenance import partition_compaction
from tillhouse.plans.loads.replay import RunStopped, stop_after_writing
from tillhouse.storage.table import Table
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.bronze import with_key_and_partitions
from tillhouse.warehouse.compaction import compact, partition_file_stats
from tillhouse.warehouse.corrections import CurrentLines
from tillhouse.warehouse.repair import replay_quarantine
from tillhouse.warehouse.restatement import RestatedBronze


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "lines"), ["day"])
    for run in range(3):
        table.append(
            spark.range(run * 2 + 1).selectExpr(
                f"concat({run}, id) AS nk", "int(nullif(id, 0)) AS day"
            )
        )
    rows = collect_rows(table.read())
    unchanged_files = collect_rows(table.files().filter("day > 2"), "path")

    with pytest.raises(RunStopped):
        compact(
            Table(
                spark, str(tmp_path / "lines"), on_written=stop_after_writing("lines")
            )
        )
    assert collect_rows(table.read()) == rows

    manifest = compact(table)
    assert (
        collect_rows(table.read()) == rows
        and manifest.total_rows_written == rows.total()
    )
    assert collect_rows(partition_file_stats(table), "files") == {1: 5}
    assert collect_rows(table.files().filter("day > 2"), "path") == unchanged_files
    assert compact(table) == manifest


def test_compaction_report_counts_all_rows(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """SELECT year(ordered), month(ordered), day(ordered), count(*), count(DISTINCT first_batch)
        FROM (SELECT ordered, min(batch_no) AS first_batch FROM feed_rows GROUP BY line, ordered) GROUP BY ordered""",
    )
    report = partition_compaction(spark, odd_dir).collect()
    assert Counter(row[:5] for row in report) == Counter(expected)
    assert all(
        row.files_before >= row.batch_count and row.files_after == 1 for row in report
    )


def test_upsert_moves_row_across_partitions_and_ignores_stale_batch(spark, tmp_path):
    def make_batch(batch_no, *rows):
        metadata = {
            "batch_no": F.lit(batch_no),
            "landed_at": F.timestamp_seconds(F.lit(0)),
            "row_id": F.lit(1),
        }
        return create_string_df(spark, *rows).withColumns(metadata), batch_no

    first_batch = make_batch(
        1, make_sale("O-1", product_id="P", sales="1"), make_sale(None, product_id="P")
    )
    current_lines = CurrentLines(spark, str(tmp_path))
    for batch_df, batch_no in (
        first_batch,
        make_batch(2, make_sale("O-1", "05/04/2018", product_id="P")),
        first_batch,
    ):
        current_lines.merge(batch_df, batch_no)
    stored_rows = collect_rows(
        current_lines.table.read(), "order_month", "sales", "batch_no", "first_batch"
    )
    assert (
        stored_rows == {(4, None, 2, 1): 1}
        and current_lines.keyless.read().count() == 1
    )


def test_restatement_drops_empty_partitions_and_recovers_from_failure(spark, tmp_path):
    removed = make_sale("O-1", "01/03/2018")
    shared = make_sale("O-2", "02/03/2018")
    retained = make_sale("O-3", "03/03/2018")
    bronze = RestatedBronze(spark, str(tmp_path))
    bronze.apply(
        create_string_df(
            spark, removed, shared, retained, {**shared, "file_path": "b"}
        ),
        batch_no=1,
    )
    unchanged_files = collect_rows(
        bronze.lines.files().filter("order_day = '03'"), "path"
    )

    redelivered_df = create_string_df(spark, retained)
    with pytest.raises(RunStopped):
        RestatedBronze(spark, str(tmp_path), stop_after_writing("holdings")).apply(
            redelivered_df, batch_no=2
        )
    bronze.apply(redelivered_df, batch_no=2)

    stored_rows = collect_rows(
        bronze.lines.read(), "order_id", "file_count", "file_path"
    )
    assert stored_rows == Counter([("O-2", 1, "b"), ("O-3", 1, "a")])
    assert collect_rows(bronze.lines.files(), "order_day") == Counter(["02", "03"])
    assert (
        collect_rows(bronze.lines.files().filter("order_day = '03'"), "path")
        == unchanged_files
    )


def test_quarantine_replay_is_idempotent(spark, tmp_path):
    silver = Warehouse(spark, str(tmp_path)).silver
    invalid_df = create_string_df(
        spark,
        make_sale("O-1", "5/3/2018", sales="$1,200"),
        make_sale("O-2", "5/3/2018", sales="12,50"),
    )
    silver.refresh_quarantine(with_key_and_partitions(invalid_df), batch_no=1)
    released_table = Table(spark, str(tmp_path / "released"))
    assert [
        replay_quarantine(silver.quarantine, released_table).rows_added
        for _ in range(2)
    ] == [1, 0]
    assert collect_rows(
        released_table.read(), "order_id", "order_day", "sales_value"
    ) == {("O-1", 5, 1200.0): 1}
    assert collect_rows(silver.quarantine.read(), "order_id", "sales") == {
        ("O-2", "12,50"): 1
    }
