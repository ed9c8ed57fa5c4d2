"""Verify that a single-row batch neither reads nor rewrites unrelated files by corrupting those files first."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tests.helpers import list_data_files, collect_rows, make_sale, create_string_df
from tillhouse.operators.bloom import BloomTable
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import run_available_now
from tillhouse.streaming.monitors import file_changes_writer
from tillhouse.warehouse.corrections import CurrentLines
from tillhouse.warehouse.loading import bucket_partition_columns
from tillhouse.warehouse.restatement import RestatedBronze
from tillhouse.warehouse.running_counts import RunningOrderCounts


def _corrupt_data_files(directory: Path, exclude_partition: str = "nothing") -> int:
    files = [
        path
        for path in list_data_files(directory)
        if exclude_partition not in path.parts
    ]
    for path in files:
        path.write_text("made-up damage")
    return len(files)


def test_running_counts_update_only_affected_bucket(spark, tmp_path):
    def create_lines_df(*orders):
        orders_df = spark.createDataFrame(orders, "customer_id string, order_id string")
        return orders_df.selectExpr("*", "DATE'2018-03-05' AS order_date")

    counts = RunningOrderCounts(spark, str(tmp_path), buckets=8)
    counts.apply(create_lines_df(*((f"C-{n}", "O-1") for n in range(60))))
    (bucket,) = collect_rows(
        counts.orders.read().filter("customer_id = 'C-0'"), "bucket_of_8"
    )
    assert (
        _corrupt_data_files(tmp_path / "customer_orders", f"bucket_of_8={bucket}") == 7
    )
    files_before = list_data_files(tmp_path / "customer_counts")
    counts.apply(create_lines_df(("C-0", "O-2")))
    assert len(list_data_files(tmp_path / "customer_counts") - files_before) == 1
    assert collect_rows(counts.current(), "qty_orders_all_time") == {1: 59, 2: 1}


def test_merge_rewrites_no_files_on_insert_and_one_on_update(spark, tmp_path):
    current_lines = CurrentLines(spark, str(tmp_path))
    sales = [
        make_sale(f"O-{month}", f"01/0{month}/2018", product_id="P")
        for month in range(1, 7)
    ]
    obsolete_file_counts = []
    for batch_no, rows in enumerate(
        [sales, [{**sales[0], "product_id": "Q"}], [{**sales[1], "sales": "2"}]], 1
    ):
        metadata = {
            "batch_no": F.lit(batch_no),
            "landed_at": F.timestamp_seconds(F.lit(0)),
            "row_id": F.lit(1),
        }
        current_lines.merge(
            create_string_df(spark, *rows).withColumns(metadata), batch_no
        )
        obsolete_file_counts.append(current_lines.table.unneeded_files().count())
    assert obsolete_file_counts == [0, 0, 1]


def test_redelivered_file_reads_only_affected_month_partitions(spark, tmp_path):
    bronze = RestatedBronze(spark, str(tmp_path))
    sales = [
        make_sale(f"O-{month}", f"01/0{month}/2018", file_path=f"file {month}")
        for month in range(1, 7)
    ]
    bronze.apply(create_string_df(spark, *sales), batch_no=1)
    assert (
        _corrupt_data_files(tmp_path / "holdings", "order_month=01")
        == _corrupt_data_files(tmp_path / "lines", "order_month=01")
        == 5
    )
    bronze.apply(create_string_df(spark, {**sales[0], "order_id": "other"}), batch_no=2)
    assert collect_rows(bronze.lines.read(["2018/01/01"]), "order_id") == {"other": 1}


def test_file_change_detection_does_not_read_event_history(spark, tmp_path):
    events = Table(spark, str(tmp_path / "events"))
    latest = Table(spark, str(tmp_path / "latest"), bucket_partition_columns(4))
    for batch_no, sizes in enumerate(
        [dict.fromkeys("abcdefgh", 1), {"a": 1}, {"a": 2, "b": 1}], 1
    ):
        if batch_no == 3:
            assert _corrupt_data_files(tmp_path / "events")
        listing = [(path, batch_no, None, size, False) for path, size in sizes.items()]
        spark.createDataFrame(listing, SCHEMAS["folder_listing"]).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        stream_df = spark.readStream.schema(SCHEMAS["folder_listing"]).parquet(
            str(tmp_path / "inbox")
        )
        version = events.manifest().version
        run_available_now(
            file_changes_writer(stream_df, events, latest), str(tmp_path / "checkpoint")
        )
    assert collect_rows(events.read_since(version), "path", "event") == {
        ("a", "changed"): 1
    }


def test_stored_bloom_filter_updates_incrementally_and_resizes_when_full(
    spark, tmp_path
):
    source_table = Table(spark, str(tmp_path / "rows"))
    filter_table = Table(spark, str(tmp_path / "summary"))
    value_hash = F.xxhash64("id")
    word_counts = []
    for start, end in ((0, 500), (500, 4_000), (4_000, 4_010)):
        if start == 4_000:
            assert _corrupt_data_files(tmp_path / "rows")
        source_table.append(spark.range(start, end))
        bloom_filter = BloomTable.stored(filter_table, source_table, value_hash)
        word_counts.append(bloom_filter.word_count)
    assert word_counts[0] < word_counts[1] == word_counts[2]
    probed_df = bloom_filter.probe(spark.range(8_010), value_hash, "maybe")
    hits = Counter(n < 4_010 for n in collect_rows(probed_df.filter("maybe"), "id"))
    assert hits[True] == 4_010 and hits[False] <= 80
