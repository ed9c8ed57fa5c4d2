"""Tests for streaming jobs that fail after a write and are restarted. All test data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import collect_rows, make_sale, create_string_df
from tillhouse.columns import DAY_PARTITION_COLUMNS
from tillhouse.plans.loads.replay import stop_after_writing
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import run_available_now
from tillhouse.streaming.layers import (
    bronze_writer,
    landing_writer,
    sales_writer,
    silver_writer,
)
from tillhouse.streaming.monitors import file_changes_writer, reject_rate_writer
from tillhouse.streaming.totals import daily_sales_writer, order_counts_writer
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.loading import bucket_partition_columns
from tillhouse.warehouse.running_counts import RunningOrderCounts


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Stream two micro-batches. The second fails after writing its data to ``table_name`` and is then retried."""

    def run(make_writer, table_name, first_df, second_df):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "checkpoint")
        first_df.write.parquet(input_dir)
        stream_df = spark.readStream.schema(first_df.schema).parquet(input_dir)
        run_available_now(make_writer(stream_df, None), checkpoint_dir)
        second_df.write.parquet(input_dir, mode="append")
        with pytest.raises(StreamingQueryException, match="RunStopped"):
            run_available_now(
                make_writer(stream_df, stop_after_writing(table_name)), checkpoint_dir
            )
        run_available_now(make_writer(stream_df, None), checkpoint_dir)

    return run


def test_landing_stream_loads_bronze_with_schema_evolution(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "north").mkdir(parents=True)
    warehouse = Warehouse(spark, str(tmp_path))
    for name, content in (
        ("a b.csv", "Order ID\nO-1\n"),
        ("_c.csv", "Note,Order ID\n,O-1\nlate,O-2\n"),
    ):
        (landing_dir / "north" / name).write_text(content)
        run_available_now(
            landing_writer(warehouse, str(landing_dir)), str(tmp_path / "checkpoint")
        )
    actual = collect_rows(
        warehouse.bronze.table.read(), "order_id", "note", "file_path"
    )
    assert actual == Counter(
        [("O-1", None, "north/a b.csv"), ("O-2", "late", "north/_c.csv")]
    )


def test_bronze_writes_records_and_rejected_files_exactly_once(
    spark, tmp_path, run_with_a_stop
):
    def make_writer(files_df, on_written):
        return bronze_writer(
            files_df, Warehouse(spark, str(tmp_path), on_written=on_written).bronze
        )

    rejected_files = [
        {"path": f"twice {n}", "content": "City,city\n"} for n in range(25)
    ]
    second_df = create_string_df(
        spark, {"path": "b", "content": "Order ID\nO-1\nO-2"}, *rejected_files
    )
    run_with_a_stop(
        make_writer,
        "bronze",
        create_string_df(spark, {"path": "a", "content": "Order ID\nO-1"}),
        second_df,
    )
    bronze = Warehouse(spark, str(tmp_path)).bronze
    assert collect_rows(bronze.table.read(), "order_id", "file_path") == Counter(
        [("O-1", "a"), ("O-2", "b")]
    )
    assert collect_rows(bronze.refused.read(), "path") == Counter(
        file["path"] for file in rejected_files
    )
    assert bronze.table.manifest().total_rows_written == 2


def test_gold_sales_writes_orders_exactly_once(spark, tmp_path, run_with_a_stop):
    def make_writer(stream_df, on_written):
        return sales_writer(
            stream_df, Warehouse(spark, str(tmp_path), on_written=on_written).gold
        )

    run_with_a_stop(
        make_writer,
        "sales",
        create_string_df(spark, make_sale("O-1")),
        create_string_df(spark, make_sale("O-1"), make_sale("O-2")),
    )
    sales = Warehouse(spark, str(tmp_path)).gold.sales
    assert (
        collect_rows(sales.read(), "order_id") == Counter(["O-1", "O-2"])
        and sales.manifest().total_rows_written == 2
    )


def test_reject_rates_count_rows_exactly_once(spark, tmp_path, run_with_a_stop):
    def make_writer(stream_df, on_written):
        return reject_rate_writer(
            stream_df, Table(spark, str(tmp_path / "rates"), on_written=on_written)
        )

    batches = (
        create_string_df(spark, make_sale("O-1", sales=amount))
        for amount in ("1", "N/A")
    )
    timestamped_batches = (
        df.selectExpr("*", "timestamp_seconds(0) AS landed_at") for df in batches
    )
    run_with_a_stop(make_writer, "rates", *timestamped_batches)
    assert collect_rows(
        Table(spark, str(tmp_path / "rates")).read(), "total_rows", "bad_rows"
    ) == {(2, 1): 7}


def test_new_checkpoint_does_not_lose_orders(spark, tmp_path):
    counts = RunningOrderCounts(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    for customer_id in ("first", "second"):
        df = create_string_df(spark, make_sale("O-1", customer_id=customer_id))
        df.write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
        run_available_now(
            order_counts_writer(stream_df, counts),
            str(tmp_path / f"{customer_id} checkpoint"),
        )
    assert collect_rows(
        counts.current(), "customer_id", "qty_orders_all_time"
    ) == Counter([("first", 1), ("second", 1)])


def test_silver_and_quarantine_write_rows_exactly_once(
    spark, tmp_path, run_with_a_stop
):
    def make_writer(stream_df, on_written):
        return silver_writer(
            stream_df, Warehouse(spark, str(tmp_path), on_written=on_written).silver
        )

    duplicate_sale = make_sale("O-1", sales="N/A")
    run_with_a_stop(
        make_writer,
        "silver",
        create_string_df(spark, duplicate_sale),
        create_string_df(spark, duplicate_sale, make_sale("O-2", "soon")),
    )
    silver = Warehouse(spark, str(tmp_path)).silver
    expected = Counter([("O-1", 2018, 3, 5), ("O-2", None, None, None)])
    for table in (silver.table, silver.quarantine):
        assert (
            collect_rows(table.read(), "order_id", *DAY_PARTITION_COLUMNS) == expected
            and table.manifest().total_rows_written == 2
        )


def test_late_arriving_line_updates_daily_totals_exactly_once(
    spark, tmp_path, run_with_a_stop
):
    def make_writer(stream_df, on_written):
        state_table = Table(spark, str(tmp_path / "counted"), ["order_yyyymm"])
        return daily_sales_writer(
            stream_df,
            state_table,
            Table(spark, str(tmp_path / "totals"), on_written=on_written),
        )

    first_df = create_string_df(
        spark, make_sale("O-1", sales="1"), make_sale("O-2", "06/03/2018", sales="2")
    )
    run_with_a_stop(
        make_writer,
        "totals",
        first_df,
        create_string_df(
            spark, make_sale("O-1", sales="1.0"), make_sale("O-1", sales="4")
        ),
    )
    totals = collect_rows(
        Table(spark, str(tmp_path / "totals")).read(),
        "order_date",
        "line_count",
        "orders",
        "revenue",
    )
    assert totals == Counter(
        [(date(2018, 3, 5), 2, 1, 5.0), (date(2018, 3, 6), 1, 1, 2.0)]
    )


def test_rolling_windows_advance_for_inactive_customers(
    spark, tmp_path, run_with_a_stop
):
    def make_writer(stream_df, on_written):
        return order_counts_writer(
            stream_df, RunningOrderCounts(spark, str(tmp_path), on_written)
        )

    first_df = create_string_df(
        spark,
        make_sale("O-1", customer_id="quiet"),
        make_sale("O-2", customer_id="back"),
    )
    second_df = create_string_df(
        spark,
        make_sale("O-2", customer_id="back"),
        make_sale("O-3", "05/06/2018", customer_id="back"),
    )
    run_with_a_stop(make_writer, "customer_counts", first_df, second_df)
    counts = RunningOrderCounts(spark, str(tmp_path))
    actual = collect_rows(
        counts.customers.read(),
        "customer_id",
        "qty_orders_last_1m",
        "qty_orders_all_time",
    )
    assert actual == Counter([("quiet", 0, 1), ("back", 1, 2)])
    assert collect_rows(counts.changes.read(), "batch_no", "change") == {
        (1, "insert"): 2,
        (2, "update"): 2,
    }


def test_file_events_are_written_exactly_once(spark, tmp_path, run_with_a_stop):
    def make_writer(scans_df, on_written):
        state_table = Table(
            spark, str(tmp_path / "latest"), bucket_partition_columns(4)
        )
        return file_changes_writer(
            scans_df,
            Table(spark, str(tmp_path / "events"), on_written=on_written),
            state_table,
        )

    def create_scans_df(*entries):
        rows = [(path, batch_no, None, size, False) for path, batch_no, size in entries]
        return spark.createDataFrame(rows, SCHEMAS["folder_listing"])

    run_with_a_stop(
        make_writer,
        "events",
        create_scans_df(("a", 1, 10)),
        create_scans_df(("a", 2, 10), ("a", 3, 20), ("a", 4, 10)),
    )
    events = collect_rows(
        Table(spark, str(tmp_path / "events")).read(),
        "batch_no",
        "event",
        "previous_size_bytes",
    )
    assert events == Counter([(1, "new", None), (3, "changed", 10), (4, "changed", 20)])
