"""Tests for the jobs' shuffle volume and on-disk output. All orders and customers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import list_data_files, collect_rows, make_sale, create_string_df
from tillhouse.columns import SALE_FIELDS
from tillhouse.operators import by_day, distinct, order_counts
from tillhouse.operators.lines import from_silver_form, to_typed_lines
from tillhouse.plans.audits import lineage
from tillhouse.plans.customers import identity
from tillhouse.plans.loads.replay import RunStopped, stop_after_writing
from tillhouse.plans.previews import layers as previews
from tillhouse.storage.table import Table
from tillhouse.streaming.layers import stream_silver_quality_split
from tillhouse.warehouse import Warehouse, compaction, loading
from tillhouse.warehouse.bronze import with_key_and_partitions
from tillhouse.warehouse.catalog import publish_gold
from tillhouse.warehouse.corrections import CurrentLines
from tillhouse.warehouse.restatement import RestatedBronze

NUM_LINES = 2_400


class ShuffleMetrics(list):
    """The columns and row count of each recorded shuffle. ``size`` is their total uncompressed size in bytes."""

    size = 0

    def note(self, df):
        rows = df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            node_name = node.nodeName()
            if node_name == "Exchange":
                columns = set(re.findall(r"([\w ]+):", node.schema().catalogString()))
                self.append(
                    (columns, node.metrics().apply("shuffleRecordsWritten").value())
                )
                self.size += node.metrics().apply("dataSize").value()
            if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
                nodes.append(
                    node.executedPlan()
                    if node_name == "AdaptiveSparkPlan"
                    else node.plan()
                )
            children = node.children()
            nodes.extend(children.apply(n) for n in range(children.size()))
        return rows

    def rows_with(self, *names):
        return sum(
            row_count for columns, row_count in self if columns.intersection(names)
        )


@pytest.fixture
def watch(monkeypatch):
    """Return a function that starts recording shuffle metrics for all Parquet writes."""

    def start_recording():
        shuffles = ShuffleMetrics()
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer, *args, **kwargs):
            shuffles.note(writer._df)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return shuffles

    return start_recording


def _make_records(spark, start=0, end=NUM_LINES):
    """Generate sequential order lines across two dates, with four per order and customer and ten per file."""
    expressions = {
        "order_id": "concat('O-', id div 4)",
        "order_date": "concat('0', id div 4 % 2 + 1, '/03/2018')",
        "customer_id": "concat('C-', id div 4)",
        "product_id": "id",
        "product_name": "id",
        "file_path": "id div 10",
    }
    columns = (
        f"string({expressions.get(name, 'null')}) AS {name}"
        for name in (*SALE_FIELDS, "file_path")
    )
    return spark.range(start, end).selectExpr(*columns)


def _read_product_ids(table):
    return sorted(map(int, collect_rows(table.read(), "product_id").elements()))


def test_redelivered_file_does_not_shuffle_other_lines_in_its_partitions(
    spark, root, watch
):
    bronze = RestatedBronze(spark, str(root))
    bronze.apply(_make_records(spark), batch_no=1)
    shuffles = watch()
    bronze.apply(
        _make_records(spark, 1, 10).union(
            _make_records(spark, NUM_LINES, NUM_LINES + 8)
        ),
        batch_no=2,
    )
    assert _read_product_ids(bronze.lines) == list(range(1, NUM_LINES + 8))
    assert 0 < shuffles.rows_with("product_name") < 50


def test_write_stores_keys_compactly_and_leaves_no_shuffle_files(spark, root):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    before = list_shuffle_files()
    table = Table(spark, str(root), ["day"])
    df = spark.range(NUM_LINES).selectExpr(
        "if(id < 2, nullif(hex(id), '0'), sha2(hex(id), 256)) AS nk", "id % 2 AS day"
    )
    table.replace(df)
    assert list_shuffle_files() <= before
    assert collect_rows(table.read()) == collect_rows(df)
    assert sum(path.stat().st_size for path in list_data_files(root)) < 45 * NUM_LINES


def test_large_partitions_are_split_and_deduplicated_before_write(
    spark, root, watch, monkeypatch
):
    monkeypatch.setattr(by_day, "ROWS_PER_WRITER", 100)
    bronze = Warehouse(spark, str(root)).bronze
    bronze.store(_make_records(spark, 0, 300), batch_no=1)
    shuffles = watch()
    duplicates = (
        _make_records(spark, 600, 601)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(NUM_LINES))))
        .drop("copy")
    )
    bronze.store(_make_records(spark, 200, 600).union(duplicates), batch_no=2)
    assert (
        _read_product_ids(bronze.table) == list(range(601))
        and bronze.table.files().count() > 4
    )
    assert shuffles.rows_with("product_name") < 1_000


def test_reload_shuffles_only_existing_keys_that_match_the_batch(spark, root, watch):
    bronze = Warehouse(spark, str(root)).bronze
    bronze.store(_make_records(spark), batch_no=1)
    shuffles = watch()
    assert bronze.store(_make_records(spark, 0, 10), batch_no=1).rows_added == 0
    assert shuffles.rows_with("nk") == 0 and shuffles.rows_with("order_id") == 20


def _make_feed(records, batch_no=1):
    ingestion_metadata = {
        "batch_no": F.lit(batch_no),
        "landed_at": F.timestamp_seconds(F.lit(0)),
        "row_id": F.expr("1L"),
    }
    return records.withColumns(ingestion_metadata)


def test_merge_shuffles_new_lines_once_and_skips_unchanged_lines(spark, root, watch):
    current = CurrentLines(spark, str(root))
    shuffles = watch()
    current.merge(_make_feed(_make_records(spark)), 1)
    current.merge(_make_feed(_make_records(spark, NUM_LINES - 2, NUM_LINES + 3), 2), 2)
    assert collect_rows(current.table.read(), "first_batch", "batch_no") == {
        (1, 1): NUM_LINES - 2,
        (1, 2): 2,
        (2, 2): 3,
    }
    assert NUM_LINES < shuffles.rows_with("product_name") < NUM_LINES + 50


def test_filtering_records_to_pending_files_needs_no_shuffle(spark, root, watch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    listing = session.range(3).selectExpr(
        "string(id) AS path", "timestamp_seconds(0) AS modified", "id AS size_bytes"
    )
    bronze = Warehouse(session, str(root)).bronze
    shuffles = watch()
    bronze.ingest_records(_make_records(session), listing, batch_no=1)
    assert _read_product_ids(bronze.table) == list(range(30))
    assert shuffles.rows_with("product_name") == 30


def test_compaction_parallelism_scales_with_row_count(spark, root, monkeypatch):
    monkeypatch.setattr(compaction, "MEAN_ROWS_PER_TASK", 2)
    table = Table(spark, str(root), ["day"])
    for run in range(2):
        table.append(
            spark.range(8).selectExpr(f"concat({run}, id) AS nk", "int(id) AS day")
        )
    compaction.compact(table)
    file_names = Counter(
        Path(path).name for path in collect_rows(table.files(), "path")
    )
    assert (
        file_names.total() == 8
        and len(file_names) > spark.sparkContext.defaultParallelism
    )


def test_landed_records_are_shuffled_once_without_keys(spark, tmp_path, root, watch):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        "Order ID,Order Date\nO-1,01/03/2018\nO-2,02/03/2018\n"
    )
    warehouse = Warehouse(spark, str(root))
    shuffles = watch()
    warehouse.run_bronze(str(tmp_path / "landing"))
    assert collect_rows(warehouse.bronze.table.read(), "order_id") == Counter(
        ["O-1", "O-2"]
    )
    assert (shuffles.rows_with("order_id"), shuffles.rows_with("nk")) == (2, 0)


def _create_warehouse_with_bronze(spark, root, **layouts):
    warehouse = Warehouse(spark, str(root), layouts)
    warehouse.bronze.store(_make_records(spark), batch_no=1)
    return warehouse


def test_silver_shuffles_each_line_once_without_key_or_features(spark, root, watch):
    warehouse = _create_warehouse_with_bronze(spark, root)
    shuffles = watch()
    warehouse.run_silver(["silver"])
    assert _read_product_ids(warehouse.silver.table) == list(range(NUM_LINES))
    assert (
        shuffles.rows_with("product_name"),
        shuffles.rows_with("nk", "city_country"),
    ) == (NUM_LINES, 0)


def test_incremental_silver_load_deduplicates_reformatted_line_in_one_full_row_shuffle(
    spark, root, watch
):
    warehouse = _create_warehouse_with_bronze(spark, root)
    warehouse.run_silver(["silver"])
    warehouse.bronze.store(
        _make_records(spark, NUM_LINES - 1, NUM_LINES + 5).withColumn(
            "sales", F.lit(" ")
        ),
        batch_no=2,
    )
    shuffles = watch()
    warehouse.run_silver(["silver"])
    assert _read_product_ids(warehouse.silver.table) == list(range(NUM_LINES + 5))
    assert (shuffles.rows_with("order_id"), shuffles.rows_with("nk")) == (7, 0)


def test_compaction_shuffles_keys_as_bytes_and_stores_them_unchanged(
    spark, root, watch
):
    bronze = _create_warehouse_with_bronze(spark, root).bronze
    bronze.store(_make_records(spark, NUM_LINES, NUM_LINES + 8), batch_no=2)
    before = collect_rows(bronze.table.read())
    shuffles = watch()
    compaction.compact(bronze.table)
    assert (
        collect_rows(bronze.table.read()) == before
        and bronze.table.files().count() == 2
    )
    assert (
        shuffles.rows_with("bytes of nk")
        == shuffles.rows_with("product_name")
        == NUM_LINES + 8
    )


def test_gold_sales_load_uses_one_shuffle(spark, root, watch):
    warehouse = _create_warehouse_with_bronze(spark, root)
    warehouse.run_silver(["silver"])
    shuffles = watch()
    warehouse.run_gold(["sales"])
    assert warehouse.gold.sales.read().count() == NUM_LINES // 4
    assert len(shuffles) == 1 and shuffles.rows_with("nk") == 0


def test_published_sales_are_stored_compactly(spark, root):
    warehouse = Warehouse(spark, str(root))
    warehouse.run_records(_make_records(spark))
    num_orders = spark.table(publish_gold(warehouse.gold, "compact_")["sales"]).count()
    assert num_orders == NUM_LINES // 4
    assert (
        sum(path.stat().st_size for path in list_data_files(root / "sales"))
        < 60 * num_orders
    )


def _write_data_dir(records, data_dir):
    _make_feed(records).write.parquet(str(data_dir / "order_feed.parquet"))
    return str(data_dir)


def test_only_invalid_lines_are_joined_to_quarantine(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = _make_records(spark).withColumn(
        "sales", F.expr("if(product_id = '7', 'N/A', '1')")
    )
    shuffles = ShuffleMetrics()
    lines = shuffles.note(
        stream_silver_quality_split(session, _write_data_dir(records, tmp_path))
    )
    assert Counter(line.quarantined_lines for line in lines) == {0: NUM_LINES - 1, 1: 1}
    assert shuffles.rows_with("product_name") == 1


def test_bronze_preview_computes_keys_after_shuffle(spark, tmp_path):
    shuffles = ShuffleMetrics()
    records = shuffles.note(
        previews.bronze_preview(spark, _write_data_dir(_make_records(spark), tmp_path))
    )
    assert (
        len({record.nk for record in records}) == NUM_LINES
        and shuffles.rows_with("nk") == 0
    )


def test_unpartitioned_load_respects_rows_per_writer(spark, root, monkeypatch):
    monkeypatch.setattr(by_day, "ROWS_PER_WRITER", 500)
    assert _read_product_ids(
        _create_warehouse_with_bronze(spark, root, bronze=()).bronze.table
    ) == list(range(NUM_LINES))
    assert max(pq.read_metadata(path).num_rows for path in list_data_files(root)) <= 500


def test_incremental_sales_are_compared_only_with_matching_existing_orders(
    spark, root, watch
):
    warehouse = Warehouse(spark, str(root))
    warehouse.run_records(_make_records(spark, 0, NUM_LINES - 1))
    warehouse.bronze.store(
        _make_records(spark, NUM_LINES - 1, NUM_LINES + 1), batch_no=2
    )
    warehouse.run_silver(["silver"])
    shuffles = watch()
    warehouse.run_gold(["sales"])
    assert collect_rows(warehouse.gold.sales.read(), "batch_no") == {
        1: NUM_LINES // 4,
        2: 1,
    }
    assert (shuffles.rows_with("order_id"), shuffles.rows_with("nk")) == (3, 0)


def test_silver_colocates_each_order_in_one_file_for_customer_refresh(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = _create_warehouse_with_bronze(session, root, silver=())
    warehouse.run_silver(["silver"])
    order_files = (
        warehouse.silver.table.read()
        .select("order_id", "_metadata.file_name")
        .distinct()
    )
    assert (
        order_files.count() == NUM_LINES // 4
        and len(list_data_files(root / "silver")) > 1
    )


def _get_split_size_after_query(query, session, data_dir):
    query(session, data_dir)
    return session.conf.get("spark.sql.files.maxPartitionBytes")


def test_deduplication_uses_small_splits_unless_split_size_is_configured(
    spark, odd_dir
):
    session = spark.newSession()
    assert (
        _get_split_size_after_query(lineage.row_key_literal, session, odd_dir) == "8m"
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "20m")
    assert (
        _get_split_size_after_query(lineage.row_key_literal, session, odd_dir) == "20m"
    )


def test_silver_preview_uses_small_splits(spark, odd_dir):
    assert (
        _get_split_size_after_query(
            previews.silver_preview, spark.newSession(), odd_dir
        )
        == "8m"
    )


def test_candidate_pairs_exclude_same_name_accounts_that_cannot_match(spark):
    accounts = [
        make_sale(
            "O", customer_id=f"C-{n}", customer_name="Ana Brel", postal_code=str(n % 39)
        )
        for n in range(40)
    ]
    lines = to_typed_lines(create_string_df(spark, *accounts))
    assert (
        identity._candidate_pairs(
            identity._account_variants(lines), 0.5, tile=8
        ).count()
        < 5
    )
    matches = identity.probable_matches(lines)
    assert collect_rows(matches, "earlier_customer_id", "later_customer_id") == {
        ("C-0", "C-39"): 1
    }


def test_lineage_shuffles_text_only_for_duplicate_lines(spark, tmp_path):
    data_dir = _write_data_dir(
        _make_records(spark).union(_make_records(spark, 0, 3)), tmp_path
    )
    shuffles = ShuffleMetrics()
    assert [
        line.copies
        for line in shuffles.note(lineage.duplicate_row_lineage(spark, data_dir))
    ] == [2, 2, 2]
    assert 0 < shuffles.rows_with("product_name") < 50


@pytest.fixture
def large_loads(monkeypatch):
    """Force the large-load code path regardless of row count."""
    monkeypatch.setattr(loading, "LARGE_LOAD_ROWS", 1)


def _interrupt_bronze_write(spark, root, records, batch_no):
    with pytest.raises(RunStopped):
        Warehouse(
            spark, str(root), on_written=stop_after_writing("bronze")
        ).bronze.store(records, batch_no)


def test_restart_does_not_shuffle_or_rewrite_rows_from_interrupted_run(
    spark, root, watch, large_loads
):
    shuffles = watch()
    for batch_no, end in {1: 100, 2: 150}.items():
        _interrupt_bronze_write(spark, root, _make_records(spark, 0, end), batch_no)
        files = list_data_files(root)
        shuffles.clear()
        bronze = Warehouse(spark, str(root)).bronze
        assert (
            bronze.store(_make_records(spark, 0, end), batch_no).total_rows_written
            == end
        )
        assert _read_product_ids(bronze.table) == list(range(end))
        assert (
            list_data_files(root) == files and shuffles.rows_with("product_name") == 0
        )


@pytest.mark.parametrize("end", [99, 101])
def test_restart_with_changed_input_stores_exactly_the_new_input(
    spark, root, large_loads, end
):
    _interrupt_bronze_write(spark, root, _make_records(spark, 0, 100), batch_no=1)
    bronze = Warehouse(spark, str(root)).bronze
    for row_count in (end, end + 1):
        assert (
            bronze.store(
                _make_records(spark, 0, row_count), batch_no=1
            ).total_rows_written
            == row_count
        )
        assert _read_product_ids(bronze.table) == list(range(row_count))


def test_load_preserves_arbitrary_strings(spark, root):
    # The control characters and invalid UTF-8 are synthetic test inputs.
    texts = [
        None,
        b"",
        b" ",
        b"\x1e",
        b"\x1f",
        b"a\x1fb\n",
        b"\x00",
        "é😀".encode(),
        b"\xc3",
        b"\xa9",
    ]
    pairs = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a binary, b binary"
    )
    records = pairs.selectExpr(
        "string(a) AS order_id", "string(b) AS `odd.``name`", "'' AS file_path"
    )
    bronze = Warehouse(spark, str(root)).bronze
    hex_exprs = ["hex(order_id)", "hex(`odd.``name`)", "file_path"]
    bronze.store(records.union(records), batch_no=1)
    assert collect_rows(bronze.table.read().selectExpr(*hex_exprs)) == collect_rows(
        records.selectExpr(*hex_exprs)
    )


@pytest.fixture
def dense_days(large_loads, monkeypatch):
    """Treat every daily partition as large enough for its own file."""
    monkeypatch.setattr(by_day, "MIN_ROWS_PER_FILE", 1)


def _reformat_records(records):
    """Return records that differ in bronze but normalise to the same silver lines."""
    return records.withColumns({"sales": F.lit(" "), "file_path": F.lit("!")})


@pytest.mark.parametrize("layouts", [{}, {"bronze": ()}])
def test_large_silver_load_shuffles_only_duplicate_lines(
    spark, root, watch, dense_days, layouts
):
    warehouse = Warehouse(spark, str(root), layouts)
    warehouse.bronze.store(
        _make_records(spark).union(_reformat_records(_make_records(spark, 0, 3))),
        batch_no=1,
    )
    shuffles = watch()
    warehouse.run_silver(["silver"])
    silver = warehouse.silver.table
    assert (
        _read_product_ids(silver) == list(range(NUM_LINES))
        and silver.manifest().total_rows_written == NUM_LINES
    )
    assert collect_rows(silver.read(), "file_path")["!"] == 3
    assert shuffles.rows_with("product_name") == 6


def test_lines_spread_across_many_tasks_are_repartitioned_by_day(
    spark, root, dense_days
):
    warehouse = _create_warehouse_with_bronze(spark, root)
    warehouse.silver.store(warehouse.bronze.table.read().repartition(8), batch_no=1)
    assert (
        _read_product_ids(warehouse.silver.table) == list(range(NUM_LINES))
        and warehouse.silver.table.files().count() == 2
    )


def test_large_incremental_silver_load_shuffles_only_candidate_duplicates(
    spark, root, watch, dense_days
):
    warehouse = _create_warehouse_with_bronze(spark, root)
    warehouse.run_silver(["silver"])
    silver, shuffles = warehouse.silver.table, watch()
    warehouse.bronze.store(
        _reformat_records(_make_records(spark, NUM_LINES - 2, 2 * NUM_LINES)),
        batch_no=2,
    )
    shuffles.clear()
    warehouse.run_silver(["silver"])
    assert _read_product_ids(silver) == list(range(2 * NUM_LINES)) and collect_rows(
        silver.read(), "batch_no"
    ) == {1: NUM_LINES, 2: NUM_LINES}
    assert shuffles.rows_with("product_name") == 4

    files = list_data_files(root / "silver")
    warehouse.bronze.store(_reformat_records(_make_records(spark, 0, 10)), batch_no=3)
    warehouse.run_silver(["silver"])
    assert (
        list_data_files(root / "silver") == files
        and silver.manifest().total_rows_written == 2 * NUM_LINES
    )


def _fill_null_fields(records):
    return records.fillna(
        "x", [name for name in SALE_FIELDS if name not in ("ship_date", "sales")]
    )


def test_compaction_shuffles_short_values_without_padding(spark, root, watch):
    bronze = Warehouse(spark, str(root)).bronze
    for batch_no, end in {1: NUM_LINES // 2, 2: NUM_LINES}.items():
        bronze.store(_fill_null_fields(_make_records(spark, 0, end)), batch_no)
    before = collect_rows(bronze.table.read())
    shuffles = watch()
    compaction.compact(bronze.table)
    assert collect_rows(bronze.table.read()) == before
    assert 0 < shuffles.size < 260 * NUM_LINES


def test_large_customer_refresh_uses_one_shuffle(spark, root, watch, monkeypatch):
    monkeypatch.setattr(order_counts, "ROWS_PER_TASK", 500)
    warehouse = _create_warehouse_with_bronze(spark, root)
    warehouse.run_silver(["silver"])
    shuffles = watch()
    warehouse.run_gold(["customer"])
    expected = order_counts.customer_summary(
        from_silver_form(warehouse.silver.table.read())
    )
    assert collect_rows(warehouse.gold.customer.read().drop("nk")) == collect_rows(
        expected
    )
    assert len(shuffles) == 1


def test_published_customers_are_built_from_narrow_rows(
    spark, root, watch, monkeypatch
):
    monkeypatch.setattr(order_counts, "ROWS_PER_TASK", 500)
    warehouse = Warehouse(spark, str(root))
    warehouse.run_records(
        _fill_null_fields(_make_records(spark)).withColumn(
            "order_id", F.col("product_id")
        )
    )
    shuffles = watch()
    warehouse.run_gold(["customer"])
    customers = spark.table(publish_gold(warehouse.gold, "narrow_")["customer"])
    assert collect_rows(customers, "country", "qty_orders_all_time") == {
        ("x", 4): NUM_LINES // 4
    }
    assert 0 < shuffles.size < 80 * NUM_LINES


def test_quarantine_refresh_avoids_skew_from_invalid_dates(
    spark, root, watch, monkeypatch
):
    monkeypatch.setattr(by_day, "ROWS_PER_WRITER", 550)
    warehouse = Warehouse(spark, str(root))
    shuffles = watch()
    for batch_no, end in {1: NUM_LINES // 2, 2: NUM_LINES}.items():
        warehouse.bronze.store(
            _make_records(spark, 0, end).withColumn("order_date", F.lit("soon")),
            batch_no,
        )
        shuffles.clear()
        warehouse.silver.refresh_quarantine(warehouse.bronze.table.read(), batch_no)
    assert _read_product_ids(warehouse.silver.quarantine) == list(range(NUM_LINES))
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_data_files(root / "quarantine")
        )
        <= 550
    )
    assert len(shuffles) == 1


def test_incremental_sales_load_shuffles_narrow_rows(spark, root, watch):
    warehouse = Warehouse(spark, str(root), {"silver": ()})
    warehouse.run_records(_fill_null_fields(_make_records(spark, 0, 6)))
    warehouse.bronze.store(_fill_null_fields(_make_records(spark)), batch_no=2)
    shuffles = watch()
    warehouse.run_silver(["silver"])
    warehouse.run_gold(["sales"])
    assert collect_rows(warehouse.gold.sales.read(), "batch_no") == {
        1: 2,
        2: NUM_LINES // 4 - 2,
    }
    assert 0 < shuffles.size < 380 * NUM_LINES


@pytest.mark.parametrize("as_of", [None, date(2018, 3, 1)])
@pytest.mark.parametrize("rows_per_task", [500, NUM_LINES // 3])
def test_only_skewed_accounts_use_two_stage_aggregation(
    spark, root, watch, monkeypatch, as_of, rows_per_task
):
    monkeypatch.setattr(order_counts, "ROWS_PER_TASK", rows_per_task)
    customer_id = F.expr(
        "CASE WHEN product_id < 1200 THEN 'market' WHEN product_id >= 1204 THEN customer_id END"
    )
    warehouse = Warehouse(spark, str(root), as_of=as_of)
    warehouse.bronze.store(
        _make_records(spark).withColumns(
            {"customer_id": customer_id, "country": F.col("product_id")}
        ),
        1,
    )
    warehouse.run_silver(["silver"])
    shuffles = watch()
    warehouse.run_gold(["customer"])
    expected = order_counts.customer_summary(
        from_silver_form(warehouse.silver.table.read()), as_of
    )
    assert collect_rows(warehouse.gold.customer.read().drop("nk")) == collect_rows(
        expected
    )
    assert (
        0 < shuffles.rows_with("count") <= 3
        and max(row_count for _, row_count in shuffles) < NUM_LINES // 2
    )


def _max_partition_rows(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_key_generation_scales_parallelism_without_skew_from_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 200)
    duplicates = _make_records(spark, 0, 1).crossJoin(spark.range(NUM_LINES)).drop("id")
    lines = lineage.row_key_literal(
        spark, _write_data_dir(_make_records(spark).union(duplicates), tmp_path)
    )
    shuffles = ShuffleMetrics()
    assert sorted(int(line.product_id) for line in shuffles.note(lines)) == list(
        range(NUM_LINES)
    )
    assert shuffles.rows_with("product_name") < NUM_LINES + 10
    assert _max_partition_rows(lines) < 300


def test_large_silver_preview_shuffles_once_into_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 200)
    records = _make_records(spark).withColumn(
        "sales", F.explode(F.lit(["12.5", "12.50", "13"]))
    )
    lines = previews.silver_preview(spark, _write_data_dir(records, tmp_path))
    shuffles = ShuffleMetrics()
    assert Counter(line.sales for line in shuffles.note(lines)) == {
        12.5: NUM_LINES,
        13: NUM_LINES,
    }
    assert len(shuffles) == 1 and _max_partition_rows(lines) < 300


def test_large_unpartitioned_silver_loads_avoid_full_shuffle(
    spark, root, watch, large_loads
):
    first_batch = _make_records(spark).union(
        _reformat_records(_make_records(spark, 0, 3))
    )
    warehouse = Warehouse(spark, str(root), {"silver": ()})
    shuffles = watch()
    for batch_no, records in {
        1: first_batch,
        2: _reformat_records(_make_records(spark, NUM_LINES - 2, 2 * NUM_LINES)),
    }.items():
        warehouse.silver.store(with_key_and_partitions(records), batch_no)
        warehouse.run_gold(["sales"])
    assert _read_product_ids(warehouse.silver.table) == list(range(2 * NUM_LINES))
    assert (
        collect_rows(warehouse.silver.table.read(), "file_path")["!"] == NUM_LINES + 3
    )
    assert collect_rows(warehouse.gold.sales.read(), "batch_no") == {
        1: NUM_LINES // 4,
        2: NUM_LINES // 4,
    }
    assert shuffles.rows_with("product_name") == 10


def test_large_load_deduplicates_line_versions_even_with_missing_ids(
    spark, root, large_loads
):
    without_product_id = [
        make_sale(order_id, sales=amount)
        for order_id in ("O", None)
        for amount in ("1", "1.0", "2")
    ]
    with_product_id = [{**line, "product_id": "P"} for line in without_product_id]
    narrow = create_string_df(spark, *without_product_id).drop("product_id")
    wide = create_string_df(spark, *without_product_id, *with_product_id)
    silver = Warehouse(spark, str(root), {"silver": ()}).silver
    runs = [
        silver.store(with_key_and_partitions(records), n)
        for n, records in enumerate([narrow, wide, narrow, wide], 1)
    ]
    assert [run.rows_added for run in runs] == [4, 4, 0, 0]
    repriced = create_string_df(
        spark,
        *with_product_id,
        make_sale("O", product_id="P", sales="3"),
        make_sale(None, None),
    )
    assert silver.store(with_key_and_partitions(repriced), batch_no=5).rows_added == 2


def test_single_partition_input_is_distributed_across_writers(
    spark, root, large_loads, monkeypatch
):
    monkeypatch.setattr(by_day, "ROWS_PER_WRITER", 500)
    silver = Warehouse(spark, str(root), {"silver": ()}).silver
    silver.store(with_key_and_partitions(_make_records(spark).coalesce(1)), batch_no=1)
    assert _read_product_ids(silver.table) == list(range(NUM_LINES))
    assert max(pq.read_metadata(path).num_rows for path in list_data_files(root)) <= 500


@pytest.mark.parametrize("as_of", [None, date(2018, 3, 1)])
def test_only_latest_attributes_of_repeat_customers_are_shuffled(
    spark, root, watch, monkeypatch, as_of
):
    monkeypatch.setattr(order_counts, "ROWS_PER_TASK", 500)
    date_expr = (
        "date_format(date_add(DATE'2017-01-01', int(n div 4 * 37 % 700)), 'dd/MM/yyyy')"
    )
    expressions = {
        "customer_id": "CASE WHEN n < 2000 THEN concat('C-', n div 40) WHEN n >= 2004 THEN 'market' END",
        "order_id": "if(n % 97 = 0, NULL, concat('O-', n div 6))",
        "order_date": f"if(n < 60, NULL, {date_expr})",
        "customer_name": "if(n % 7 = 0, NULL, concat('Ana ', n div 2))",
        "country": "string(n)",
    }
    numbered = _make_records(spark).withColumn("n", F.col("product_id").cast("int"))
    records = numbered.withColumns(
        {name: F.expr(expr) for name, expr in expressions.items()}
    ).drop("n")
    warehouse = Warehouse(spark, str(root), {"silver": ()}, as_of=as_of)
    warehouse.silver.store(with_key_and_partitions(records), batch_no=1)
    shuffles = watch()
    warehouse.run_gold(["customer"])
    expected = order_counts.customer_summary(to_typed_lines(records), as_of)
    assert collect_rows(warehouse.gold.customer.read().drop("nk")) == collect_rows(
        expected
    )
    assert 0 < shuffles.rows_with("customer_name") < 60
