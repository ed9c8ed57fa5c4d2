"""End-to-end tests from an on-disk landing folder through all layers. Input files and their errors are synthetic."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.helpers import list_data_files, collect_rows, make_sale, create_string_df
from tests.odd_tables import write_table
from tillhouse.operators.order_counts import ORDER_COUNT_COLUMNS
from tillhouse.plans.loads.bronze import bronze_initial_load
from tillhouse.plans.loads.replay import RunStopped, stop_after_writing
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.schemas import SchemaConflict
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.layers import DATE_PARTITIONED_TABLES
from tillhouse.warehouse.verification import verify

HEADER = "Row ID,Order ID,Order Date,Customer ID,Customer Name,Sales"
EDGE_CASE_PATHS = (
    "b/_late.csv",
    "b/.x.csv",
    "_north/y.csv",
    "b/export 12:30.csv",
    "50% [a]*.csv.gz",
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f"{HEADER}\n1,O-1,05/03/2018,C-1,Ana Brel,12.5\n2,O-1,05/03/2018,C-1,Ana Brel,12.50\n3,O-2,soon,C-1,,1\n"
    )
    (landing_dir / "b.csv").write_text(
        f"{HEADER}\n9,O-1,05/03/2018,C-1,Ana Brel,12.5\n"
    )
    return landing_dir


def _get_total_rows_written(spark, root):
    return {
        name: table.manifest().total_rows_written
        for name, table in Warehouse(spark, str(root)).tables.items()
    }


def test_incremental_runs_load_only_new_data(spark, landing, root, command, capsys):
    command("run", "--landing", landing)
    initial_counts = {
        "bronze": 3,
        "ledger": 2,
        "silver": 2,
        "quarantine": 1,
        "sales": 2,
        "customer": 1,
    }
    assert _get_total_rows_written(spark, root) == initial_counts
    assert list_data_files(
        root / "bronze/data/generation=1/order_year=2018/order_month=03/order_day=05"
    )

    initial_files = [list_data_files(root / name) for name in DATE_PARTITIONED_TABLES]
    command("run", "--landing", landing)
    assert [
        list_data_files(root / name) for name in DATE_PARTITIONED_TABLES
    ] == initial_files and _get_total_rows_written(spark, root) == initial_counts

    (landing / "b.csv").write_text(
        f"{HEADER},Gift Wrap\n1,O-3,05/09/2018,C-1,Ana Tov,2,yes\n"
    )
    command("bronze", "--landing", landing)
    with pytest.raises(SystemExit, match="silver: 1 missing rows"):
        command("verify")
    command("silver")
    command("gold", "--as-of", "2018-09-06")
    command("status")
    assert "silver: 3 rows" in capsys.readouterr().out

    warehouse = Warehouse(spark, str(root))
    assert warehouse.silver.table.manifest().drifted_columns == ["gift_wrap"]
    assert collect_rows(warehouse.silver.table.read(), "gift_wrap", "batch_no") == {
        (None, 1): 2,
        ("yes", 3): 1,
    }
    customers = collect_rows(
        warehouse.gold.customer.read(), "customer_last_name", *ORDER_COUNT_COLUMNS
    )
    assert list(customers) == [("Tov", 1, 1, 2, 3)]


def test_ingest_reads_only_pending_files(spark, landing, root, caplog):
    (landing / "c.csv").write_text("Ship Mode,Ship-Mode\nPost,Courier\n")
    bronze = Warehouse(spark, str(root)).bronze
    bronze.ingest(LandingFolder(spark, str(landing)), batch_no=1)
    assert "Refused 1 files with colliding column names" in caplog.text
    assert collect_rows(bronze.refused.read(), "path") == {"c.csv": 1}

    # Edit the content but preserve the size and modification time, so change detection skips the file.
    skipped_file = landing / "b.csv"
    original_stat = skipped_file.stat()
    skipped_file.write_text(skipped_file.read_text().replace("O-1", "O-7"))
    os.utime(skipped_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (landing / "c.csv").write_text("Order ID,NK\nO-8,theirs\n")
    bronze.ingest(LandingFolder(spark, str(landing)), batch_no=2)

    bronze_rows = collect_rows(
        bronze.table.read(), "order_id", "file_path", "source-nk"
    )
    assert bronze_rows == {
        ("O-1", "a.csv", None): 2,
        ("O-2", "a.csv", None): 1,
        ("O-8", "c.csv", "theirs"): 1,
    }
    ledger_rows = collect_rows(bronze.ledger.read(), "path", "batch_no", "data_written")
    assert ledger_rows == Counter(
        [("a.csv", 1, True), ("b.csv", 1, True), ("c.csv", 2, True)]
    )


def test_every_landing_file_is_loaded_or_reported_as_rejected(
    spark, tmp_path, root, command
):
    valid_files = {name: f"Order ID\n{name}\n" for name in EDGE_CASE_PATHS} | {
        "empty.csv": ""
    }
    rejected_files = {f"twice/{n}.csv": "City,city\nx,y\n" for n in range(25)}
    marker_files = {"_SUCCESS": "", "b/.a.csv.crc": "crc"}
    for name, content in (valid_files | rejected_files | marker_files).items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_text(content)
    for _ in range(2):
        command("bronze", "--landing", tmp_path / "drop")

    bronze = Warehouse(spark, str(root)).bronze
    assert collect_rows(bronze.table.read(), "order_id", "file_path") == Counter(
        zip(EDGE_CASE_PATHS, EDGE_CASE_PATHS)
    )
    written_by_path = dict(
        bronze.ledger.read().select("path", "data_written").collect()
    )
    assert written_by_path == dict.fromkeys(valid_files, True) | dict.fromkeys(
        rejected_files, False
    )
    assert collect_rows(bronze.refused.read(), "path") == Counter(
        [*rejected_files, *marker_files]
    )


def test_loads_archived_files_with_edge_case_paths(spark, tmp_path):
    files = [
        {"path": name, "batch_no": 1, "content": f"Order ID\n{name}"}
        for name in EDGE_CASE_PATHS
    ]
    data_dir = write_table(tmp_path, "landing_files", files)
    assert collect_rows(bronze_initial_load(spark, data_dir), "order_id") == Counter(
        EDGE_CASE_PATHS
    )


def test_declared_types_are_enforced_and_failed_casts_are_quarantined(
    spark, tmp_path, root, command
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a.csv").write_text(
        "Order ID,Quantity,Discount\nO-1, +2 ,.5\nO-2,3000000000,half\n"
    )
    command("bronze", "--landing", tmp_path / "drop")
    command(
        "silver", "--column-type", "quantity=int", "--column-type", "discount=double"
    )
    silver = Warehouse(spark, str(root)).silver
    assert collect_rows(silver.table.read(), "quantity", "discount") == Counter(
        [(2, 0.5), (None, None)]
    )
    assert collect_rows(silver.quarantine.read(), "quantity", "bad_columns") == {
        ("3000000000", "discount,quantity"): 1
    }

    Warehouse(spark, str(root)).bronze.store(
        create_string_df(spark, make_sale("O-3", quantity="1")), batch_no=2
    )
    with pytest.raises(SchemaConflict, match="is stored as"):
        command("silver")


def test_restart_completes_remaining_layers_after_failure(spark, root):
    Warehouse(spark, str(root)).run_records(
        create_string_df(spark, make_sale("O-1", customer_id="C-1"))
    )
    late_df = create_string_df(spark, make_sale("O-2", customer_id="C-2", sales="N/A"))
    with pytest.raises(RunStopped):
        Warehouse(
            spark, str(root), on_written=stop_after_writing("quarantine")
        ).run_records(late_df)

    warehouse = Warehouse(spark, str(root))
    warehouse.run_records(late_df)
    assert _get_total_rows_written(spark, root) == {
        "bronze": 2,
        "ledger": 0,
        "silver": 2,
        "quarantine": 1,
        "sales": 2,
        "customer": 2,
    }
    assert set(collect_rows(verify(warehouse), "faults")) == {0}


def test_layers_raise_on_unknown_dataset_or_missing_source(spark, root):
    warehouse = Warehouse(spark, str(root))
    with pytest.raises(ValueError, match="Unknown gold dataset 'products'"):
        warehouse.run_gold(["products"])
    with pytest.raises(FileNotFoundError, match="bronze has not been written"):
        warehouse.run_silver()
