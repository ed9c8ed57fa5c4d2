"""Tests for migrating a legacy table and its ingestion state. All data and failures are synthetic."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.helpers import collect_rows
from tillhouse.warehouse import Warehouse


def test_migrated_ledger_skips_already_ingested_files(spark, tmp_path, root, command):
    landing_dir = tmp_path / "landing"
    state_file = tmp_path / "state.json"
    landing_dir.mkdir()
    (landing_dir / "written.csv").write_text("Order ID,City\nnot read again,x\n")
    (landing_dir / "due.csv").write_text("Order ID,City\n1,Oslo\n2,Bern\n")
    legacy_df = spark.createDataFrame(
        [(1, "Oslo", "old key")], "order_id int, city string, nk string"
    )
    legacy_df.write.parquet(str(tmp_path / "old"))
    stat = (landing_dir / "written.csv").stat()
    modified = datetime.fromtimestamp(
        stat.st_mtime_ns // 10**9, timezone.utc
    ).replace(tzinfo=None)
    entry = {
        "modified": f"{modified.isoformat()}.{(stat.st_mtime_ns % 10**9 + 500) // 1000:06d}",
        "data_written": True,
    }
    files = [{"written.csv": {**entry, "size_bytes": str(stat.st_size)}}]
    state_json = json.dumps(
        {
            "bronze_files_list": files,
            "bronze_schema": legacy_df.drop("nk").schema.json(),
        }
    )

    state_file.write_text(state_json[:-9])
    with pytest.raises(ValueError, match="not valid JSON"):
        command("adopt", "--old-table", tmp_path / "old", "--state-files", state_file)
    state_file.write_text(state_json)
    command("adopt", "--old-table", tmp_path / "old", "--state-files", state_file)
    command("bronze", "--landing", landing_dir)
    stored_rows = collect_rows(
        Warehouse(spark, str(root)).bronze.table.read(),
        "order_id",
        "original_nk",
        "batch_no",
    )
    assert stored_rows == Counter(
        [("1", "old key", 0), ("2", hashlib.sha256(b"2||Bern").hexdigest(), 1)]
    )
