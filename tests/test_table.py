"""Tests for table storage: manifests, schema drift and recovery from interrupted writes."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest

from tests.helpers import list_data_files, collect_rows
from tillhouse.plans.loads.replay import RunStopped, stop_after_writing
from tillhouse.storage.manifest import Manifest, ManifestLog
from tillhouse.storage.schemas import SchemaConflict
from tillhouse.storage.scratch import materialize, new_workspace
from tillhouse.storage.table import Table


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new instance of the same table, simulating a separate process."""
    return lambda on_written=None: Table(
        spark, str(tmp_path / "numbers"), ["part"], on_written
    )


def _create_range_df(spark, start, end, *extra_exprs):
    return spark.range(start, end).selectExpr(
        "int(id) AS id", "int(nullif(id % 3, 2)) AS part", *extra_exprs
    )


def test_append_tracks_total_row_count_and_history(spark, reopen):
    assert not reopen().exists()
    for batch_no, (start, end) in enumerate([(0, 4), (4, 6), (6, 6)], 1):
        reopen().append(_create_range_df(spark, start, end), batch_no)
    assert collect_rows(reopen().read(), "id") == Counter(range(6))
    history = collect_rows(
        reopen().history(), "batch_no", "action", "rows_added", "total_rows_written"
    )
    assert history == Counter(
        [(1, "overwrite", 4, 4), (2, "append", 2, 6), (3, "skip", 0, 6)]
    )


def test_empty_table_preserves_schema(spark, reopen):
    reopen().replace(_create_range_df(spark, 0, 0))
    assert (
        reopen().read().dtypes == [("id", "int"), ("part", "int")]
        and reopen().read().isEmpty()
    )
    assert (
        reopen()
        .replace_partitions(_create_range_df(spark, 0, 1), ["0"])
        .total_rows_written
        == 1
    )


def test_schema_drift_is_flagged_once_and_existing_rows_stay_readable(spark, reopen):
    table = reopen()
    table.append(_create_range_df(spark, 0, 1, "1 AS size"))
    assert table.append(
        _create_range_df(spark, 1, 2, "5000000000 AS size", "'x' AS note")
    ).drifted_columns == ["size", "note"]
    assert (
        table.append(_create_range_df(spark, 2, 3, "'y' AS note")).drifted_columns == []
    )
    with pytest.raises(SchemaConflict, match="size"):
        table.append(_create_range_df(spark, 3, 4, "'large' AS size"))
    assert collect_rows(table.read(), "size", "note") == Counter(
        [(1, None), (5_000_000_000, "x"), (None, "y")]
    )


def test_read_since_returns_rows_added_after_version(spark, reopen):
    table = reopen()
    first_manifest = table.append(_create_range_df(spark, 0, 4))
    table.append(_create_range_df(spark, 4, 6))
    assert collect_rows(table.read_since(first_manifest.version), "id") == Counter(
        [4, 5]
    )


def test_replace_partitions_preserves_other_partitions(spark, reopen, tmp_path):
    table = reopen()
    table.replace(_create_range_df(spark, 0, 6))
    untouched_paths = collect_rows(table.files().filter("part = 1"), "path")
    manifest = table.replace_partitions(_create_range_df(spark, 9, 10), ["0", "null"])
    assert (
        collect_rows(reopen().read(), "id") == Counter([1, 4, 9])
        and manifest.total_rows_written == 3
    )
    assert collect_rows(table.files().filter("part = 1"), "path") == untouched_paths
    published_df = spark.read.option("basePath", table.data_uri).parquet(
        *manifest.data_paths
    )
    assert (
        collect_rows(published_df, "id") == Counter([1, 4, 9])
        and len(reopen().read().inputFiles()) == 2
    )
    assert table.unneeded_files().count() == 2

    table.replace(table.read().filter("id > 1"))
    assert (
        collect_rows(reopen().read(), "id") == Counter([4, 9])
        and table.unneeded_files().count() == 4
    )


def test_releases_only_obsolete_files_written_by_same_instance(spark, reopen, tmp_path):
    reopen().replace(_create_range_df(spark, 0, 3))
    previous_run_files = list_data_files(tmp_path)
    table = reopen()
    table.replace(_create_range_df(spark, 3, 6))
    table.replace(_create_range_df(spark, 6, 9))
    table.replace_partitions(_create_range_df(spark, 9, 10), ["0"])
    assert [table.release_files().count() for _ in range(2)] == [4, 0]
    assert collect_rows(reopen().read(), "id") == Counter([7, 8, 9])
    assert (
        len(list_data_files(tmp_path) - previous_run_files)
        == 3
        == table.unneeded_files().count()
    )


def test_recovers_interrupted_append_with_new_column(spark, reopen):
    reopen().append(_create_range_df(spark, 0, 4))
    with pytest.raises(RunStopped):
        reopen(stop_after_writing("numbers")).append(
            _create_range_df(spark, 4, 6, "'x' AS note"), batch_no=2
        )
    manifest = reopen().recover()
    assert (manifest.action, manifest.batch_no, manifest.total_rows_written) == (
        "recover",
        2,
        6,
    )
    assert collect_rows(reopen().read(), "note") == {None: 4, "x": 2}


def test_interrupted_replace_leaves_table_unchanged(spark, reopen):
    original_manifest = reopen().replace(_create_range_df(spark, 0, 4))
    with pytest.raises(RunStopped):
        reopen(stop_after_writing("numbers")).replace(_create_range_df(spark, 4, 6))
    assert reopen().recover() == original_manifest and collect_rows(
        reopen().read(), "id"
    ) == Counter(range(4))


def test_uncommitted_staging_files_are_not_published(spark, reopen, tmp_path):
    reopen().append(_create_range_df(spark, 0, 1))
    (data_file,) = list_data_files(tmp_path)
    # Simulate the output of a completed task whose application was killed before the job committed.
    staging_dir = (
        data_file.parents[1] / "_temporary" / "0" / "task_1_0001_m_000000" / "part=0"
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(data_file, staging_dir / "left-behind.parquet")
    reopen().append(_create_range_df(spark, 1, 2))
    assert collect_rows(reopen().read(), "id") == Counter([0, 1])


def test_read_raises_on_corrupt_file(spark, reopen, tmp_path):
    reopen().append(_create_range_df(spark, 0, 1))
    (data_file,) = list_data_files(tmp_path)
    data_file.write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reopen().read().collect()


def test_manifest_log_finds_latest_versions_and_rejects_concurrent_write(
    spark, tmp_path
):
    log = ManifestLog(spark, str(tmp_path))
    for data_written in [True] * 11 + [False] * 2:
        log.add(Manifest("numbers", [], data_written=data_written))
    concurrent_log = ManifestLog(spark, str(tmp_path))
    assert [manifest.version for manifest in concurrent_log.recent()] == [11, 12, 13]
    concurrent_log.add(Manifest("numbers", []))
    with pytest.raises(FileExistsError):
        log.add(Manifest("numbers", []))


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and checkpoint_dir in new_workspace(spark, "trial")
    )
