"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tillhouse import cli
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[2]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            # The tests are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of sample tables at three scale factors, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir(data_root: Path) -> str:
    """Return the path of a dataset large enough to exercise approximate algorithms and train models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def root(tmp_path: Path) -> Path:
    return tmp_path / "warehouse"


@pytest.fixture
def command(
    spark: SparkSession, root: Path, monkeypatch: pytest.MonkeyPatch
) -> Callable[..., None]:
    """Return a function that runs the CLI in the test Spark session against the warehouse at ``root``."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([*map(str, args), "--warehouse", str(root)])
