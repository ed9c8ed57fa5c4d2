"""Compare each query that has a ``.sql`` file with the result of running that SQL in DuckDB."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_tables import write_table
from tillhouse import models, plans, streaming
from tillhouse.plans.sql import equivalent_sql
from tillhouse.sources.tables import SCHEMAS

# The packages whose queries read the order tables.
_PACKAGES = (models, plans, streaming)


def _find_queries_with_sql() -> list[Callable]:
    module_infos = (
        info
        for pkg in _PACKAGES
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    )
    modules = [import_module(info.name) for info in module_infos]
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and equivalent_sql(function)
    ]


QUERIES = _find_queries_with_sql()
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(directory, table_name, [])
    return str(directory)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir), equivalent_sql(query), odd_dir, at_least_one_row=True
    )


@pytest.mark.slow
@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), equivalent_sql(query), sample_dir)


@pytest.mark.slow
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), equivalent_sql(query), empty_dir)
