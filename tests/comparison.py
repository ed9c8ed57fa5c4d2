"""Compare a DataFrame with the result of a DuckDB query on the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.plans.sql import with_views


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB with the library's shared views available and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(with_views(statement)).fetchall()


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str, at_least_one_row: bool = False
) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding."""
    with connect(data_dir) as connection:
        expected = _normalize_types(connection.sql(statement).to_arrow_table())
    actual = _normalize_types(result_df.toArrow())
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    assert (
        actual.num_rows or not at_least_one_row
    ), "the input gives this query nothing to do"


def _normalize_types(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b
