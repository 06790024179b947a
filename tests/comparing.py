"""Helpers for comparing query results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fairline.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value + math.pi * 1e-8, 7) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two results have the same rows, in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, result) if isinstance(result, list) else collect_rows(result),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_rows_equal(table, expected)
