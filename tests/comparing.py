"""Helpers for comparing query results against DuckDB SQL and expected rows."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, folder: str, rel_tol: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, in any row order, with floats within ``rel_tol``."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), rel_tol)


def assert_same_rows(actual, expected, rel_tol: float = 1e-9) -> None:
    """Assert that a DataFrame or list of tuples matches the ``expected`` tuples in any order."""
    if isinstance(actual, DataFrame):
        actual = _to_tuples(actual.toArrow())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row, rel_tol
        ), f"{actual_row} != {expected_row}"


def read_exported_records(folder: str | Path) -> list[dict[str, str]]:
    """Read the records of a CSV export in write order, using Python's ``csv`` module."""
    records = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, strict=True)
    return records


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def type_name(dtype: pa.DataType) -> str:
        return (
            f"[{dtype.value_type}]"
            if pa.types.is_list(dtype)
            else str(dtype).split(",")[0]
        )

    return [(field.name, type_name(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, (float, list))]


def _values_equal(a, b, rel_tol: float) -> bool:
    if a == b:
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_equal(*pair, rel_tol) for pair in zip(a, b)
        )
    both_floats = isinstance(a, float) and isinstance(b, float)
    return both_floats and math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12)
