"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from cartwise.plans.definitions import expand_macros
from cartwise.sources.tables import SCHEMAS, table_path

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(expand_macros(sql)).fetchall()


def group_by_key(pairs: Iterable[tuple]) -> defaultdict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def _sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return left == right


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    connection = connect(data_dir)
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, DUCKDB_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    assert_rows(df, connection.execute(sql).fetchall())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
