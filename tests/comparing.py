"""Helpers for comparing results, ignoring row order, time zone and floating-point error."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from grantloom.schemas import TABLES


def create_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_records(
    table: DataFrame | duckdb.DuckDBPyRelation | pa.Table | list[dict],
) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, duckdb.DuckDBPyRelation):
        table = table.to_arrow_table()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def rows(table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    values = [
        tuple(record[name] for name in columns or record)
        for record in to_records(table)
    ]
    return sorted(values, key=_sort_key)


def assert_same(actual, expected) -> None:
    actual = to_records(actual)
    expected = to_records(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    assert not expected or set(columns) == set(expected[0])
    for actual_row, expected_row in zip(
        rows(actual, *columns), rows(expected, *columns)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} is not {expected_row}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, datetime):
        return 1, value.astimezone(UTC)
    if isinstance(value, float | Decimal):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)
