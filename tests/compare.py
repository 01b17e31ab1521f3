"""Helpers for running reference SQL in DuckDB and comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentatlas.concurrency import parallel_map

LANDING_TABLES = (
    "listings",
    "incidents",
    "incident_lines",
    "income_docs",
    "income_lines",
    "income_lookup",
    "rent_lookup",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in LANDING_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(spark: SparkSession, query, sql: str, *data_dirs: str) -> None:
    """Assert that the Spark query matches the reference SQL on each directory of landing tables."""
    results = parallel_map(
        spark, lambda data_dir: query(spark, data_dir).toArrow(), data_dirs
    )
    for data_dir, result in zip(data_dirs, results):
        try:
            assert_same_rows(result, run_sql(sql, data_dir))
        except AssertionError as error:
            error.add_note(f"on {data_dir}")
            raise


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
