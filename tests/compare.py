"""Helpers for collecting results and comparing them with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.sources.schemas import FEED_SCHEMAS


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    tuples = (
        tuple(row[name] for name in columns or row) for row in collect_dicts(data)
    )
    return sorted(tuples, key=_sort_key)


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dictionary mapping ``key_column`` to ``value_column``."""
    return dict(collect_sorted_tuples(df, key_column, value_column))


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the feeds in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(source_dir, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {feed} as select * from read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(data: DataFrame | pa.Table, source_dir: str, sql: str) -> None:
    """Assert that columns, types and rows (in any order) match the query, with floats within 1e-9."""
    actual = data.toArrow() if isinstance(data, DataFrame) else data
    expected = run_sql(source_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (cell is not None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]
