"""Helpers for comparing results as multisets of rows, ignoring order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reeltide.schemas import API_RESPONSES, BRONZE, SILVER

# Columns compared as parsed JSON, so formatting differences are ignored.
JSON_COLUMNS = {"raw_payload", "payload", "bad_value"}
# Floating-point columns compared with a tolerance, since their last digits depend on evaluation order.
UNROUNDED_COLUMNS = {
    "baseline",
    "spike_ratio",
    "avg_daily_popularity",
    "daily_stddev",
    "day_factor",
    "avg_popularity",
    "sustained_popularity",
}


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of single-file tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in (API_RESPONSES, *BRONZE, *SILVER):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Spark part files in a folder. A rewritten file gets a new name."""
    return set(Path(folder).rglob("part-*"))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, columns)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], columns: Sequence[str]
) -> None:
    """Assert that the rows match in the type and value of every column, ignoring row order."""
    actual = _sort_by_exact_columns(actual, columns)
    expected = _sort_by_exact_columns(expected, columns)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, columns, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {expected_row}"


def _sort_by_exact_columns(
    rows: Iterable[tuple], columns: Sequence[str]
) -> list[tuple]:
    sort_indices = [
        index
        for index, name in enumerate(columns)
        if name not in JSON_COLUMNS | UNROUNDED_COLUMNS
    ]
    return sorted(rows, key=lambda row: repr([row[index] for index in sort_indices]))


def _values_equal(column: str, got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if got is not None and column in JSON_COLUMNS:
        return json.loads(got, parse_float=Decimal) == json.loads(
            wanted, parse_float=Decimal
        )
    if got is not None and column in UNROUNDED_COLUMNS:
        return math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-11)
    return got == wanted
