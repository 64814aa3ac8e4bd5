"""Compare Spark results with expected rows, ignoring row order and floating-point error."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict by unique key. Single-column keys are scalars rather than tuples."""
    rows = collect_dicts(df)
    rows_by_key = {
        (tuple(row[name] for name in key) if key[1:] else row[key[0]]): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_exact_sort_key), sorted(expected, key=_exact_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = [
            (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def _exact_sort_key(row: dict) -> list[str]:
    return [
        repr(row[name])
        for name in sorted(row)
        if not isinstance(row[name], float | list)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    return type(left) is type(right) and left == right
