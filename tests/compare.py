"""Assertions that compare a DataFrame with expected rows or a DuckDB query on the same tables."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from latentrec.sources.catalog import SCHEMAS

TOLERANCE = 1e-9


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``TOLERANCE``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
