"""Assertions that compare a DataFrame with expected rows or a DuckDB query result."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 7) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, within float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    unmatched = actual[len(expected) :] or expected[len(actual) :]
    assert (
        not unmatched
    ), f"{len(actual)} rows instead of {len(expected)}, such as {unmatched[0]}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        columns = list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        return columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_rows_equal(df, rows)
