"""Helpers for comparing tables regardless of row order."""

import math
from datetime import datetime
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq

from mienframe.sources.tables import SCHEMAS, table_path


@cache
def table_rows(project, name):
    return pq.read_table(table_path(project, name)).to_pylist()


def numbers(text):
    return np.array(text.split(" "), dtype=float)


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(rows):
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert that rows match in any order. Non-float values must uniquely identify each row."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
        assert rows_match, f"{left!r:.400} != {right!r:.400}"
    assert len(actual) == len(expected)


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _iter_rows(table):
    return zip(*(column.to_pylist() for column in table.columns))


def assert_matches_sql(result_df, query, project):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(project, name)}'")
        expected = conn.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
