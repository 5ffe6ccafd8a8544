"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, explode, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count(1) if (name := "_" * n + base_name) not in existing_names
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of doubles on large values."""
    return call_function("div", as_column(dividend), lit(divisor))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` iterates over an array."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so that downstream filters and projections do not recompute it.

    Spark inlines a column's expression into every filter on it, which doubles the cost of decoding
    or inference. A generator prevents this while still allowing pushdown of other predicates.
    """
    return explode(array(value))
