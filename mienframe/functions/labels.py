"""Parse class labels from text and map them to class names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    regexp_substr,
    try_element_at,
    when,
)

from mienframe.defaults import CLASS_NAMES
from mienframe.functions.expressions import ColumnOrName, as_column

# Strings treated as missing values.
NULL_STRINGS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def is_missing(cell: ColumnOrName) -> Column:
    """Return whether a value is null or exactly matches one of :data:`NULL_STRINGS`."""
    return coalesce(as_column(cell).isin(*NULL_STRINGS), lit(True))


def extract_label(text: ColumnOrName) -> Column:
    """Extract the first signed integer, or null if there is none or it overflows 32 bits."""
    return regexp_substr(text, lit("-?[0-9]+")).try_cast("int")


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether the text is a decimal number, ignoring surrounding whitespace."""
    return as_column(text).rlike(r"\A\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z")


def coerce_label(text: ColumnOrName, all_numeric: ColumnOrName) -> Column:
    """Parse an integer label according to whether its entire column is numeric.

    If ``all_numeric`` is true, truncate the number toward zero. Otherwise, extract the first
    sequence of digits, ignoring any sign.
    """
    digits = regexp_substr(text, lit("[0-9]+")).try_cast("int")
    return when(as_column(all_numeric), extract_label(text)).otherwise(digits)


def class_name(label: ColumnOrName, names: Mapping[int, str] = CLASS_NAMES) -> Column:
    """Look up the class name for a label, falling back to the label cast to a string."""
    label = as_column(label)
    class_ids = lit(list(names)).cast("array<bigint>")
    class_names = lit(list(names.values())).cast("array<string>")
    mapped_name = try_element_at(
        map_from_arrays(class_ids, class_names), label.cast("bigint")
    )
    return coalesce(mapped_name, label.cast("string"))
