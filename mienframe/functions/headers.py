"""Locate the label and pixel columns in a CSV header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    contains,
    endswith,
    exists,
    get,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    transform,
    translate,
    when,
)

from mienframe.functions.expressions import ColumnOrName, let

# Accepted column names, in priority order.
LABEL_ALIASES = ("emotion", "label", "class", "target")
PIXEL_ALIASES = ("pixels", "pixel", "pixel_values")

# Partial-match rules for column names and aliases. The loader is stricter than the splitter.
MATCH_RULES = {"splitter": contains, "loader": endswith}


def find_column_index(
    header: ColumnOrName, aliases: Sequence[str], rule: str
) -> Column:
    """Return the zero-based index of the column matching ``aliases``, or null if none matches.

    Matching ignores case and surrounding whitespace. The first alias with an exact match takes
    precedence, and duplicate column names resolve to the last occurrence. Otherwise, fall back to
    the leftmost column that partially matches any alias under ``rule``.
    """
    matches = MATCH_RULES[rule]
    alias_array = lit(list(aliases))

    def is_partial_match(name: Column) -> Column:
        cleaned = translate(name, "- ", "_")
        has_match = exists(
            alias_array, lambda alias: matches(cleaned, alias) | matches(alias, cleaned)
        )
        return (cleaned != "") & has_match

    def resolve_index(names: Column) -> Column:
        exact_match = get(array_intersect(alias_array, names), 0)
        last_exact_index = size(names) - array_position(reverse(names), exact_match)
        first_partial_index = (
            array_position(transform(names, is_partial_match), True) - 1
        )
        return coalesce(last_exact_index, first_partial_index)

    normalized = transform(
        header, lambda name: lower(regexp_replace(name, r"\A\s+|\s+\z", ""))
    )
    return let(
        let(normalized, resolve_index),
        lambda index: when(index >= 0, index.cast("int")),
    )
