"""Column expressions for parsing CSV text whose delimiter and header vary by file.

Spark's CSV reader takes one delimiter and one schema per scan. These expressions take both from
the row, so any number of files with different layouts can be read in a single pass.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    concat,
    element_at,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    startswith,
    substr,
    transform,
    when,
)

from mienframe.functions.expressions import ColumnOrName, as_column, let

# Supported delimiters, in priority order.
DELIMITERS = (",", ";", "\t", "|")

# D is a placeholder for the file's delimiter. Possessive quantifiers keep matching linear-time.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^D\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:[D]{_CELL_PATTERN})*+"
_LINE_PATTERN = r"(?!\r\n)[^\n]++"


def _substitute_delimiter(pattern: str, delimiter: ColumnOrName) -> Column:
    return replace(lit(pattern), lit("D"), delimiter)


def decode_text(content: ColumnOrName) -> Column:
    """Decode UTF-8, stripping any byte-order mark and replacing invalid bytes with U+FFFD."""
    content = as_column(content)
    without_bom = when(
        startswith(content, lit(b"\xef\xbb\xbf")), substr(content, lit(4))
    ).otherwise(content)
    return make_valid_utf8(without_bom.cast("string"))


def detect_delimiter(text: ColumnOrName) -> Column:
    """Return the most frequent delimiter in the first non-empty line."""
    candidates = lit(list(DELIMITERS))

    def find_most_frequent(line: Column) -> Column:
        stripped_lengths = transform(
            candidates, lambda delimiter: length(replace(line, delimiter))
        )
        return element_at(
            candidates,
            array_position(stripped_lengths, array_min(stripped_lengths)).cast("int"),
        )

    return let(regexp_extract(text, _LINE_PATTERN, 0), find_most_frequent)


def extract_header(text: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Return the raw header record, or null if the file contains only empty lines."""
    return regexp_substr(text, _substitute_delimiter(_RECORD_PATTERN, delimiter))


def split_records(text: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Split CSV text into records, including the header. Quoted fields may span multiple lines."""
    return regexp_extract_all(
        text, _substitute_delimiter(_RECORD_PATTERN, delimiter), 0
    )


def detect_delimiter_from_bytes(prefix: bytes) -> str:
    """Detect the delimiter from a file's leading bytes, as in :func:`detect_delimiter`."""
    line = re.search(_LINE_PATTERN.encode(), prefix)
    return max(
        DELIMITERS,
        key=lambda delimiter: line[0].count(delimiter.encode()) if line else 0,
    )


@cache
def record_pattern(delimiter: str) -> re.Pattern[bytes]:
    """Compile the :func:`split_records` regex for finding record boundaries in raw bytes."""
    return re.compile(
        _RECORD_PATTERN.replace("D", delimiter).replace(r"\z", r"\Z").encode()
    )


def split_cells(record: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Split a record into unquoted cells, without trimming or casting them."""
    pattern = _substitute_delimiter(f"[D]({_CELL_PATTERN})", delimiter)
    return transform(
        regexp_extract_all(concat(delimiter, record), pattern, 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(cell, pattern, 2))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def format_record(cells: ColumnOrName) -> Column:
    """Join cells into a comma-separated record, quoting them where necessary."""

    def quote(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return array_join(transform(cells, quote), ",", "")
