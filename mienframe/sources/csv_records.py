"""Read CSV files of any size in parallel, including files with multiline cells.

A task that starts mid-file cannot know whether it is inside quotes. Each block is therefore
scanned under both quote states, and the per-block statistics are used to find record boundaries.
Files are split into byte ranges at those boundaries, and each range is parsed with the same
expressions as a small file. No record text is shuffled, and block size does not affect the result.

Gzip files are not splittable, so a single task processes each file's blocks sequentially.
"""

from __future__ import annotations

import codecs
import gzip
import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mienframe.functions import csv_text
from mienframe.operators.expanding import flat_map_rows
from mienframe.operators.joins import MaterializedTable, store
from mienframe.operators.sizing import task_count
from mienframe.sources.files import list_files, with_content
from mienframe.sources.task_files import open_file

BLOCK_BYTES = 8 << 20
# A record must fit in one Spark row. Only an unclosed quote would produce a record this large.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b"

_BYTE_RANGE_SCHEMA = "path string, gzipped boolean, delimiter string, header binary, start bigint, end bigint"
_INSPECTED_BLOCK_SCHEMA = f"{_BYTE_RANGE_SCHEMA}, cases array<struct<first: bigint, n_records: bigint, ends_inside: boolean>>"
_CHUNK_SCHEMA = f"{_BYTE_RANGE_SCHEMA}, first_record bigint, n_records bigint"


class LargeFiles(NamedTuple):
    """Each file's ``path`` and ``header`` (even if empty), and :func:`read_byte_ranges` output."""

    headers: DataFrame
    records: DataFrame


class CsvFolder(NamedTuple):
    """A folder's small files (one row per file) and its large files, if any."""

    small_files: DataFrame
    large_files: LargeFiles | None


def read_csv_folder(spark: SparkSession, path: str) -> CsvFolder:
    """Read a folder of CSV files that may differ in dialect, header and size."""
    files = list_files(spark, path)
    is_small = col("length") <= BLOCK_BYTES
    small_files = with_content(files.where(is_small))
    large_files = files.where(~is_small)
    if large_files.isEmpty():
        return CsvFolder(small_files, None)
    byte_ranges = split_into_byte_ranges(large_files)
    headers = byte_ranges.rows.where(col("first_record") == 0).select("path", "header")
    return CsvFolder(small_files, LargeFiles(headers, read_byte_ranges(byte_ranges)))


def _check_record_size(size: int, path: str, start: int) -> None:
    if size > MAX_RECORD_BYTES:
        raise ValueError(
            f"{path} has an endless record after byte {start}; is a quote unclosed?"
        )


@contextmanager
def _open(path: str, unzip: bool) -> Iterator[BinaryIO]:
    with io.BufferedReader(open_file(path)) as stream:
        gzipped = unzip and stream.peek().startswith(_GZIP_MAGIC)
        yield gzip.open(stream) if gzipped else stream


def _blocks(file: dict, block_bytes: int, unzip: bool = False) -> Iterator[dict]:
    """Read a file's header and split its body into blocks. An empty file yields one block."""
    with _open(file["path"], unzip) as stream:
        prefix = b""
        while True:
            _check_record_size(len(prefix), file["path"], 0)
            prefix += (chunk := stream.read(len(prefix) + 4096))
            text = prefix.removeprefix(codecs.BOM_UTF8)
            delimiter = csv_text.detect_delimiter_from_bytes(text)
            header = csv_text.record_pattern(delimiter).search(text)
            if not chunk or (header and header.end() < len(text)):
                break
    line_end = text.find(b"\n", header.end()) if header else -1
    body_start = len(prefix) if line_end < 0 else len(prefix) - len(text) + line_end + 1
    metadata = {
        "path": file["path"],
        "delimiter": delimiter,
        "header": header and header[0],
    }
    if isinstance(stream, gzip.GzipFile):
        yield metadata | {"gzipped": True, "start": body_start}
        return
    for start in range(body_start, file["length"], block_bytes) or [body_start]:
        yield metadata | {
            "start": start,
            "end": min(start + block_bytes, max(file["length"], body_start)),
        }


def _inspect_block(block: dict, block_bytes: int = BLOCK_BYTES) -> Iterator[dict]:
    """Annotate a block with :func:`_scan_quote_states` results for the lines that start in it.

    Gzip files are not split into blocks until this step.
    """
    start, text = block["start"], b""
    if block.get("gzipped"):
        with _open(block["path"], unzip=True) as stream:
            stream.seek(start)
            while text := stream.read(block_bytes - 1) + stream.readline(
                MAX_RECORD_BYTES
            ):
                yield block | {
                    "start": start,
                    "cases": _scan_quote_states(text, start, block["delimiter"]),
                }
                start += len(text)
        block = block | {"start": start, "end": start}
    elif start < block["end"]:
        with io.BufferedReader(open_file(block["path"])) as stream:
            stream.seek(start - 1)
            start += len(stream.readline(block["end"] - start + 1)) - 1
            if start < block["end"]:
                text = stream.read(block["end"] - start - 1) + stream.readline(
                    MAX_RECORD_BYTES
                )
    yield block | {"cases": _scan_quote_states(text, start, block["delimiter"])}


def _scan_quote_states(text: bytes, start: int, delimiter: str) -> list[dict]:
    """Scan complete lines at byte offset ``start`` twice: starting outside, then inside quotes."""

    def scan(quote_prefix: bytes) -> dict:
        records = csv_text.record_pattern(delimiter).finditer(quote_prefix + text)
        first_offset = last_end = next(records).end() - 1 if quote_prefix else 0
        n_records = 0
        for n_records, record in enumerate(records, 1):
            last_end = record.end() - len(quote_prefix)
        # A record includes the final line terminator only if a quote is still open.
        ends_in_quotes = last_end == len(text) and bool(quote_prefix or text)
        return {
            "first": start + first_offset,
            "n_records": n_records,
            "ends_inside": ends_in_quotes,
        }

    return [scan(b""), scan(b'"')]


def _pieces(blocks: list[dict]) -> Iterator[dict]:
    """Track quote state across a file's blocks, splitting before each block's first record."""
    byte_range = blocks[0] | {"first_record": 0, "n_records": 0}
    in_quotes = False
    for block in blocks:
        stats = block["cases"][in_quotes]
        if stats["n_records"]:
            if byte_range["n_records"]:
                yield byte_range | {"end": stats["first"]}
            first_record = byte_range["first_record"] + byte_range["n_records"]
            byte_range |= {
                "start": stats["first"],
                "first_record": first_record,
                "n_records": stats["n_records"],
            }
        in_quotes = stats["ends_inside"]
    yield byte_range | {
        "end": blocks[-1]["end"] if byte_range["n_records"] else byte_range["start"]
    }


def split_into_byte_ranges(files: DataFrame, unzip: bool = False) -> MaterializedTable:
    """Split each listed file into one or more byte ranges aligned to record boundaries.

    Each range has its file's ``path``, ``delimiter`` and ``header`` (null if missing), ``start``
    and ``end`` offsets, ``n_records``, and the index of its ``first_record`` within the file.
    With ``unzip``, ranges of gzip files refer to the decompressed text and are marked ``gzipped``.
    """
    spark = files.sparkSession
    block_bytes = BLOCK_BYTES
    schema = StructType.fromDDL(_CHUNK_SCHEMA)

    def build_byte_ranges(blocks: pa.Table) -> pa.Table:
        byte_ranges = list(_pieces(blocks.sort_by("start").to_pylist()))
        return pa.Table.from_pylist(byte_ranges, to_arrow_schema(schema))

    blocks = flat_map_rows(
        files, lambda file: _blocks(file, block_bytes, unzip), _BYTE_RANGE_SCHEMA
    )
    repartitioned_df = blocks.repartition(task_count(spark))
    inspected_df = flat_map_rows(
        repartitioned_df,
        lambda block: _inspect_block(block, block_bytes),
        _INSPECTED_BLOCK_SCHEMA,
    )
    byte_ranges = inspected_df.groupBy("path").applyInArrow(build_byte_ranges, schema)
    return store(
        byte_ranges.withColumn(
            "header", csv_text.split_cells(_decode_utf8("header"), "delimiter")
        )
    )


def _decode_utf8(content: str) -> Column:
    return make_valid_utf8(col(content).cast("string"))


def _read_range_contents(*byte_ranges: dict) -> Iterator[dict]:
    """Read a file's byte ranges one at a time. They should be sorted by start offset."""
    with _open(byte_ranges[0]["path"], byte_ranges[0].get("gzipped")) as stream:
        for byte_range in byte_ranges:
            size = byte_range["end"] - byte_range["start"]
            _check_record_size(size, byte_range["path"], byte_range["start"])
            stream.seek(byte_range["start"])
            yield byte_range | {"content": stream.read(size)}


def read_byte_ranges(byte_ranges: MaterializedTable) -> DataFrame:
    """Return ``path``, ``delimiter``, ``header``, ``record_no`` and ``cells`` for each record."""
    metadata_schema = (
        "path string, delimiter string, header array<string>, first_record bigint"
    )
    n_tasks = max(min(byte_ranges.n_rows, task_count(byte_ranges.rows.sparkSession)), 1)
    read_offset = when(col("gzipped"), 0).otherwise(col("start")).alias("entered_at")
    sorted_ranges = sort_array(
        collect_list(struct("start", *byte_ranges.rows.drop("start").columns))
    )
    range_groups = (
        byte_ranges.rows.groupBy("path", read_offset)
        .agg(sorted_ranges.alias("run"))
        .repartition(n_tasks)
    )
    content_df = flat_map_rows(
        range_groups,
        lambda row: _read_range_contents(*row["run"]),
        f"{metadata_schema}, content binary",
    )
    records = posexplode(csv_text.split_records(_decode_utf8("content"), "delimiter"))
    return content_df.select("*", records.alias("place", "record")).select(
        "path",
        "delimiter",
        "header",
        (col("first_record") + col("place")).alias("record_no"),
        csv_text.split_cells("record", "delimiter").alias("cells"),
    )
