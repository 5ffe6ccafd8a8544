"""Read and write labelled CSV datasets: a single file, or part files that share a header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    octet_length,
)

from mienframe import storage
from mienframe.defaults import SPLITS
from mienframe.functions.expressions import ColumnOrName, named
from mienframe.functions.headers import LABEL_ALIASES, PIXEL_ALIASES, find_column_index
from mienframe.functions.labels import extract_label
from mienframe.functions.pixels import decode_pixels
from mienframe.operators.sizing import create_local_dataframe
from mienframe.session import default_setting
from mienframe.sources.csv_records import split_into_byte_ranges, read_byte_ranges
from mienframe.sources.files import list_files

# Multiline CSV is not splittable, so Spark reads each part file in one task regardless of size.
PART_BYTES = 32 << 20

# Escape quotes by doubling them, use no other escape character, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default format truncates to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Pixel text compresses well even at the fastest level.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_SPLIT_PARTITION_COLUMN = "split_name"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class ColumnRoles(NamedTuple):
    """The names of a dataset's label and pixel columns."""

    label: str
    pixels: str


class DataSet(NamedTuple):
    """A dataset's records, with a zero-based index in ``_order``, and the record count."""

    records: DataFrame
    n_records: int


def open_csv(spark: SparkSession, path: str) -> DataSet:
    """Read all columns as strings, detecting the delimiter and stripping any byte-order mark.

    Empty cells become null. Unnamed and duplicate columns are suffixed with their index.
    Part files are ordered by path and must have either the same header or no header.
    Gzip-compressed part files are supported; each is read by a single task.
    """
    storage.require_path(spark, path, "CSV")
    byte_ranges = split_into_byte_ranges(list_files(spark, path), unzip=True)
    header, max_header, n_records = byte_ranges.rows.agg(
        F.min("header"), F.max("header"), F.sum("n_records")
    ).first()
    if header is None:
        raise ValueError(f"The CSV has no header: {path}")
    if header != max_header:
        raise ValueError(f"The parts of {path} have different headers.")

    running_total = F.sum("n_records").over(Window.orderBy("path", "start"))
    indexed_ranges = byte_ranges.rows.withColumn(
        "first_record", running_total - col("n_records")
    )
    columns = [
        nullif(get("cells", index), lit("")).alias(name)
        for index, name in enumerate(_deduplicate_column_names(header))
    ]
    records = read_byte_ranges(replace(byte_ranges, rows=indexed_ranges))
    return DataSet(
        records.select(*columns, col("record_no").alias("_order")), n_records
    )


def read_csv(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Return the records from :func:`open_csv`, keeping ``_order`` only if ``ordered`` is set."""
    records = open_csv(spark, path).records
    return records if ordered else records.drop("_order")


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Suffix empty and duplicate column names with their index.

    The last duplicate keeps its name because it is the one that binds to a role.
    """
    last_index = {name.lower(): index for index, name in enumerate(names) if name}
    return [
        name if last_index.get(name.lower()) == index else f"{name}_{index}"
        for index, name in enumerate(names)
    ]


def find_column_roles(rows: DataFrame, rule: str = "loader") -> ColumnRoles:
    """Find the label and pixel columns by alias, or raise an error listing the actual columns."""
    names = rows.drop("_order").columns
    header_df = create_local_dataframe(
        rows.sparkSession, [(names,)], "names array<string>"
    )
    indices = header_df.select(
        find_column_index("names", LABEL_ALIASES, rule),
        find_column_index("names", PIXEL_ALIASES, rule),
    ).first()
    if None in tuple(indices):
        raise ValueError(
            f"Need a label column like {LABEL_ALIASES} and a pixel column like {PIXEL_ALIASES}, "
            f"but the columns are {names}."
        )
    return ColumnRoles(*(names[index] for index in indices))


def bind_column_roles(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``_order`` and the label and pixel columns, aliased to ``emotion`` and ``pixels``.

    ``keep`` lists additional columns to pass through.
    """
    roles = find_column_roles(records)
    role_columns = named(roles.label).alias("emotion"), named(roles.pixels).alias(
        "pixels"
    )
    return records.select("_order", *role_columns, *map(named, keep))


def read_labelled_csv(
    spark: SparkSession, path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV dataset and apply :func:`bind_column_roles`."""
    return bind_column_roles(open_csv(spark, path).records, keep)


def parse_samples(labelled_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse records into ``label``, greyscale ``image`` and ``pos``; invalid values become null."""
    parsed_columns = extract_label("emotion").alias("label"), decode_pixels(
        "pixels"
    ).alias("image")
    return labelled_df.select(
        *parsed_columns, *map(named, keep), col("_order").alias("pos")
    )


def read_samples(spark: SparkSession, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Read a dataset, apply :func:`parse_samples` and materialize it to avoid reparsing."""
    return storage.materialize(
        parse_samples(read_labelled_csv(spark, path, keep), keep)
    )


def estimate_record_bytes(columns: Sequence[Column]) -> Column:
    """Estimate the size in bytes of the columns serialized as one CSV record."""
    strings = [column.cast("string") for column in columns]
    return (octet_length(concat_ws("", *strings)) + len(strings)).cast("decimal(10,0)")


def weighted_mean_record_bytes(width: Column) -> Column:
    """Aggregate :func:`estimate_record_bytes` into a weighted mean, or 1 for empty input.

    Weighting by record size keeps many short rows from masking a run of long ones.
    """
    return coalesce(F.sum(width * width) / F.sum(width), lit(1)).cast("double")


def _records_per_part(rows: DataFrame, width: float | None) -> int:
    """Estimate how many records fit in ``PART_BYTES`` of uncompressed text."""
    if width is None:
        columns = [named(name) for name in rows.columns]
        width = rows.agg(
            weighted_mean_record_bytes(estimate_record_bytes(columns))
        ).first()[0]
    return max(1, int(PART_BYTES / width))


def write_csv(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    compress: bool = False,
    small_parts: bool = False,
    width: float | None = None,
) -> None:
    """Overwrite ``path`` with comma-separated UTF-8 and a header, preserving cell values.

    ``compress`` writes ``.csv.gz`` part files. ``small_parts`` limits each part file to about
    ``PART_BYTES`` of uncompressed text. This takes an extra pass to measure the rows, unless their
    :func:`weighted_mean_record_bytes` is passed as ``width``.
    """
    writer = storage.make_overwrite_writer(rows, path, *partition_columns).options(
        **(_GZIP_OPTIONS if compress else {})
    )
    if small_parts:
        writer = writer.option("maxRecordsPerFile", _records_per_part(rows, width))
    writer.csv(path, emptyValue="", timestampFormat=_TIMESTAMP_FORMAT, **_CSV_OPTIONS)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_csv`, which needs no dialect detection."""
    return spark.read.csv(storage.escape_glob(path), multiLine=True, **_CSV_OPTIONS)


def split_path(output: str, split: str) -> str:
    """Return the partition path that :func:`write_splits` uses for a split."""
    return f"{output}/splits/{_SPLIT_PARTITION_COLUMN}={split}"


def write_splits(
    rows: DataFrame,
    output: str,
    split: str = "split",
    columns: Sequence[ColumnOrName] = ("*",),
    compress: bool = False,
    width: float | None = None,
) -> None:
    """Write ``columns`` as CSV partitioned by split, with size-limited part files.

    Rows whose ``split`` is not train, val or test are dropped. An empty split gets a header-only
    file. See :func:`write_csv` for ``compress`` and ``width``.
    """
    selected_df = rows.select(*columns)
    if _SPLIT_PARTITION_COLUMN in map(str.lower, selected_df.columns):
        raise ValueError(
            f"The column name {_SPLIT_PARTITION_COLUMN!r} is taken by the split folders."
        )
    output_df = rows.filter(col(split).isin(*SPLITS)).select(
        *columns, col(split).alias(_SPLIT_PARTITION_COLUMN)
    )
    path = f"{output}/splits"
    # One concurrent writer per split avoids a per-task sort, which would spill to disk.
    with default_setting(rows.sparkSession, _OPEN_FILES_SETTING, len(SPLITS) + 1):
        write_csv(
            output_df,
            path,
            _SPLIT_PARTITION_COLUMN,
            compress=compress,
            small_parts=True,
            width=width,
        )
    for name in SPLITS:
        if not storage.exists(rows.sparkSession, split_path(output, name)):
            write_csv(selected_df.limit(0), split_path(output, name), compress=compress)


def write_with_split(
    rows: DataFrame, output: str, compress: bool = False, width: float | None = None
) -> str:
    """Write all splits as a single CSV dataset and return its path."""
    path = f"{output}/combined"
    write_csv(rows, path, compress=compress, small_parts=True, width=width)
    return path
