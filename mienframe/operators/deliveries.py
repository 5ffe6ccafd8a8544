"""Parse batches of CSV files, each with its own dialect, header and validation status.

``files`` has one row per file, with its bytes in ``content``. Each file is validated within that
row before its records are exploded, so no shuffle is needed. Files too large for one row are
passed as ``headers`` and ``records``, in the format of ``sources.csv_records.LargeFiles``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from mienframe.functions import csv_text
from mienframe.functions.expressions import evaluate_once
from mienframe.functions.headers import (
    LABEL_ALIASES,
    MATCH_RULES,
    PIXEL_ALIASES,
    find_column_index,
)
from mienframe.functions.images import to_rgb
from mienframe.functions.labels import (
    coerce_label,
    extract_label,
    is_missing,
    is_plain_number,
)
from mienframe.functions.pixels import decode_pixels, square_side, token_count
from mienframe.operators.joins import lookup_join, materialize_and_cache


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, preventing Spark from inlining them into per-record loops."""
    for name, column in columns.items():
        df = df.withColumn(name, evaluate_once(column))
    return df


def _metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def _with_header(files: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        files,
        text=csv_text.decode_text("content"),
        delimiter=csv_text.detect_delimiter("text"),
        header=csv_text.split_cells(
            csv_text.extract_header("text", "delimiter"), "delimiter"
        ),
    )


def _with_records(files: DataFrame) -> DataFrame:
    raw_records = F.filter(
        csv_text.split_records("text", "delimiter"), lambda _, index: index > 0
    )
    records = transform(
        raw_records, lambda record: csv_text.split_cells(record, "delimiter")
    )
    return _with_columns_evaluated_once(_with_header(files), records=records)


def _resolve_column_roles(rule: str) -> Column:
    return struct(
        find_column_index("header", LABEL_ALIASES, rule).alias("label"),
        find_column_index("header", PIXEL_ALIASES, rule).alias("pixels"),
    )


def _cell_for_role(record: Column | str, role: str) -> Column:
    return get(record, col("roles")[role])


def _has_unbound_columns() -> Column:
    return isnull("roles.label") | isnull("roles.pixels")


def _any_record_matches(role: str, predicate: Callable[[Column], Column]) -> Column:
    return exists("records", lambda record: predicate(_cell_for_role(record, role)))


def explode_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with ``delimiter``, ``header``, ``record_no`` and ``cells``."""
    exploded = posexplode("records").alias("record_no", "cells")
    records = _with_records(files).select(
        *_metadata_columns(files), "delimiter", "header", exploded
    )
    return records.withColumn("record_no", col("record_no").cast("bigint"))


def explode_cells(records: DataFrame) -> DataFrame:
    """Return one row per record and header column; ``cell`` is text, or null if empty or absent."""

    def to_cell_struct(name: Column, index: Column) -> Column:
        cell = get("cells", index)
        cell_or_null = when(cell != "", cell).alias("cell")
        return struct(
            index.alias("column_no"),
            "delimiter",
            name.alias("column_name"),
            cell_or_null,
        )

    passthrough_columns = records.drop("delimiter", "header", "cells").columns
    cells = inline(transform("header", to_cell_struct))
    return records.select(*passthrough_columns, cells)


def bind_columns(files: DataFrame) -> DataFrame:
    """Resolve ``label_column`` and ``pixels_column`` for each file and ``match_rule``.

    If either is null, ``available_columns`` lists the columns in the file's header.
    """
    roles_by_rule = [
        struct(
            lit(rule).alias("match_rule"), _resolve_column_roles(rule).alias("roles")
        )
        for rule in MATCH_RULES
    ]
    resolved = _with_header(files).select(
        *_metadata_columns(files), "header", inline(array(roles_by_rule))
    )
    return resolved.select(
        *_metadata_columns(files),
        "match_rule",
        _cell_for_role("header", "label").alias("label_column"),
        _cell_for_role("header", "pixels").alias("pixels_column"),
        when(_has_unbound_columns(), coalesce("header", array())).alias(
            "available_columns"
        ),
    )


def _explode_accepted(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    accepted = when(col("file_status") == "ok", col("records"))
    exploded = posexplode_outer(accepted).alias("record_no", "cells")
    records = files.select(*passthrough_columns, "file_status", "roles", exploded)
    return records.withColumn("record_no", col("record_no").cast("bigint"))


def _resolve_image_side(first_record: Column, side: int | None) -> Column:
    inferred = square_side(token_count(_cell_for_role(first_record, "pixels")))
    return inferred if side is None else lit(side)


def _lacks_label(cell: Column) -> Column:
    return extract_label(cell).isNull()


def _loading_status(n_records: Column, any_lacks_label: Column) -> Column:
    return (
        when(_has_unbound_columns(), "no_columns")
        .when(n_records == 0, "no_records")
        .when(any_lacks_label, "bad_label")
        .when(isnull("side"), "bad_side")
        .otherwise("ok")
    )


def _parse_records(records: DataFrame, rgb: bool) -> DataFrame:
    fields = {
        "label": extract_label(_cell_for_role("cells", "label")),
        "pixels": _cell_for_role("cells", "pixels"),
    }
    grayscale = decode_pixels("pixels")
    decoded = _with_columns_evaluated_once(
        records.withColumns(fields), image=to_rgb(grayscale) if rgb else grayscale
    )
    has_expected_size = col("image.height").eqNullSafe(col("side"))
    return decoded.drop("cells", "roles").withColumns(
        {
            "image": when(has_expected_size, col("image")),
            "pixels": when(~has_expected_size, col("pixels")),
        }
    )


def load_files(
    files: DataFrame, side: int | None = None, rgb: bool = True
) -> DataFrame:
    """Parse each file's records into typed ``label`` and ``image`` columns.

    Images must match ``side``, which is inferred from the file's first record if omitted. A
    mismatched record gets a null image and keeps its raw ``pixels``. A file that cannot be loaded
    produces a single row, with the reason in ``file_status``.
    """
    validated = _with_columns_evaluated_once(
        _with_records(files),
        roles=_resolve_column_roles("loader"),
        side=_resolve_image_side(get("records", 0), side),
        file_status=_loading_status(
            size("records"), _any_record_matches("label", _lacks_label)
        ),
    )
    return _parse_records(
        _explode_accepted(validated, *_metadata_columns(files), "side"), rgb
    )


def load_records(
    headers: DataFrame, records: DataFrame, side: int | None = None, rgb: bool = True
) -> DataFrame:
    """Load large files like :func:`load_files`, validating them in a separate pass."""
    roles = headers.select("path", _resolve_column_roles("loader").alias("roles"))
    records_with_roles = lookup_join(records, roles, ["path"], salt_by="record_no")
    file_stats = records_with_roles.groupBy("path").agg(
        count("*").alias("n_records"),
        bool_or(_lacks_label(_cell_for_role("cells", "label"))).alias("unlabelled"),
        F.max(
            when(col("record_no") == 0, _resolve_image_side(col("cells"), side))
        ).alias("side"),
    )
    status = _loading_status(coalesce("n_records", lit(0)), col("unlabelled"))
    statuses = materialize_and_cache(
        roles.join(file_stats, "path", "left").withColumn("file_status", status)
    )
    is_ok = col("file_status") == "ok"
    file_columns = ("path", "side", "file_status")
    accepted = lookup_join(
        records, statuses.filter(is_ok), ["path"], "record_no", counts="n_records"
    )
    parsed = _parse_records(
        accepted.select(*file_columns, "roles", "record_no", "cells"), rgb
    )
    return parsed.unionByName(
        statuses.filter(~is_ok).select(*file_columns), allowMissingColumns=True
    )


def parse_records_for_split(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` and record ``cells``, coercing its label column as a whole.

    A file with unresolved columns, a missing cell or an invalid label produces a single row, with
    the reason in ``file_status``. A file with no records is reported the same way as ``too_small``.
    """
    status = (
        when(_has_unbound_columns(), "no_columns")
        .when(_any_record_matches("label", is_missing), "missing_label")
        .when(_any_record_matches("pixels", is_missing), "missing_pixels")
        .when(
            _any_record_matches(
                "label", lambda cell: isnull(coerce_label(cell, "plain"))
            ),
            "bad_label",
        )
        .when(size("records") == 0, "too_small")
        .otherwise("ok")
    )
    validated = _with_columns_evaluated_once(
        _with_records(files),
        roles=_resolve_column_roles("splitter"),
        plain=~_any_record_matches("label", lambda cell: ~is_plain_number(cell)),
        file_status=status,
    )

    def get_output_cell(_: Column, index: Column) -> Column:
        coerced = col("label").cast("string")
        return when(index == col("roles.label"), coerced).otherwise(get("cells", index))

    return (
        _explode_accepted(validated, *_metadata_columns(files), "header", "plain")
        .withColumn("label", coerce_label(_cell_for_role("cells", "label"), "plain"))
        .withColumn("cells", transform("header", get_output_cell))
        .drop("roles", "plain")
    )
