"""Validate and parse raw rows whose ``emotion`` and ``pixels`` columns are still strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from mienframe.defaults import N_CLASSES
from mienframe.functions.expressions import ColumnOrName, as_column, evaluate_once
from mienframe.functions.labels import (
    coerce_label,
    extract_label,
    is_missing,
    is_plain_number,
)
from mienframe.functions.pixels import decode_pixels, square_side, token_count
from mienframe.functions.scores import all_finite
from mienframe.operators.joins import lookup_join


def check_required(
    df: DataFrame,
    by: Sequence[str] = (),
    label: ColumnOrName = "emotion",
    pixels: ColumnOrName = "pixels",
) -> DataFrame:
    """Count missing labels and pixel strings per dataset and report the result in ``verdict``."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(is_missing(label)).alias("missing_labels"),
        count_if(is_missing(pixels)).alias("missing_pixels"),
    )
    verdict = (
        when(col("missing_labels") > 0, "missing_label")
        .when(col("missing_pixels") > 0, "missing_pixels")
        .otherwise("ok")
    )
    return counts_df.withColumn("verdict", verdict)


def coerce_labels(
    df: DataFrame,
    by: Sequence[str] = (),
    id_column: str = "row_id",
    text: str = "emotion",
    numeric: bool | None = None,
) -> DataFrame:
    """Parse ``label`` using one ``label_rule`` per dataset, dropping rows with no label text.

    The rule is ``numeric`` if all of the dataset's labels are plain numbers, otherwise ``digits``.
    Inferring the rule requires an extra scan; pass ``numeric`` to skip it.
    """
    labelled_df = df.filter(~is_missing(text))
    rules_df = labelled_df.groupBy(*by).agg(
        bool_and(is_plain_number(text)).alias("_numeric")
    )
    if numeric is not None:
        flagged_df = labelled_df.withColumn("_numeric", lit(numeric))
    elif by:
        flagged_df = lookup_join(labelled_df, rules_df, by, salt_by=id_column)
    else:
        flagged_df = labelled_df.withColumn("_numeric", lit(bool(rules_df.first()[0])))
    columns = {
        "label_rule": when(col("_numeric"), "numeric").otherwise("digits"),
        "label": coerce_label(text, "_numeric"),
    }
    return flagged_df.withColumns(columns).drop("_numeric")


def infer_side(
    df: DataFrame,
    by: Sequence[str] = (),
    id_column: str = "row_id",
    side: int | None = None,
) -> DataFrame:
    """Infer each dataset's image side length from its first row and count size mismatches.

    If provided, ``side`` overrides the inferred value.
    """
    size_counts = df.groupBy(*by, token_count("pixels").alias("size")).agg(
        count("*").alias("n"), F.min(id_column).alias("first_id")
    )
    n_tokens = min_by("size", "first_id")
    n_rows = F.sum("n")
    if side is None:
        resolved_side = square_side(n_tokens)
        n_matching = min_by("n", "first_id")
    else:
        size_matches = col("size") == side * side
        resolved_side = lit(side)
        n_matching = F.sum(when(size_matches, col("n")).otherwise(0))
    return size_counts.groupBy(*by).agg(
        F.min("first_id").alias(f"first_{id_column}"),
        n_tokens.alias("n_tokens"),
        resolved_side.alias("side"),
        n_rows.alias("n_rows"),
        (n_rows - n_matching).alias("n_other"),
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Add an integer ``label`` parsed from ``emotion``, or null if it cannot be parsed."""
    return df.withColumn("label", extract_label("emotion"))


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Add ``label`` and drop rows where it is null."""
    return with_labels(df).filter(isnotnull("label"))


def decode_valid_images(df: DataFrame) -> DataFrame:
    """Replace ``pixels`` with the decoded ``image``, dropping rows that fail to decode."""
    decoded_df = df.withColumn("image", evaluate_once(decode_pixels("pixels")))
    return decoded_df.filter(isnotnull("image")).drop("pixels")


def is_valid_class(label: ColumnOrName, n_classes: int = N_CLASSES) -> Column:
    """Check that the label is in the range ``[0, n_classes - 1]``."""
    return as_column(label).between(0, n_classes - 1)


def is_usable(n_classes: int = N_CLASSES) -> Column:
    """Check that a parsed row has a valid ``label`` and an ``image``, without reading pixels."""
    return coalesce(
        is_valid_class("label", n_classes) & isnotnull("image.height"), lit(False)
    )


def filter_usable_rows(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Parse ``label`` and ``image``, keeping only rows where both are valid."""
    return decode_valid_images(
        with_labels(df).filter(is_valid_class("label", n_classes))
    )


def has_valid_features(n_features: int) -> Column:
    """Check that ``features`` contains exactly ``n_features`` values, all finite."""
    return (size("features") == n_features) & all_finite("features")


def filter_usable_features(
    df: DataFrame, n_features: int, n_classes: int = N_CLASSES
) -> DataFrame:
    """Keep rows whose label and feature vector are valid for a head of the given shape."""
    return df.filter(
        is_valid_class("label", n_classes) & has_valid_features(n_features)
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``label``, ``image`` and a ``status`` that is ``ok`` or names the first failed check."""
    status = (
        when(is_missing("emotion"), "missing_label")
        .when(is_missing("pixels"), "missing_pixels")
        .when(isnull("label"), "bad_label")
        .when(isnull("image"), "bad_pixels")
        .otherwise("ok")
    )
    parsed_df = with_labels(df).withColumn(
        "image", evaluate_once(decode_pixels("pixels"))
    )
    return parsed_df.withColumn("status", status)
