"""Locale-independent formatting of predictions for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit

from mienframe.functions.expressions import ColumnOrName, as_column


def _format_percent(confidence: ColumnOrName, decimals: int) -> Column:
    rounded = bround(confidence, decimals).cast(f"decimal(9,{decimals})")
    return concat(rounded.cast("string"), lit("%"))


def format_image_caption(pred_name: ColumnOrName, confidence: ColumnOrName) -> Column:
    """Format a caption such as ``anger (61%)``."""
    return concat(pred_name, lit(" ("), _format_percent(confidence, 0), lit(")"))


def format_row_caption(
    true_name: ColumnOrName, pred_name: ColumnOrName, confidence: ColumnOrName
) -> Column:
    """Format a caption such as ``True: sad | Pred: anger (61%)``; null if ``true_name`` is null."""
    pred_caption = format_image_caption(pred_name, confidence)
    return concat(lit("True: "), true_name, lit(" | Pred: "), pred_caption)


def format_report_line(
    pred: ColumnOrName, pred_name: ColumnOrName, confidence: ColumnOrName
) -> Column:
    """Like ``0 (anger) conf=61.3%``."""
    class_id = as_column(pred).cast("string")
    return concat(
        class_id, lit(" ("), pred_name, lit(") conf="), _format_percent(confidence, 1)
    )
