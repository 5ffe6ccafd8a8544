"""Mini-batch assignment and positional lookups using zero-based row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    sort_array,
    when,
)

from mienframe.defaults import BATCH_SIZE
from mienframe.functions.expressions import ColumnOrName, as_column, integer_divide
from mienframe.operators.joins import lookup_join
from mienframe.operators.ranking import with_ordered_row_number


def assign_batches(
    df: DataFrame,
    batch_size: int | Column = BATCH_SIZE,
    id_column: str = "row_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each group into batches in id order; the last batch may be smaller.

    Adds ``pos``, ``batch_id`` and ``batch_rows``, the size of the row's batch.
    """
    numbered = with_ordered_row_number(df, id_column, by, group_size="_size")
    batched = numbered.withColumn("batch_id", integer_divide("pos", batch_size))
    batch_rows = least(lit(batch_size), col("_size") - col("batch_id") * batch_size)
    return batched.withColumn("batch_rows", batch_rows.cast("int")).drop("_size")


def step_for_position(position: ColumnOrName, n_rows: int, n_steps: int) -> Column:
    """Map a row position to one of ``n_steps`` evenly sized, consecutive batches."""
    return integer_divide(as_column(position) * n_steps, max(n_rows, 1)).cast("int")


def batch_profile(
    batches: DataFrame, by: Sequence[str] = (), valid_column: str = "loads"
) -> DataFrame:
    """Return each batch's size, sorted distinct ``labels`` and number of bad images.

    An image counts as bad when ``valid_column`` is false.
    """
    return batches.groupBy(*by, "batch_id").agg(
        count("*").cast("int").alias("n_rows"),
        sort_array(collect_set("label")).alias("labels"),
        count_if(~col(valid_column)).cast("int").alias("n_bad_images"),
    )


def resolve_position(index: ColumnOrName, n_rows: int) -> Column:
    """Convert an index to a position, or null if out of range. Negatives count from the end."""
    index = as_column(index).cast("bigint")
    return when(index.between(0, n_rows - 1), index).when(
        index.between(-n_rows, -1), index + n_rows
    )


def select_rows_by_position(
    df: DataFrame, positions: DataFrame, id_column: str = "row_id"
) -> DataFrame:
    """Select the rows whose position in id order appears in ``positions.pos``.

    Each row is returned once, with its ``pos``. Only ids are shuffled to number the rows. The
    other columns are shuffled only if there are too many requested ids to broadcast.
    """
    requested_ids = with_ordered_row_number(df.select(id_column), id_column).join(
        positions.select("pos").distinct(), "pos"
    )
    return lookup_join(df, requested_ids, [id_column], salt_by=id_column)
