"""Exact row numbers and running sums for groups too large for one task.

A window partitioned by class or split would send much of the data to a single task. Instead,
each group is divided into order-preserving buckets. Windows run within each bucket, and a small
table of bucket totals provides the offset from preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from mienframe.functions.expressions import ColumnOrName
from mienframe.operators.joins import lookup_join
from mienframe.operators.sizing import bucket_count

_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32


def _hash_bucket(spark: SparkSession, key: ColumnOrName) -> Column:
    bits = math.ceil(math.log2(bucket_count(spark)))
    return shiftright(key, 64 - bits)


def with_range_bucket(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a bucket ID that splits a numeric column into ascending ranges of similar row counts.

    As in Spark's range partitioning, boundaries come from a bounded sample and affect only load
    balance. They are constants, so a recomputed task assigns the same buckets.
    """
    sample_size = _SAMPLES_PER_RANGE * min(_MAX_RANGES, bucket_count(df.sparkSession))
    fraction = min(1.0, sample_size / max(df.count(), 1))
    samples = (
        df.select(col(column).cast("double")).sample(fraction, seed=0).toArrow()[0]
    )
    boundaries = np.unique(samples)[::_SAMPLES_PER_RANGE].tolist() or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol=name
    )
    return bucketizer.transform(df).withColumn(name, col(name).cast("int"))


def _sum_preceding_buckets(
    column: str, group_columns: Sequence[ColumnOrName], bucket: ColumnOrName
) -> Column:
    window = (
        Window.partitionBy(*group_columns)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    bucket: Column,
    order: Sequence[ColumnOrName],
    group_size: str | None = None,
) -> DataFrame:
    """Add an inclusive per-group running sum for each named expression in ``values``.

    ``bucket`` must be non-decreasing when sorted by ``order``. If set, ``group_size`` names an
    additional output column for the group's row count.
    """
    bucketed = df.withColumn("_cell", struct(*by, bucket.alias("_bucket")))
    group_columns = [col("_cell")[key] for key in by]
    subtotals = bucketed.groupBy("_cell").agg(
        count("*").alias("_rows"),
        *(F.sum(value).alias(name) for name, value in values.items()),
    )
    preceding_sums = [
        _sum_preceding_buckets(name, group_columns, "_cell._bucket").alias(name)
        for name in values
    ]
    n_rows = F.sum("_rows").over(Window.partitionBy(*group_columns))
    offsets = subtotals.select(
        "_cell", struct(*preceding_sums).alias("_before"), n_rows.alias("_rows")
    )

    window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = bucketed.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )
    result_columns = {name: col("_before")[name] + col(name) for name in values}
    if group_size:
        result_columns[group_size] = col("_rows")
    # A sort-merge join reuses the window's shuffle and sort, so rows are shuffled only once.
    joined = partial_sums.join(offsets.hint("merge"), "_cell")
    return joined.withColumns(result_columns).drop("_cell", "_before", "_rows")


def _with_row_number(
    df: DataFrame,
    name: str,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[ColumnOrName],
    group_size: str | None = None,
) -> DataFrame:
    numbered = with_running_sums(df, {name: lit(1)}, by, bucket, order, group_size)
    return numbered.withColumn(name, col(name) - 1)


def with_ordered_row_number(
    df: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    name: str = "pos",
    group_size: str | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, ordered by ascending numeric ID."""
    bucketed = with_range_bucket(df, id_column, "_range")
    return _with_row_number(
        bucketed, name, by, col("_range"), [id_column], group_size
    ).drop("_range")


def with_random_row_number(
    df: DataFrame,
    key: Column,
    id_column: str,
    by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, ordered by a ``random_key``."""
    return _with_row_number(
        df, name, by, _hash_bucket(df.sparkSession, key), [key, id_column]
    )


def find_keys_at_ranks(
    df: DataFrame,
    key: Column,
    by: Sequence[str],
    get_ranks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``random_key`` values at the requested ascending ranks within each group.

    ``get_ranks`` takes the group sizes (``by``, ``n``) and returns ``by`` plus one column per
    requested 0-based rank. The result has the same columns, each holding the key at that rank, or
    null if the rank is out of range. Groups with no rank in range are omitted.

    Using these values as thresholds selects exact row counts without shuffling the rows. Only the
    keys in the few buckets that contain a requested rank are shuffled.
    """
    bucketed = df.select(*by, key.alias("_key")).withColumn(
        "_bucket", _hash_bucket(df.sparkSession, "_key")
    )
    histogram = bucketed.groupBy(*by, "_bucket").agg(count("*").alias("_rows"))
    ranks = get_ranks(histogram.groupBy(*by).agg(F.sum("_rows").alias("n")))
    rank_columns = [name for name in ranks.columns if name not in by]
    target_buckets = (
        histogram.withColumn("_start", _sum_preceding_buckets("_rows", by, "_bucket"))
        .join(ranks.unpivot(list(by), rank_columns, "_name", "_place"), list(by))
        .withColumn("_nth", col("_place") - col("_start") + 1)
        .filter(col("_nth").between(1, col("_rows")))
        .select(*by, "_bucket", "_name", "_nth")
    )
    rank_in_bucket = row_number().over(Window.partitionBy(*by, "_name").orderBy("_key"))
    return (
        lookup_join(bucketed, target_buckets, [*by, "_bucket"], salt_by="_key")
        .withColumn("_hit", rank_in_bucket == col("_nth"))
        .filter("_hit")
        .groupBy(*by)
        .agg(
            *(
                F.min(when(col("_name") == name, col("_key"))).alias(name)
                for name in rank_columns
            )
        )
    )
