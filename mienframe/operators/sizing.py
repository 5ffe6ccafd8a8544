"""Utilities for partition sizing, caching and small driver-side tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 100_000
MIN_ROWS_PER_TASK = 2000
ROWS_PER_SHORT_TASK = 1000


def task_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the number of tasks to use for an expensive stage.

    Uses ``spark.sql.shuffle.partitions``, reduced for small inputs, but at least one task per core.
    """
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is not None:
        n_tasks = min(n_tasks, n_rows // MIN_ROWS_PER_TASK)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a large group: several per task to reduce hash collision skew."""
    return 8 * task_count(spark)


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Scans that already have at least one partition per core, as large scans do, are not shuffled.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= n_cores
        else scan.repartition(n_cores, *keys)
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Split about ``n_rows`` rows into partitions of bounded size, with the same number per core.

    Use this when processing a row costs far more than shuffling it. Scans are partitioned by byte
    size, so a straggler task could otherwise run for an hour while other cores sit idle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(1, math.ceil(n_rows / (n_cores * ROWS_PER_SHORT_TASK)))
    return rows.repartition(n_cores * partitions_per_core, *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    A DataFrame that was already cached remains cached on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return collected


def create_local_dataframe(
    spark: SparkSession, records: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without launching Spark tasks."""
    schema = StructType.fromDDL(schema_ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
