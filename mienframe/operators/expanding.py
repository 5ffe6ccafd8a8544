"""Flat-map DataFrame rows with a Python function, e.g. to expand a path into its contents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mienframe.session import ship_package

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024


def to_arrow_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Yield rows as Arrow batches, flushing by estimated size to handle large binary values."""
    arrow_schema = to_arrow_schema(schema)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. Omitted columns are null."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        return to_arrow_batches(
            (output_row for row in input_rows for output_row in func(row)), schema
        )

    return df.mapInArrow(expand_partition, schema)
