"""Broadcast and salted lookup joins for skewed join keys, such as class labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mienframe.operators.sizing import bucket_count
from mienframe.storage import materialize

MAX_LOCAL_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 << 20
# Per-row hash table overhead in bytes, excluding the row's values.
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared storage, with its row count and estimated in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the uncompressed size of a value in bytes."""
    match data_type:
        case StringType() | BinaryType():
            n_bytes = octet_length(value)
        case ArrayType(elementType=item_type):
            n_bytes = aggregate(
                value, lit(0.0), lambda acc, x: acc + _estimate_bytes(x, item_type)
            )
        case MapType(keyType=key_type, valueType=item_type):
            n_bytes = _estimate_bytes(map_keys(value), ArrayType(key_type))
            n_bytes += _estimate_bytes(map_values(value), ArrayType(item_type))
        case StructType():
            n_bytes = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case _:
            return lit(8)
    return coalesce(n_bytes, lit(0)) + 8


def store(df: DataFrame) -> MaterializedTable:
    """Materialize a DataFrame to shared storage and measure its size in the same pass."""
    observation = Observation()
    total_bytes = F.sum(_estimate_bytes(struct("*"), df.schema) + _ROW_OVERHEAD)
    materialized = materialize(
        df.observe(observation, count("*").alias("rows"), total_bytes.alias("bytes"))
    )
    metrics = observation.get
    return MaterializedTable(materialized, metrics["rows"], int(metrics["bytes"] or 0))


def materialize_and_cache(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, returning an in-memory local relation if it is small enough."""
    if df.isLocal():
        return df
    materialized = store(df)
    if materialized.n_rows > MAX_LOCAL_ROWS or not materialized.fits_broadcast:
        return materialized.rows
    return df.sparkSession.createDataFrame(
        materialized.rows.toArrow(), materialized.rows.schema
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Broadcast-join ``lookup`` to ``df``, falling back to :func:`salted_join` if it is large."""
    if isinstance(lookup, DataFrame):
        if lookup.isLocal():
            return df.join(broadcast(lookup), list(keys), how)
        lookup = store(lookup)
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.rows), list(keys), how)
    return salted_join(df, lookup.rows, keys, salt_by, how, counts)


def fetch_rows_by_key(
    df: DataFrame, requests: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join narrow ``requests`` to the wide rows of ``df``, shuffling ``df`` at most once.

    ``salt_by`` names a column that varies across requests for the same row.
    """
    materialized = store(requests)
    if materialized.fits_broadcast:
        return df.join(broadcast(materialized.rows), list(keys))
    return salted_join(materialized.rows, df, keys, salt_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Perform an inner or left-type join, salting hot keys to spread them across tasks.

    ``salt_by`` names a column that varies within each key; if it is itself a join key, no salting
    is needed. ``counts`` names a column of ``lookup`` holding the row count per key. If omitted,
    the counts are computed from ``df`` first. Only hot keys are split.
    """
    if salt_by in keys:
        return df.join(lookup.hint("merge"), list(keys), how)
    # Cast keys to their types in ``df`` before hashing so both sides get the same salt count.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    df, lookup = df.withColumn("_salt", key_hash), lookup.withColumn("_salt", key_hash)
    n_salts = _salt_count(
        lookup.groupBy("_salt").max(counts) if counts else df.groupBy("_salt").count()
    )
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _salt_count(key_counts: DataFrame) -> Column:
    """Return the number of salt values per key, given each key's hash and row count.

    A key is hot if it holds more than ``1 / bucket_count`` of the rows, which bounds the number of
    hot keys. Salt counts are powers of two, so the expression needs only a few ``IN`` predicates.
    """
    hash_column, count_column = key_counts.columns
    total = key_counts.agg(F.sum(count_column)).scalar()
    n_salts = least(
        count_column,
        try_divide(count_column, total) * bucket_count(key_counts.sparkSession),
    )
    hot_keys = key_counts.select(
        hash_column, ceil(log2(n_salts)).alias("level")
    ).filter("level > 0")
    cases = [
        f"WHEN {hash_column} IN ({', '.join(str(row[hash_column]) for row in group)}) THEN {1 << exponent}"
        for exponent, group in groupby(
            sorted(hot_keys.collect(), key=itemgetter(1)), itemgetter(1)
        )
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)
