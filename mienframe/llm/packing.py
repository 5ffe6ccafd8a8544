"""Bin packing of document pieces into as few training sequences as possible, without splitting."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from mienframe.functions.expressions import named, unique_column_name
from mienframe.llm.bin_completion import complete_bins
from mienframe.operators.joins import store
from mienframe.operators.sizing import task_count
from mienframe.session import ship_package
from mienframe.storage import materialize

_MIN_STEPS = 100_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 150,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each of ``pieces`` (doc_id, piece, length, ...).

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so every shard has a
    representative length distribution and shard size is independent of corpus size. Bin completion
    packs each shard within a budget of search steps; every piece is placed regardless of the
    budget. Sharding adds less than one sequence per shard beyond that search, and the result does
    not depend on the input partitioning.

    Sequences are filled contiguously from offset 0. Duplicate rows are placed separately, and
    existing ``sequence_id`` and ``offset`` columns are replaced. A length outside 1 to
    ``capacity`` raises an error.
    """
    ship_package(pieces.sparkSession)
    stored = store(pieces.drop("sequence_id", "offset"))
    n_shards = max(-(-stored.n_rows // shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        lengths = shard["length"].to_pylist()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        max_steps = _MIN_STEPS + steps_per_piece * len(lengths)
        for local_id, sequence in enumerate(
            complete_bins(lengths, capacity, max_steps)
        ):
            offset = 0
            for length in sequence:
                row = rows_by_length[length].pop()
                sequence_ids[row], offsets[row] = local_id, offset
                offset += length
        sequence_ids = sequence_ids * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    hash_key = xxhash64("doc_id", "piece", "length")
    keyed = stored.rows.select(
        pmod(hash_key, n_shards).cast("int").alias("shard"),
        hash_key.alias("key"),
        coalesce("length", lit(0)).alias("length"),
        struct(*map(named, stored.rows.columns)).alias("row"),
    )
    schema_df = keyed.select(
        "row", col("key").alias("sequence_id"), col("key").alias("offset")
    )
    # The rows are small but packing is CPU-heavy, so Spark must not coalesce partitions by size.
    shards = keyed.repartitionById(
        min(n_shards, task_count(pieces.sparkSession)), "shard"
    )
    packed = shards.groupBy("shard").applyInArrow(
        pack_shard, schema_df.schema.toNullable()
    )
    return packed.select("row.*", "sequence_id", "offset")


def pack_with_ids(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Run :func:`pack_pieces` without the large ``ids`` column, so that it is shuffled only once.

    The ids are joined back on a materialized row id, since a ``doc_id`` may be null or duplicated.
    """
    pieces, row_id_col = pieces.drop("sequence_id", "offset"), unique_column_name(
        pieces, "number"
    )
    indexed = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    assignments = pack_pieces(
        indexed.select(row_id_col, "doc_id", "piece", "length"), capacity
    )
    assignments = assignments.select(row_id_col, "sequence_id", "offset")
    return indexed.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
