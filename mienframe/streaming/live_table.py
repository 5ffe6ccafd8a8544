"""Write a stream to a table with exactly-once semantics across restarts.

Each job stores everything in its output directory: ``progress`` is the Spark checkpoint (offsets
and state) and ``table`` holds the results. Restarting there resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mienframe import storage
from mienframe.sources.keyed_table import KeyedTable

# Duplicates can arrive arbitrarily late, so deduplication state never expires and must be off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def _has_uncommitted_batch(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the latest micro-batch in the offset log is uncommitted."""
    last_planned_id, last_committed_id = (
        max(
            map(int, filter(str.isdigit, storage.list_names(spark, log_dir))),
            default=-1,
        )
        for log_dir in (f"{checkpoint_dir}/offsets", f"{checkpoint_dir}/commits")
    )
    return last_planned_id > last_committed_id


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"1 minute"``), else ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key
        for key in _ROCKSDB_STATE_CONF
        if large_state and spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    try:
        if not interval and _has_uncommitted_batch(spark, f"{output_dir}/progress"):
            # With some sources, Spark replays the uncommitted batch and stops without catching up.
            writer.start().awaitTermination()
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    interval: str | None = None,
    large_state: bool = False,
) -> LiveTable:
    """Upsert a streaming aggregate's changed rows into ``output_dir/table`` every micro-batch."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, f"{output_dir}/table", aggregated_df.schema, key_cols)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(
        start(spark, writer, output_dir, interval, large_state), table.read
    )
