"""Read a run's training history and store the latest history per output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mienframe import storage
from mienframe.operators.histories import explode_history
from mienframe.operators.sizing import create_local_dataframe
from mienframe.sources.keyed_table import KeyedTable
from mienframe.sources.tables import SCHEMAS

HISTORY_SCHEMA = (
    "epoch int, train_loss double, train_acc double, val_loss double, val_acc double"
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a run's per-epoch metrics, or return an empty DataFrame if the path is missing."""
    if storage.exists(spark, path):
        return spark.read.schema(HISTORY_SCHEMA).parquet(storage.escape_glob(path))
    return create_local_dataframe(spark, [], HISTORY_SCHEMA)


class HistoryStore:
    """Training histories keyed by output folder. A later run fully replaces an earlier one."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(SCHEMAS["run_histories"])
        self._table = KeyedTable(
            spark, path, schema, ["out_dir"], ["saved_at", "run_id"]
        )

    def merge(self, histories: DataFrame) -> None:
        """Upsert newly saved runs. The merge is idempotent and order-independent."""
        self._table.upsert(histories)

    def load(self, out_dir: str | None = None) -> DataFrame:
        """Return per-epoch metrics for ``out_dir`` (possibly empty), or all folders by default."""
        runs = self._table.read().drop("saved_at")
        return explode_history(
            runs if out_dir is None else runs.filter(col("out_dir") == out_dir)
        )
