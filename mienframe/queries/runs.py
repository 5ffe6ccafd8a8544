"""Queries for monitoring and comparing training runs using their batch logs and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from mienframe.operators import batch_logs, charts, histories
from mienframe.queries.project import STOP_ACCURACY, resolve_output_folder
from mienframe.queries.scores import accuracy
from mienframe.sources.histories import HistoryStore
from mienframe.sources.tables import read_table


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_histories").select(
        "run_id", *histories.METRIC_COLUMNS
    )


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running training loss and accuracy per run and epoch, every 50 batches."""
    return batch_logs.running_metrics(read_table(spark, data_dir, "batch_logs"))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the batch logs of in-progress runs into per-epoch metrics."""
    return batch_logs.epoch_metrics(read_table(spark, data_dir, "batch_logs")).drop(
        "n_batches"
    )


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which each run saved a new best model, flagging the final best."""
    return histories.best_epochs(_read_histories(spark, data_dir))


def early_stop(
    spark: SparkSession, data_dir: str, stop_at: float = STOP_ACCURACY
) -> DataFrame:
    """Simulate early stopping for each finished run to show the epochs saved and accuracy lost."""
    return histories.simulate_early_stopping(_read_histories(spark, data_dir), stop_at)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of each run's accuracy and loss curves."""
    return histories.learning_curves(_read_histories(spark, data_dir))


def curve_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's accuracy and loss charts as SVG."""
    return charts.render_curve_charts(learning_curves(spark, data_dir), ["run_id"])


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by best validation accuracy and join their test accuracy."""
    ranked_df = histories.rank_runs(_read_histories(spark, data_dir))
    return ranked_df.join(accuracy(spark, data_dir), "run_id", "full").select(
        "run_id",
        "place",
        "best_epoch",
        "best_val_acc",
        coalesce("n_rows", lit(0)).alias("n_test"),
        when(col("n_rows") > 0, col("accuracy")).alias("test_acc"),
    )


def history_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved histories into the store and return each output folder's current epochs."""
    store = HistoryStore(
        spark, f"{resolve_output_folder(spark, output, 'history_store')}/store"
    )
    store.merge(read_table(spark, data_dir, "run_histories"))
    return store.load().select("out_dir", "epoch", "run_id", *histories.METRIC_COLUMNS)
