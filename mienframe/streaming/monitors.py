"""Streaming jobs that monitor model performance and training runs.

No job sets a watermark, so late rows are always counted and deduplication state never expires.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    date_from_unix_date,
    floor,
    isnotnull,
    timestamp_seconds,
    unix_seconds,
)

from mienframe.defaults import CLASS_NAMES, N_CLASSES
from mienframe.functions import scores
from mienframe.functions.pixels import decode_pixels
from mienframe.models.classifier import Network
from mienframe.operators import metrics
from mienframe.operators.batch_logs import epoch_metrics, run_progress
from mienframe.operators.classes import attach_class_names
from mienframe.operators.scoring import score_images
from mienframe.operators.sizing import cached, task_count
from mienframe.operators.validation import is_valid_class, with_labels
from mienframe.sources.keyed_table import KeyedTable
from mienframe.streaming.live_table import LiveTable, start_upsert_stream, start

_SCORE_KEY = ["run_id", "row_index"]
_HOUR, _DAY = 3600, 86400


def _periods_since_epoch(timestamp_col: str, period_seconds: int) -> Column:
    """Count whole periods since the Unix epoch (UTC), regardless of the session time zone."""
    return floor(unix_seconds(timestamp_col) / period_seconds)


def track_daily_accuracy(
    df: DataFrame,
    network: Network,
    output_dir: str,
    n_classes: int = N_CLASSES,
    interval: str | None = None,
) -> LiveTable:
    """Score incoming labelled rows and maintain loss and accuracy per UTC ``added_day``."""
    valid_df = with_labels(df).filter(is_valid_class("label", n_classes))
    # Repartition because a micro-batch may be one file, and scoring costs far more than a shuffle.
    repartitioned_df = valid_df.repartition(task_count(df.sparkSession), "row_id")
    evaluated_df = metrics.evaluate_predictions(
        score_images(repartitioned_df, network, decode_pixels("pixels"))
    )
    day = date_from_unix_date(_periods_since_epoch("added_at", _DAY).cast("int"))
    daily_df = metrics.evaluate(
        evaluated_df.withColumn("added_day", day), ["added_day"]
    ).drop("n_skipped")
    return start_upsert_stream(daily_df, ["added_day"], output_dir, interval)


def confusion(
    scored_df: DataFrame,
    output_dir: str,
    n_classes: int = N_CLASSES,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the non-zero cells of each run's confusion matrix."""
    evaluated_df = (
        metrics.evaluate_predictions(scored_df)
        .select(*_SCORE_KEY, "label", "pred")
        .filter(isnotnull("pred"))
    )
    counts_df = metrics.confusion_counts(
        evaluated_df.dropDuplicates(_SCORE_KEY), ["run_id"], n_classes
    )
    return start_upsert_stream(
        counts_df, ["run_id", "label", "pred"], output_dir, interval, large_state=True
    )


def track_hourly_predictions(
    scored_df: DataFrame,
    output_dir: str,
    class_names: Mapping[int, str] = CLASS_NAMES,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the row count and mean confidence per UTC hour and predicted class."""
    predictions_df = scored_df.filter(scores.all_finite("logits")).select(
        *_SCORE_KEY,
        timestamp_seconds(_periods_since_epoch("scored_at", _HOUR) * _HOUR).alias(
            "hour_start"
        ),
        scores.top_class("logits").alias("pred"),
        scores.confidence("logits").alias("confidence"),
    )
    hourly_df = (
        predictions_df.dropDuplicates(_SCORE_KEY)
        .groupBy("hour_start", "pred")
        .agg(count("*").alias("n"), avg("confidence").alias("mean_confidence"))
    )
    named_df = attach_class_names(hourly_df, class_names, pred_name="pred")
    return start_upsert_stream(
        named_df, ["hour_start", "pred"], output_dir, interval, large_state=True
    )


def track_training_progress(
    logs_df: DataFrame,
    output_dir: str,
    stop_accuracy: float,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each run's batch count, best epoch and stop epoch, including late-arriving logs.

    Per-epoch metrics are also stored, in ``output_dir/epochs``. Each micro-batch upserts the
    changed epochs and then recomputes the affected runs.
    """
    spark = logs_df.sparkSession
    metrics_df = epoch_metrics(logs_df)
    epochs_table = KeyedTable(
        spark, f"{output_dir}/epochs", metrics_df.schema, ["run_id", "epoch"]
    )
    schema = run_progress(metrics_df, stop_accuracy).schema
    runs_table = KeyedTable(spark, f"{output_dir}/table", schema, ["run_id"])

    def upsert_progress(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            epochs_table.upsert(batch_df, batch_id)
            affected_df = epochs_table.read(
                batch_df.select("run_id").distinct(), batch_id
            )
            runs_table.upsert(run_progress(affected_df, stop_accuracy), batch_id)

    writer = metrics_df.writeStream.outputMode("update").foreachBatch(upsert_progress)
    return LiveTable(
        start(spark, writer, output_dir, interval, large_state=True), runs_table.read
    )
