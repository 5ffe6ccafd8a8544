"""Streaming jobs that process all available data in a project's tables and then stop.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from mienframe.functions.expressions import integer_divide
from mienframe.functions.pixels import pixel_sum
from mienframe.queries.project import (
    STOP_ACCURACY,
    load_deployed_network,
    resolve_output_folder,
)
from mienframe.sources.tables import read_class_names, stream_table
from mienframe.streaming import arrivals, monitors


def stream_load_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into the sample table and return a load summary per file."""
    files_df = stream_table(spark, data_dir, "csv_files")
    ingested_df = arrivals.load_csv(
        files_df, resolve_output_folder(spark, output, "stream_load_csv")
    ).result()
    grey_sum = integer_divide(pixel_sum("image"), col("image.channels"))
    aggregations = {
        "side": F.max("side"),
        "n_loaded": count_if(col("table") == "samples"),
        "n_refused": count_if(col("table") == "quarantine"),
        "pixel_sum": coalesce(F.sum(grey_sum), lit(0)),
    }
    is_accepted = col("status") == "ok"
    return (
        ingested_df.withColumnRenamed("file_status", "status")
        .groupBy("file_id", "status")
        .agg(
            *(
                when(is_accepted, expr).alias(name)
                for name, expr in aggregations.items()
            )
        )
    )


def stream_class_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each class's row counts per split and its training weight."""
    stream = arrivals.track_class_weights(
        stream_table(spark, data_dir, "face_rows"),
        resolve_output_folder(spark, output, "stream_class_weights"),
        read_class_names(spark, data_dir),
    )
    return stream.result().select(
        "label", "class_name", "n_train", "n_val", "n_test", "weight"
    )


def stream_predict_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the prediction for the latest image uploaded to each path."""
    stream = arrivals.predict_uploads(
        stream_table(spark, data_dir, "image_files"),
        load_deployed_network(spark, data_dir),
        resolve_output_folder(spark, output, "stream_predict_images"),
        read_class_names(spark, data_dir),
    )
    return stream.result().drop("modified_at")


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the deployed model's loss and accuracy on the rows added each day."""
    return monitors.track_daily_accuracy(
        stream_table(spark, data_dir, "face_rows"),
        load_deployed_network(spark, data_dir),
        resolve_output_folder(spark, output, "stream_daily_accuracy"),
    ).result()


def stream_training_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each active run's progress, best epoch so far and early stopping status."""
    folder = resolve_output_folder(spark, output, "stream_training_monitor")
    logs_df = stream_table(spark, data_dir, "batch_logs")
    return monitors.track_training_progress(logs_df, folder, STOP_ACCURACY).result()


def stream_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each run's confusion matrix counts as scores arrive."""
    folder = resolve_output_folder(spark, output, "stream_confusion")
    return monitors.confusion(
        stream_table(spark, data_dir, "sample_scores"), folder
    ).result()


def stream_hourly_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the hourly count and mean confidence of each predicted class."""
    stream = monitors.track_hourly_predictions(
        stream_table(spark, data_dir, "sample_scores"),
        resolve_output_folder(spark, output, "stream_hourly_predictions"),
        read_class_names(spark, data_dir),
    )
    return stream.result().select(
        "hour_start", "pred", "pred_name", "n", "mean_confidence"
    )
