"""Schemas and readers for a project's Parquet tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mienframe.operators.sizing import collect_small
from mienframe.storage import escape_glob

# Spark ignores files this much older than the newest file; the default is only one week.
_MAX_FILE_AGE = "36500d"

SCHEMAS = {
    # Records from labelled image CSVs, with cells as raw strings. row_id defines their order.
    "face_rows": """row_id bigint, source_file string, emotion string, pixels string,
        usage_tag string, added_at timestamp""",
    # Raw CSV files, each a separate dataset.
    "csv_files": "file_id bigint, file_path string, content binary, modified_at timestamp",
    # Images uploaded for prediction. Overwriting a file adds another row with the same path.
    "image_files": "image_id bigint, file_path string, content binary, modified_at timestamp",
    # Backbone features cached from earlier extractions.
    "face_features": "sample_id bigint, usage_tag string, label int, features array<float>",
    # Raw outputs of each run's model on its test set. May contain duplicate rows.
    "sample_scores": """run_id bigint, row_index bigint, label int, logits array<float>,
        scored_at timestamp""",
    # One record per mini-batch of the runs in progress. May contain duplicate rows.
    "batch_logs": """run_id bigint, epoch int, phase string, batch_index bigint, n_rows int,
        mean_loss double, n_correct int, logged_at timestamp""",
    # Metrics for each completed run, with one array element per epoch.
    "run_histories": """run_id bigint, out_dir string, saved_at timestamp,
        train_loss array<double>, train_acc array<double>,
        val_loss array<double>, val_acc array<double>""",
    # Prediction requests by test row index. Retries produce duplicate rows.
    "row_requests": "request_id bigint, row_index bigint, requested_at timestamp",
    "class_names": "label bigint, class_name string",
    "backbone_layers": """layer_no bigint, shape array<int>, stride int, padding int,
        weights array<float>, bias array<float>""",
    "head_checkpoints": "checkpoint_name string, weights array<array<double>>, bias array<double>",
    # Complete classifiers in ONNX format.
    "exported_networks": "network_id bigint, network_name string, content binary",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(folder, name))
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 100 << 30
) -> DataFrame:
    """Read a table as a file stream, processing existing files first and then new arrivals."""
    # File streams require a folder or a glob. Using a glob also supports single-file tables.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(
        table_path(escape_glob(folder), "{" + name + "}")
    )


def read_class_names(spark: SparkSession, folder: str) -> dict[int, str]:
    return dict(collect_small(read_table(spark, folder, "class_names"), "class names"))
