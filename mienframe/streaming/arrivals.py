"""Streaming jobs for incoming CSV files, labelled rows and uploaded images."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from mienframe.defaults import CLASS_NAMES, SPLITS
from mienframe.functions.expressions import evaluate_once
from mienframe.models.classifier import Network
from mienframe.operators.classes import (
    attach_class_names,
    inverse_frequency,
    split_counts,
)
from mienframe.operators.deliveries import load_files
from mienframe.operators.scoring import image_logits, predict
from mienframe.operators.sizing import repartition_small_scan
from mienframe.operators.validation import filter_labelled_rows
from mienframe.plans.ingest import route_records
from mienframe.sources.images import decode_picture
from mienframe.sources.keyed_table import KeyedTable
from mienframe.storage import escape_glob
from mienframe.streaming.live_table import LiveTable, start

_PREDICTIONS_SCHEMA = """file_path string, modified_at timestamp, image_id bigint, status string,
    pred int, pred_name string, confidence double"""


def load_csv(
    files_df: DataFrame,
    output_dir: str,
    image_size: int | None = None,
    rgb: bool = True,
    interval: str | None = None,
) -> LiveTable:
    """Append records from incoming CSV files to the sample table and quarantine invalid ones.

    ``Loaded.of`` splits the stored rows into samples, quarantined records and rejected files.
    """
    spark = files_df.sparkSession
    path = f"{output_dir}/tables"
    routed_df = route_records(load_files(files_df, image_size, rgb))
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("table")
        .option("path", path)
    )
    query = start(spark, writer, output_dir, interval)
    return LiveTable(
        query, lambda: spark.read.schema(routed_df.schema).parquet(escape_glob(path))
    )


def track_class_weights(
    df: DataFrame,
    output_dir: str,
    class_names: Mapping[int, str] = CLASS_NAMES,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the per-split row counts and the training weight of each class."""
    spark = df.sparkSession
    labelled_df = filter_labelled_rows(df.filter(col("usage_tag").isin(*SPLITS)))
    counts_df = attach_class_names(
        split_counts(labelled_df, split="usage_tag"), class_names, class_name="label"
    )
    schema = StructType(list(counts_df.schema)).add("weight", "double")
    table = KeyedTable(spark, f"{output_dir}/table", schema, ["label"])

    # One new row changes the weight of every class, so each micro-batch rewrites all of them.
    def upsert_weights(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("weight", inverse_frequency("n_train")), batch_id
        )

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(upsert_weights)
    return LiveTable(start(spark, writer, output_dir, interval), table.read)


def predict_uploads(
    uploads_df: DataFrame,
    network: Network,
    output_dir: str,
    class_names: Mapping[int, str] = CLASS_NAMES,
    interval: str | None = None,
) -> LiveTable:
    """Upsert the prediction for the latest version of each ``file_path``, even if unreadable.

    Versions are ordered by ``modified_at`` and then ``image_id``, not by arrival time.
    """
    spark = uploads_df.sparkSession
    schema = StructType.fromDDL(_PREDICTIONS_SCHEMA)
    table = KeyedTable(
        spark, f"{output_dir}/table", schema, ["file_path"], ["modified_at", "image_id"]
    )

    logits = evaluate_once(image_logits(decode_picture("content"), network))
    status = when(isnull("pred"), "unreadable").otherwise("ok")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = predict(
            repartition_small_scan(batch_df, "image_id").withColumn("logits", logits),
            class_names,
        )
        table.upsert(predictions_df.withColumn("status", status), batch_id)

    writer = uploads_df.writeStream.foreachBatch(score_batch)
    return LiveTable(start(spark, writer, output_dir, interval), table.read)
