"""Queries that validate, parse and export labelled datasets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, length, lit

from mienframe import storage
from mienframe.defaults import SPLITS
from mienframe.functions import pixels
from mienframe.functions.arrow import per_row
from mienframe.functions.expressions import evaluate_once
from mienframe.operators import batching, deliveries, splitting, validation
from mienframe.operators.joins import salted_join
from mienframe.operators.sizing import repartition_small_scan
from mienframe.plans import ingest, split
from mienframe.queries.project import (
    read_faces,
    read_faces_for_decoding,
    resolve_output_folder,
    with_class_names,
)
from mienframe.sources import csv
from mienframe.sources.tables import read_table


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files must be rejected for a missing label or pixel string."""
    return validation.check_required(read_faces(spark, data_dir), ["source_file"])


def coerce_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce labels to integers as the splitter does, using one rule per source file."""
    df = validation.coerce_labels(read_faces(spark, data_dir), ["source_file"])
    return df.select("row_id", "source_file", "label_rule", "label")


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's label independently, as the loader does, and add its class name."""
    df = validation.with_labels(read_faces(spark, data_dir)).select("row_id", "label")
    return with_class_names(df, data_dir, class_name="label")


def infer_side(
    spark: SparkSession, data_dir: str, side: int | None = None
) -> DataFrame:
    """Infer each source file's image side length from its first row and count mismatched rows."""
    return validation.infer_side(
        read_faces_for_decoding(spark, data_dir), ["source_file"], side=side
    )


def _summarize_image(picture: np.ndarray) -> tuple:
    return len(picture), ";".join(map(pixels.format_values, picture)), picture.mean()


def decode_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image as ``;``-separated pixel rows, or the reason decoding failed."""
    schema = "side int, image string, mean_pixel double"
    summary = per_row(
        "listing", _summarize_image, schema, pixels.decode_pixels("pixels")
    )
    df = read_faces_for_decoding(spark, data_dir).withColumn(
        "listing", evaluate_once(summary)
    )
    status = pixels.decoding_status("pixels", "listing").alias("status")
    return df.select("row_id", status, "listing.*")


def ingest_faces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid rows to a typed table, quarantine the rest and reconcile both per source file."""
    folder = resolve_output_folder(spark, output, "ingest_faces")
    samples, quarantine_df = ingest.ingest_faces(
        read_faces_for_decoding(spark, data_dir), folder
    )
    valid_df = samples.select(
        "source_file",
        lit("ok").alias("status"),
        "label",
        pixels.pixel_sum("image").alias("sum"),
    )
    return (
        valid_df.unionByName(
            quarantine_df.select("source_file", "status"), allowMissingColumns=True
        )
        .groupBy("source_file", "status")
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("label_sum"),
            F.sum("sum").alias("pixel_sum"),
        )
    )


def rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the test row at each requested position, deduplicating retried requests."""
    test_df = read_faces(spark, data_dir, "test").select("row_id", "emotion", "pixels")
    position = batching.resolve_position("row_index", test_df.count()).alias("pos")
    requests = read_table(spark, data_dir, "row_requests").select(
        "request_id", position
    )
    matched_df = batching.select_rows_by_position(test_df, requests)
    joined_df = salted_join(
        requests.distinct(), matched_df, ["pos"], salt_by="request_id", how="left"
    )
    return joined_df.select(
        "request_id", isnotnull("pos").alias("found"), "pos", *test_df.columns
    )


def write_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the three source-defined splits as CSV datasets and return the written rows."""
    folder = resolve_output_folder(spark, output, "write_splits")
    csv.write_splits(
        read_faces_for_decoding(spark, data_dir, *SPLITS), folder, split="usage_tag"
    )
    split_dfs = {
        name: csv.read_written(spark, csv.split_path(folder, name)) for name in SPLITS
    }
    return splitting.union_splits(split_dfs).select(
        col("row_id").cast("bigint"), "split", "source_file", "emotion", "pixels"
    )


def union_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the three splits into one CSV with a split column and summarize the written rows."""
    combined_df = splitting.union_splits(
        {name: read_faces(spark, data_dir, name) for name in SPLITS}
    )
    path = csv.write_with_split(
        repartition_small_scan(combined_df, "row_id"),
        resolve_output_folder(spark, output, "union_splits"),
    )
    row_id = col("row_id").cast("bigint")
    return (
        csv.read_written(spark, path)
        .groupBy("split", "source_file")
        .agg(
            count("*").alias("n_rows"),
            F.min(row_id).alias("first_row_id"),
            F.max(row_id).alias("last_row_id"),
            coalesce(F.sum(length("pixels")), lit(0)).alias("pixel_chars"),
        )
    )


def _read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").select("file_id", "content")


def bind_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve the label and pixel columns of each delivered file under both matching rules.

    The saved ``bindings`` table also lists a file's available columns when resolution fails.
    """
    folder = resolve_output_folder(spark, output, "bind_columns")
    bindings = deliveries.bind_columns(_read_delivered_files(spark, data_dir))
    return storage.write_table(bindings, f"{folder}/bindings").drop("available_columns")


def split_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each delivered file independently and report the reason for any rejection."""
    files = repartition_small_scan(_read_delivered_files(spark, data_dir), "file_id")
    return split.split_csv_files(
        files, resolve_output_folder(spark, output, "split_csv_files")
    )
