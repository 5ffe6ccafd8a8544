"""Queries for class labels, class distributions and training weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, size

from mienframe import storage
from mienframe.functions.expressions import evaluate_once
from mienframe.functions.pixels import decode_pixels, mean_pixel
from mienframe.operators import classes, splitting
from mienframe.operators.joins import materialize_and_cache
from mienframe.operators.validation import (
    is_valid_class,
    filter_labelled_rows,
    with_labels,
)
from mienframe.queries.project import (
    read_faces,
    read_faces_for_decoding,
    read_labelled_faces,
    resolve_output_folder,
    with_class_names,
)
from mienframe.sources.summaries import write_summary


def class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels in ascending order, with their class names."""
    labels = classes.class_list(read_labelled_faces(spark, data_dir))
    return with_class_names(labels, data_dir, class_name="label")


def class_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one class manifest per source file as JSON Lines, then read back the result."""
    path = f"{resolve_output_folder(spark, output, 'class_manifest')}/manifests"
    manifests = classes.class_manifests(
        filter_labelled_rows(read_faces(spark, data_dir)), ["source_file"]
    )
    storage.make_overwrite_writer(manifests, path).json(path)
    return spark.read.json(storage.escape_glob(path), manifests.schema).select(
        "source_file",
        size("classes").alias("n_classes"),
        classes.manifest_json().alias("manifest"),
    )


def class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The size and share of each class, overall and per split; also written as ``summary.json``."""
    distribution = materialize_and_cache(
        classes.class_distribution(
            filter_labelled_rows(read_faces(spark, data_dir)), "usage_tag"
        )
    )
    write_summary(
        distribution, resolve_output_folder(spark, output, "class_distribution")
    )
    named_df = with_class_names(distribution, data_dir, class_name="label")
    return named_df.select("split", "label", "class_name", "n", "split_size", "share")


def dataset_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of classes, split sizes and training batch count for each source file."""
    return classes.dataset_meta(
        with_labels(read_faces(spark, data_dir)), ["source_file"], "usage_tag"
    )


def class_weights(spark: SparkSession, data_dir: str, dense: bool = False) -> DataFrame:
    """Return inverse-frequency weights for the training classes, normalized to a mean of 1."""
    return classes.class_weights(read_labelled_faces(spark, data_dir, "train"), dense)


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class weight and sampling probability of each training row."""
    weighted_df = classes.attach_weights(read_labelled_faces(spark, data_dir, "train"))
    return weighted_df.select("row_id", "label", "weight", "draw_chance")


def split_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stratified split and report size, brightness and training weight by split and class."""
    labelled_df = with_labels(read_faces_for_decoding(spark, data_dir)).filter(
        is_valid_class("label")
    )
    brightness = evaluate_once(mean_pixel(decode_pixels("pixels"))).alias("mean_pixel")
    valid_df = labelled_df.select("row_id", "label", brightness).filter(
        isnotnull("mean_pixel")
    )
    report = splitting.split_class_report(
        splitting.stratified_split(storage.materialize(valid_df))
    )
    named_df = with_class_names(report, data_dir, class_name="label")
    return named_df.select("split", "label", "class_name", "n", "weight", "mean_pixel")
