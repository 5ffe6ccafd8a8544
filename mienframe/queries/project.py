"""Shared helpers for reading query inputs from a project folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mienframe import storage
from mienframe.models.classifier import Network
from mienframe.models.head import Head
from mienframe.operators.classes import attach_class_names
from mienframe.operators.sizing import repartition_small_scan
from mienframe.operators.validation import (
    filter_labelled_rows,
    filter_usable_features,
    decode_valid_images,
)
from mienframe.sources.checkpoints import SavedModel, load_head
from mienframe.sources.images import decode_images
from mienframe.sources.tables import read_class_names, read_table, table_path

log = logging.getLogger(__name__)

DEPLOYED_CHECKPOINT = "deployed"
N_FEATURES = 64
STOP_ACCURACY = 85.0


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path on shared storage."""
    folder = output or storage.make_unique_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def read_faces(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    """Read the raw face rows, optionally filtered by usage tag."""
    df = read_table(spark, data_dir, "face_rows")
    return df.filter(col("usage_tag").isin(*tags)) if tags else df


def read_faces_for_decoding(
    spark: SparkSession, data_dir: str, *tags: str
) -> DataFrame:
    """Call :func:`read_faces` and repartition small scans to parallelize pixel decoding."""
    return repartition_small_scan(read_faces(spark, data_dir, *tags), "row_id")


def read_labelled_faces(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    """Return ``row_id`` and ``label`` for the labelled rows from :func:`read_faces`."""
    return filter_labelled_rows(read_faces(spark, data_dir, *tags)).select(
        "row_id", "label"
    )


def read_face_images(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    """Return ``row_id`` and ``image`` for the rows from :func:`read_faces` with a valid image."""
    return decode_valid_images(
        read_faces_for_decoding(spark, data_dir, *tags).select("row_id", "pixels")
    )


def read_uploaded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``image_id`` and the RGB ``image`` for each upload that can be decoded."""
    return decode_images(read_table(spark, data_dir, "image_files"))


def features(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    """Read one split's stored features, keeping the rows that are valid for training a head."""
    df = read_table(spark, data_dir, "face_features").filter(col("usage_tag") == tag)
    return filter_usable_features(df, N_FEATURES).drop("usage_tag")


def with_class_names(df: DataFrame, data_dir: str, **columns: str) -> DataFrame:
    """Call ``attach_class_names`` with the project's class names."""
    return attach_class_names(
        df, read_class_names(df.sparkSession, data_dir), **columns
    )


def load_deployed_head(spark: SparkSession, data_dir: str) -> Head:
    return load_head(
        spark, table_path(data_dir, "head_checkpoints"), N_FEATURES, DEPLOYED_CHECKPOINT
    )


def deployed_model(data_dir: str, **model_options) -> SavedModel:
    """Return a ``SavedModel`` for the deployed head and the project's backbone."""
    paths = table_path(data_dir, "head_checkpoints"), table_path(
        data_dir, "backbone_layers"
    )
    return SavedModel(*paths, DEPLOYED_CHECKPOINT, **model_options)


def load_deployed_network(spark: SparkSession, data_dir: str) -> Network:
    return deployed_model(data_dir).load(spark)
