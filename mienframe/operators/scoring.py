"""Batch inference on DataFrames of images or features. No operator here requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from mienframe.defaults import CLASS_NAMES, IMAGE_SIZE
from mienframe.functions.arrow import apply_network
from mienframe.functions.expressions import ColumnOrName, evaluate_once
from mienframe.functions.images import resize_and_center_crop
from mienframe.functions.labels import class_name
from mienframe.functions.scores import confidence, softmax, top_class
from mienframe.models.classifier import Network
from mienframe.models.head import Head
from mienframe.models.viewer import ImageNetworkAdapter
from mienframe.operators.validation import has_valid_features


def _with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(name, evaluate_once(value)).filter(isnotnull(name))


def image_logits(
    image: ColumnOrName, model: Network, image_size: int = IMAGE_SIZE
) -> Column:
    """Apply the evaluation transform and return the model's logits, or null for a null image."""
    return apply_network(
        resize_and_center_crop(image, image_size), ImageNetworkAdapter(model)
    )


def backbone_features(image: ColumnOrName, backbone: Network) -> Column:
    """Extract features from an image that already matches the backbone's input size."""
    return apply_network(image, ImageNetworkAdapter(backbone), "float")


def extract_features(
    df: DataFrame,
    backbone: Network,
    image: ColumnOrName = "image",
    image_size: int = IMAGE_SIZE,
) -> DataFrame:
    """Add the backbone's ``features`` for each image, dropping rows without an image."""
    return _with_non_null_column(
        df,
        "features",
        backbone_features(resize_and_center_crop(image, image_size), backbone),
    )


def score_images(
    df: DataFrame,
    model: Network,
    image: ColumnOrName = "image",
    image_size: int = IMAGE_SIZE,
) -> DataFrame:
    """Add the model's ``logits`` for each image, dropping rows without an image.

    ``image`` may be an expression such as ``decode_pixels("pixels")``, which then runs in the
    same Python stage as the model.
    """
    return _with_non_null_column(df, "logits", image_logits(image, model, image_size))


def apply_linear_head(df: DataFrame, head: Head) -> DataFrame:
    """Add the head's ``logits``, dropping rows whose ``features`` are not valid input for it."""
    valid_df = df.filter(has_valid_features(head.n_features))
    return valid_df.withColumn("logits", evaluate_once(apply_network("features", head)))


def predict(
    scored: DataFrame, class_names: Mapping[int, str] = CLASS_NAMES
) -> DataFrame:
    """Add ``pred``, ``confidence``, ``probabilities`` and ``pred_name`` from ``logits``."""
    prediction_columns = {
        "pred": top_class("logits"),
        "confidence": confidence("logits"),
        "probabilities": softmax("logits"),
    }
    return scored.withColumns(prediction_columns).withColumn(
        "pred_name", class_name("pred", class_names)
    )
