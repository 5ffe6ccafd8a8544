"""Queries that apply image transforms to whole tables.

Each query computes the full images or tensors and returns a human-readable report. Use
``mienframe.functions`` to get the images and tensors themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from mienframe.defaults import IMAGE_SIZE, SHORT_SIDE
from mienframe.functions import augmentation, images
from mienframe.functions.arrow import per_row
from mienframe.functions.pixels import decode_pixels, encode_pixels, format_values
from mienframe.queries.project import (
    read_face_images,
    read_faces_for_decoding,
    read_uploaded_images,
)


def _describe_image(
    picture: Column, describe: Callable[[np.ndarray], tuple], schema: str
) -> Column:
    """Expand the result of ``describe`` into the ``schema`` columns. A null image yields no row."""
    rows = per_row(
        "report", lambda image: [describe(image)], f"array<struct<{schema}>>", picture
    )
    return inline(rows)


def _describe_channels(
    tensor: Column, describe: Callable[[np.ndarray], tuple], schema: str
) -> Column:
    """Like :func:`_describe_image`, but yield one row per tensor channel."""

    def build_rows(channels: np.ndarray) -> list[tuple]:
        return [(index, *describe(channel)) for index, channel in enumerate(channels)]

    return inline(
        per_row("report", build_rows, f"array<struct<channel int, {schema}>>", tensor)
    )


def _middle_row(picture: np.ndarray) -> str:
    return format_values(picture[len(picture) // 2])


def _cross_section(picture: np.ndarray) -> tuple:
    center_lines = _middle_row(picture), _middle_row(picture.swapaxes(0, 1))
    return *picture.shape[:2], *center_lines, picture.mean()


_CROSS_SECTION_SCHEMA = (
    "height int, width int, middle_row string, middle_column string, mean_value double"
)


def _rms(values: np.ndarray) -> float:
    return np.sqrt(np.vecdot(values, values).sum(dtype=float) / values.size)


def _channel_stats(channel: np.ndarray) -> tuple:
    stats = channel.min(), channel.max(), channel.mean(dtype=float), channel[0, -1]
    return channel.size, *map(float, stats)


_CHANNEL_STATS_SCHEMA = "n_values bigint, min_value double, max_value double, mean_value double, top_right double"


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid greyscale image to three-channel RGB."""
    report = _describe_image(
        images.to_rgb(decode_pixels("pixels")),
        lambda picture: (*picture.shape, format_values(picture)),
        "height int, width int, channels int, rgb string",
    )
    return read_faces_for_decoding(spark, data_dir).select("row_id", report)


def resize_short_side(
    spark: SparkSession, data_dir: str, size: int = SHORT_SIDE
) -> DataFrame:
    """Resize each readable upload so that its shorter side is ``size``."""
    report = _describe_image(
        images.resize_short_side("image", size), _cross_section, _CROSS_SECTION_SCHEMA
    )
    return read_uploaded_images(spark, data_dir).select("image_id", report)


def center_crop(
    spark: SparkSession, data_dir: str, size: int = IMAGE_SIZE
) -> DataFrame:
    """Center-crop each resized upload and report the crop and its offsets."""
    height, width = images.scaled_shape("image")
    return read_uploaded_images(spark, data_dir).select(
        "image_id",
        images.center_offset(height, size).alias("box_top"),
        images.center_offset(width, size).alias("box_left"),
        _describe_image(
            images.center_crop(images.resize_short_side("image"), size),
            lambda crop: (
                format_values(crop[0]),
                format_values(crop[:, 0]),
                crop.mean(),
            ),
            "first_row string, first_column string, mean_value double",
        ),
    )


def _box_columns(box: str) -> list[Column]:
    return [
        col(box)[field].alias(f"box_{field}")
        for field in ("top", "left", "height", "width")
    ]


def random_resized_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a random crop of each scaled upload and resize it to 224x224."""
    box = augmentation.sample_crop_box("image", ["image_id"])
    report = _describe_image(
        augmentation.resized_crop("image", "box"),
        lambda crop: (_middle_row(crop), crop.mean()),
        "middle_row string, mean_value double",
    )
    df = read_uploaded_images(spark, data_dir).withColumn("box", box)
    return df.select("image_id", *_box_columns("box"), "box.fallback", report)


def random_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip each valid image horizontally with probability 0.5."""
    df = read_face_images(spark, data_dir).withColumn(
        "flipped", augmentation.sample_flip(["row_id"])
    )
    result = encode_pixels(augmentation.flip("image", "flipped")).alias("pixels")
    return df.select("row_id", col("image.height").alias("side"), "flipped", result)


def color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable upload with random colour jitter applied, plus the jitter parameters."""
    jitter = augmentation.sample_jitter(["image_id"])
    result = encode_pixels(augmentation.color_jitter("image", "jitter")).alias("rgb")
    df = read_uploaded_images(spark, data_dir).withColumn("jitter", jitter)
    return df.select("image_id", "image.height", "image.width", "jitter.*", result)


def to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel stats for each readable upload, scaled to [0, 1] but not standardized."""
    report = _describe_channels(
        images.to_tensor("image"), _channel_stats, _CHANNEL_STATS_SCHEMA
    )
    return read_uploaded_images(spark, data_dir).select("image_id", report)


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel stats for each readable upload as a standardized tensor."""
    report = _describe_channels(
        images.normalize("image"), _channel_stats, _CHANNEL_STATS_SCHEMA
    )
    return read_uploaded_images(spark, data_dir).select("image_id", report)


def eval_transform(
    spark: SparkSession, data_dir: str, size: int = IMAGE_SIZE
) -> DataFrame:
    """Return per-channel stats for the model input tensor of each valid image."""

    def describe(channel: np.ndarray) -> tuple:
        half = len(channel) // 2
        rms_values = _rms(channel), _rms(channel[:half, half:])
        return tuple(
            map(float, (channel.min(), channel.max(), *rms_values, channel[half, half]))
        )

    report = _describe_channels(
        images.eval_transform(decode_pixels("pixels"), size),
        describe,
        "min_value double, max_value double, rms double, top_right_rms double, centre_value double",
    )
    return read_faces_for_decoding(spark, data_dir).select("row_id", report)


def train_transform(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Report each valid training image's augmented tensor and sampled parameters for one epoch."""

    def describe(tensor: np.ndarray) -> tuple:
        middle_row = tensor[0, tensor.shape[1] // 2].tolist()
        return " ".join(f"{value:.5f}" for value in middle_row), float(tensor.mean())

    augmentation_params = augmentation.sample_augmentation(
        "image", [lit(epoch), "row_id"]
    )
    tensor = augmentation.train_transform("image", "drawn")
    df = read_face_images(spark, data_dir, "train").withColumn(
        "drawn", augmentation_params
    )
    return df.select(
        "row_id",
        *_box_columns("drawn.box"),
        "drawn.flipped",
        *(f"drawn.jitter.{name}" for name in ("brightness", "contrast", "step_order")),
        _describe_image(tensor, describe, "middle_row string, mean_value double"),
    )


def thumbnail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a 224x224 bicubic thumbnail of each valid test image."""
    return read_face_images(spark, data_dir, "test").select(
        "row_id",
        col("image.height").alias("source_side"),
        _describe_image(
            images.thumbnail("image"), _cross_section, _CROSS_SECTION_SCHEMA
        ),
    )


def top_half(picture: np.ndarray) -> np.ndarray:
    return picture[: (len(picture) + 1) // 2]


def quarter_turn(picture: np.ndarray) -> np.ndarray:
    return np.rot90(picture, -1)


def map_images(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[images.ImageFunction] = (top_half, quarter_turn),
) -> DataFrame:
    """Apply ``transforms`` in order to each valid image (default: top half, rotated clockwise)."""
    report = _describe_image(
        images.map_images(decode_pixels("pixels"), *transforms),
        lambda picture: (*picture.shape[:2], format_values(picture)),
        "height int, width int, pixels string",
    )
    return read_faces_for_decoding(spark, data_dir).select("row_id", report)
