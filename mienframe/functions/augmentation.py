"""Random augmentation of image columns.

The ``sample_*`` functions generate augmentation parameters as ordinary columns that can be stored
and audited. The other functions apply them. ``keys`` identify one use of an image, such as its
epoch and draw index, so each use is augmented independently and reruns are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import permutations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    get,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from mienframe.defaults import IMAGE_SIZE, SEED, SHORT_SIDE
from mienframe.functions import kernels
from mienframe.functions.arrow import IMAGE_SCHEMA, per_row
from mienframe.functions.expressions import ColumnOrName, let
from mienframe.functions.images import normalize, scaled_shape
from mienframe.functions.randomness import seeded_index, seeded_uniform

# Crop area as a fraction of the image, aspect ratio (width / height) and sampling attempt limit.
CROP_AREA_RANGE = (0.7, 1.0)
CROP_RATIO_RANGE = (0.75, 1.3333)
MAX_CROP_ATTEMPTS = 10

FLIP_PROBABILITY = 0.5

# Ranges for the brightness, contrast and saturation factors, and the hue shift (1 = 360 degrees).
JITTER_FACTOR_RANGE = (0.85, 1.15)
JITTER_HUE_RANGE = (-0.02, 0.02)

Keys = Sequence[ColumnOrName]


def _sample_uniform(
    bounds: Sequence[float], seed: int, salt: str, *keys: ColumnOrName
) -> Column:
    low, high = bounds
    return low + (high - low) * seeded_uniform(seed, salt, *keys)


def _round_to_int(length: Column) -> Column:
    return rint(length).cast("int")


def sample_crop_box(
    image: ColumnOrName, keys: Keys, seed: int = SEED, short_side: int = SHORT_SIDE
) -> Column:
    """Sample a crop box as a struct of top, left, height, width and fallback.

    Coordinates refer to the image after resizing to ``short_side``. The first sampled shape that
    fits is placed at a random offset. If none fits, fall back to the largest center crop within
    the allowed aspect ratio range.
    """
    height, width = scaled_shape(image, short_side)
    log_ratios = [math.log(ratio) for ratio in CROP_RATIO_RANGE]

    def build_shape(box_height: Column, box_width: Column, fallback: bool) -> Column:
        return struct(
            box_height.alias("height"),
            box_width.alias("width"),
            lit(fallback).alias("fallback"),
        )

    def sample_shape(attempt: Column) -> Column:
        area = (
            _sample_uniform(CROP_AREA_RANGE, seed, "crop area", attempt, *keys)
            * height
            * width
        )
        ratio = exp(_sample_uniform(log_ratios, seed, "crop ratio", attempt, *keys))
        return build_shape(
            _round_to_int(sqrt(area / ratio)), _round_to_int(sqrt(area * ratio)), False
        )

    def keep_if_in_bounds(box: Column) -> Column:
        return when(
            box["height"].between(1, height) & box["width"].between(1, width), box
        )

    def keep_first_valid(acc: Column, attempt: Column) -> Column:
        return coalesce(acc, let(sample_shape(attempt), keep_if_in_bounds))

    def position_box(box: Column) -> Column:
        def sample_offset(name: str, max_offset: Column) -> Column:
            random_offset = seeded_index(max_offset + 1, seed, f"crop {name}", *keys)
            return (
                when(box["fallback"], max_offset / 2)
                .otherwise(random_offset)
                .cast("int")
                .alias(name)
            )

        shape_fields = [
            box[field].alias(field) for field in ("height", "width", "fallback")
        ]
        top = sample_offset("top", height - box["height"])
        left = sample_offset("left", width - box["width"])
        return struct(top, left, *shape_fields)

    null_shape = lit(None).cast("struct<height: int, width: int, fallback: boolean>")
    sampled_shape = aggregate(
        sequence(lit(1), lit(MAX_CROP_ATTEMPTS)), null_shape, keep_first_valid
    )
    fallback_shape = build_shape(
        least(height, _round_to_int(width / CROP_RATIO_RANGE[0])),
        least(width, _round_to_int(height * CROP_RATIO_RANGE[1])),
        True,
    )
    return let(coalesce(sampled_shape, fallback_shape), position_box)


def sample_flip(
    keys: Keys, seed: int = SEED, probability: float = FLIP_PROBABILITY
) -> Column:
    """Sample a boolean indicating whether to flip the image horizontally."""
    return seeded_uniform(seed, "flip", *keys) < probability


def sample_jitter(keys: Keys, seed: int = SEED) -> Column:
    """Sample brightness, contrast, saturation and hue adjustments.

    ``step_order`` lists their initials in the order they are applied.
    """
    orders = ["".join(order) for order in permutations("bcsh")]
    order_index = seeded_index(len(orders), seed, "jitter order", *keys).cast("int")
    factors = [
        _sample_uniform(JITTER_FACTOR_RANGE, seed, name, *keys).alias(name)
        for name in ("brightness", "contrast", "saturation")
    ]
    hue = _sample_uniform(JITTER_HUE_RANGE, seed, "hue", *keys).alias("hue")
    return struct(*factors, hue, get(lit(orders), order_index).alias("step_order"))


def sample_augmentation(
    image: ColumnOrName, keys: Keys, seed: int = SEED, short_side: int = SHORT_SIDE
) -> Column:
    """Sample the parameters for :func:`train_transform`: ``box``, ``flipped`` and ``jitter``."""
    return struct(
        sample_crop_box(image, keys, seed, short_side).alias("box"),
        sample_flip(keys, seed).alias("flipped"),
        sample_jitter(keys, seed).alias("jitter"),
    )


def _crop_and_resize(
    picture: np.ndarray, box: dict, size: int, short_side: int
) -> np.ndarray:
    bounds = box["top"], box["left"], box["height"], box["width"]
    return kernels.resized_crop(
        picture, *kernels.scaled_shape(picture, short_side), bounds, size
    )


def _flip_horizontal(picture: np.ndarray, flipped: bool) -> np.ndarray:
    return picture[:, ::-1] if flipped else picture


def resized_crop(
    image: ColumnOrName,
    box: ColumnOrName,
    size: int = IMAGE_SIZE,
    short_side: int = SHORT_SIDE,
) -> Column:
    """Scale to ``short_side``, crop a box from :func:`sample_crop_box` and resize to a square."""
    crop_func = partial(_crop_and_resize, size=size, short_side=short_side)
    return per_row("resized_crop", crop_func, IMAGE_SCHEMA, image, box)


def flip(image: ColumnOrName, flipped: ColumnOrName) -> Column:
    """Flip the image horizontally where ``flipped`` is true."""
    return per_row("flip", _flip_horizontal, IMAGE_SCHEMA, image, flipped)


def color_jitter(image: ColumnOrName, jitter: ColumnOrName) -> Column:
    """Apply the color adjustments from :func:`sample_jitter`, clamping to [0, 255] after each."""
    return per_row("color_jitter", kernels.jitter, IMAGE_SCHEMA, image, jitter)


def augmented_view(
    picture: np.ndarray,
    augmentation: dict,
    size: int = IMAGE_SIZE,
    short_side: int = SHORT_SIDE,
) -> np.ndarray:
    """Augment one NumPy image as in :func:`augment_image`. Grayscale stays single-channel."""
    cropped = _crop_and_resize(picture, augmentation["box"], size, short_side)
    return kernels.jitter(
        _flip_horizontal(cropped, augmentation["flipped"]), augmentation["jitter"]
    )


def augment_image(
    image: ColumnOrName,
    augmentation: ColumnOrName,
    size: int = IMAGE_SIZE,
    short_side: int = SHORT_SIDE,
) -> Column:
    """Produce a square training image by applying resize, random crop, flip and color jitter."""
    augment_func = partial(augmented_view, size=size, short_side=short_side)
    return per_row("train_view", augment_func, IMAGE_SCHEMA, image, augmentation)


def train_transform(
    image: ColumnOrName,
    augmentation: ColumnOrName,
    size: int = IMAGE_SIZE,
    short_side: int = SHORT_SIDE,
) -> Column:
    """Apply :func:`augment_image` and return a normalized three-channel tensor."""
    return normalize(augment_image(image, augmentation, size, short_side))
