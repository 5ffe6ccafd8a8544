"""Deterministic transforms of image columns. All transforms return null for a null image."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bround, greatest, least, lit

from mienframe.defaults import IMAGE_SIZE, SHORT_SIDE
from mienframe.functions import kernels
from mienframe.functions.arrow import IMAGE_SCHEMA, TENSOR_SCHEMA, per_row
from mienframe.functions.expressions import ColumnOrName, as_column, integer_divide

ImageFunction = Callable[[np.ndarray], np.ndarray]


def map_images(image: ColumnOrName, *functions: ImageFunction | None) -> Column:
    """Apply custom functions to each image in order. This is a no-op if none are given.

    Each function takes a ``uint8`` array of shape (height, width, channels) and returns one of any
    size. Grayscale results may omit the channel axis.
    """
    transforms = [function for function in functions if function is not None]

    def apply_transforms(picture: np.ndarray) -> np.ndarray:
        picture = picture.copy()
        for transform in transforms:
            picture = np.atleast_3d(transform(picture))
            if picture.dtype != np.uint8 or picture.ndim != 3:
                actual = f"{picture.dtype} of shape {picture.shape}"
                raise TypeError(
                    f"An image function must return a uint8 picture, not {actual}."
                )
        return picture

    return (
        per_row("map_images", apply_transforms, IMAGE_SCHEMA, image)
        if transforms
        else as_column(image)
    )


def to_rgb(image: ColumnOrName) -> Column:
    """Replicate grayscale across three channels for models that expect RGB input."""
    return per_row("to_rgb", kernels.to_rgb, IMAGE_SCHEMA, image)


def scaled_shape(
    image: ColumnOrName, short_side: int = SHORT_SIDE
) -> tuple[Column, Column]:
    """Compute the output height and width of :func:`resize_short_side` without reading pixels."""
    height, width = (
        as_column(image)[axis].cast("bigint") for axis in ("height", "width")
    )
    min_side = least(height, width)
    return (
        integer_divide(height * short_side, min_side).cast("int"),
        integer_divide(width * short_side, min_side).cast("int"),
    )


def resize_short_side(image: ColumnOrName, short_side: int = SHORT_SIDE) -> Column:
    """Resize bilinearly so the shorter side is ``short_side``, preserving the aspect ratio."""

    def resize(picture: np.ndarray) -> np.ndarray:
        return kernels.resize(picture, *kernels.scaled_shape(picture, short_side))

    return per_row("resize_short_side", resize, IMAGE_SCHEMA, image)


def center_crop(image: ColumnOrName, size: int = IMAGE_SIZE) -> Column:
    """Crop the central square, zero-padding images smaller than ``size``."""
    return per_row(
        "center_crop", partial(kernels.center_crop, size=size), IMAGE_SCHEMA, image
    )


def center_offset(length: ColumnOrName, size: int = IMAGE_SIZE) -> Column:
    """Return the start offset of :func:`center_crop` along an axis of the given length."""
    return greatest(bround((as_column(length) - size) / 2).cast("int"), lit(0))


def thumbnail(image: ColumnOrName, size: int = IMAGE_SIZE) -> Column:
    """Create a preview of exactly ``size`` by ``size`` using bicubic interpolation."""
    resize_func = partial(kernels.resize, height=size, width=size, method="bicubic")
    return per_row("thumbnail", resize_func, IMAGE_SCHEMA, image)


def to_tensor(image: ColumnOrName) -> Column:
    """Convert an image to a channels-first float tensor with values in [0, 1]."""
    return per_row("to_tensor", kernels.to_tensor, TENSOR_SCHEMA, image)


def standardize(
    tensor: ColumnOrName,
    means: Sequence[float] = kernels.CHANNEL_MEANS,
    stds: Sequence[float] = kernels.CHANNEL_STDS,
) -> Column:
    """Compute ``(x - mean) / std`` per channel, broadcasting grayscale across all channels."""
    standardize_func = partial(kernels.standardize, means=means, stds=stds)
    return per_row("standardize", standardize_func, TENSOR_SCHEMA, tensor)


def normalize(image: ColumnOrName) -> Column:
    """Apply :func:`to_tensor` and :func:`standardize` in one step."""
    return per_row("normalize", kernels.normalize, TENSOR_SCHEMA, image)


def centre_view(
    picture: np.ndarray, size: int = IMAGE_SIZE, short_side: int = SHORT_SIDE
) -> np.ndarray:
    """Transform one NumPy image as in :func:`resize_and_center_crop`.

    Pixels outside the crop are not computed.
    """
    shape = kernels.scaled_shape(picture, short_side)
    top, left = (kernels.centre_offset(length, size) for length in shape)
    return kernels.center_crop(
        kernels.resize(picture, *shape, box=(top, left, size, size)), size
    )


def resize_and_center_crop(
    image: ColumnOrName, size: int = IMAGE_SIZE, short_side: int = SHORT_SIDE
) -> Column:
    """Resize and center-crop an image to a square for validation, testing and inference."""
    crop_func = partial(centre_view, size=size, short_side=short_side)
    return per_row("eval_view", crop_func, IMAGE_SCHEMA, image)


def eval_transform(
    image: ColumnOrName, size: int = IMAGE_SIZE, short_side: int = SHORT_SIDE
) -> Column:
    """Apply :func:`resize_and_center_crop` and return a normalized three-channel tensor."""
    return normalize(resize_and_center_crop(image, size, short_side))
