"""Per-image NumPy kernels, run inside Spark tasks by the image column functions.

An image is a ``uint8`` array of shape (height, width, channels) with one or three channels.
A tensor is a ``float32`` array of shape (channels, height, width).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# RGB normalization statistics expected by pretrained networks, on the 0..1 scale.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# RGB weights for grayscale conversion (ITU-R BT.601).
GRAYSCALE_WEIGHTS = (0.299, 0.587, 0.114)

# Resampling often produces exact .5 ties; the epsilon keeps float32 error from rounding them down.
_ROUNDING_OFFSET = 0.5001

# Large images are resampled in chunks to bound per-task memory usage.
_VALUES_PER_CHUNK = 1 << 18

# Number of adjacent outputs computed per matrix multiplication, using only the inputs they need.
_BAND_SIZE = 16

_LEVELS = np.arange(256, dtype=np.uint8)

# Top, left, height and width.
Box = tuple[int, int, int, int]


def _triangle_filter(x: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, 1.0 - x)


def _cubic_filter(x: np.ndarray) -> np.ndarray:
    inner = 1.5 * x**3 - 2.5 * x**2 + 1
    outer = -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
    return np.select([x < 1, x < 2], [inner, outer])


_FILTERS = {"bilinear": (_triangle_filter, 1), "bicubic": (_cubic_filter, 2)}


def _compute_filter_taps(
    source: int, target: int, method: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input indices and filter weights for each output position along one axis."""
    filter_fn, radius = _FILTERS[method]
    scale = max(1.0, source / target)
    centers = (np.arange(target)[:, None] + 0.5) * source / target
    starts = np.floor(centers - radius * scale + 0.5).astype(np.intp)
    indices = starts + np.arange(math.ceil(2 * radius * scale))
    weights = filter_fn(np.abs(indices + 0.5 - centers) / scale) * (
        (indices >= 0) & (indices < source)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    return indices.clip(0, source - 1), weights.astype(np.float32)


@lru_cache(maxsize=1024)
def _compute_band_weights(
    source: int, target: int, method: str
) -> list[tuple[slice, np.ndarray]]:
    """Return the input slice and weight matrix for each band of outputs along one axis."""
    splits = range(_BAND_SIZE, target, _BAND_SIZE)
    bands = []
    for indices, weights in zip(
        *(
            np.split(array, splits)
            for array in _compute_filter_taps(source, target, method)
        )
    ):
        start = int(indices[0, 0])
        end = int(indices[-1, -1]) + 1
        matrix = np.zeros((_BAND_SIZE, end - start), np.float32)
        np.add.at(matrix, (np.arange(len(indices))[:, None], indices - start), weights)
        bands.append((slice(start, end), matrix))
    return bands


def _resample(
    planes: np.ndarray, target: int, start: int, length: int, method: str
) -> np.ndarray:
    """Return a slice of the last axis resized to ``target``, as rounded ``float32`` values.

    The last two axes are swapped, so a second call resizes the other axis and restores their order.
    """
    offset = start % _BAND_SIZE
    length = min(length, target - start)
    bands = _compute_band_weights(planes.shape[2], target, method)
    selected_bands = bands[
        start // _BAND_SIZE : math.ceil((start + length) / _BAND_SIZE)
    ]
    resampled = np.empty(
        (len(planes), len(selected_bands), _BAND_SIZE, planes.shape[1]), np.float32
    )
    rows = planes.swapaxes(1, 2)
    for (input_slice, matrix), band in zip(selected_bands, resampled.swapaxes(0, 1)):
        np.matmul(matrix, rows[:, input_slice], out=band)
    resampled += _ROUNDING_OFFSET
    np.floor(resampled, out=resampled)
    # Bilinear weights are non-negative, so the weighted means stay in range without clipping.
    if method != "bilinear":
        resampled.clip(0, 255, out=resampled)
    return resampled.reshape(len(planes), -1, planes.shape[1])[
        :, offset : offset + length
    ]


def _to_planes(picture: np.ndarray) -> np.ndarray:
    return picture.transpose(2, 0, 1).astype(np.float32, order="C")


def _to_image(planes: np.ndarray) -> np.ndarray:
    return np.stack(planes.astype(np.uint8), axis=2)


def _to_uint8(values: np.ndarray, rounding_offset: float = 0.5) -> np.ndarray:
    """Round half up and clamp to 0..255, modifying ``values`` in place."""
    values += rounding_offset
    return values.clip(0, 255, out=values).astype(np.uint8)


def resize(
    picture: np.ndarray,
    height: int,
    width: int,
    method: str = "bilinear",
    box: Box | None = None,
) -> np.ndarray:
    """Resize horizontally, then vertically, rounding to 8-bit values after each pass.

    If ``box`` (top, left, height, width) is given, only that region of the result is computed.
    """
    top, left, box_height, box_width = box or (0, 0, height, width)
    columns = _resample(_to_planes(picture), width, left, box_width, method)
    chunk_height = _BAND_SIZE * max(
        1, _VALUES_PER_CHUNK // (_BAND_SIZE * box_width * len(columns))
    )
    end = min(top + box_height, height)
    chunks = (
        _resample(columns, height, start, min(chunk_height, end - start), method)
        for start in range(top, end, chunk_height)
    )
    return np.concatenate([_to_image(chunk) for chunk in chunks])


def resized_crop(
    picture: np.ndarray, height: int, width: int, box: Box, size: int
) -> np.ndarray:
    """Resize to ``height`` by ``width``, crop to ``box``, then resize the crop to a square.

    Equivalent to two :func:`resize` calls, without the intermediate ``uint8`` conversion.
    """
    top, left, box_height, box_width = box
    planes = _to_planes(picture)
    full_axis_args = (size, 0, size)
    for axis_args in (
        (width, left, box_width),
        (height, top, box_height),
        full_axis_args,
        full_axis_args,
    ):
        planes = _resample(planes, *axis_args, "bilinear")
    return _to_image(planes)


def scaled_shape(picture: np.ndarray, short_side: int) -> tuple[int, int]:
    """Return (height, width) with the shorter side scaled to ``short_side``, rounding down."""
    height, width = picture.shape[:2]
    min_side = min(height, width)
    return short_side * height // min_side, short_side * width // min_side


def centre_offset(length: int, size: int) -> int:
    """Return the start offset of a center crop of ``size``, rounding half to even."""
    return max(0, round((length - size) / 2))


def center_crop(picture: np.ndarray, size: int) -> np.ndarray:
    """Crop the center square, zero-padding both sides of any axis shorter than ``size``."""
    top, left = (centre_offset(length, size) for length in picture.shape[:2])
    cropped = picture[top : top + size, left : left + size]
    padding = [size - length for length in cropped.shape[:2]]
    if any(padding):
        return np.pad(
            cropped, [(pad // 2, pad - pad // 2) for pad in padding] + [(0, 0)]
        )
    return cropped


def to_rgb(picture: np.ndarray) -> np.ndarray:
    """Convert a grayscale image to three channels; return an RGB image unchanged."""
    return picture.repeat(3, axis=2) if picture.shape[2] == 1 else picture


def _to_grayscale(picture: np.ndarray) -> np.ndarray:
    if picture.shape[2] == 1:
        return picture
    return picture @ np.array(GRAYSCALE_WEIGHTS, dtype=np.float32)[:, None]


def _blend(picture: np.ndarray, factor: float, base: np.ndarray | float) -> np.ndarray:
    blended = picture * np.float32(factor)
    blended += np.float32(1 - factor) * base
    return _to_uint8(blended)


def _shift_hue(picture: np.ndarray, hue_factor: float) -> np.ndarray:
    planes = picture.transpose(2, 0, 1).astype(np.float32, order="C")
    red, green, blue = planes
    value = planes.max(axis=0)
    chroma = value - planes.min(axis=0)
    hue_sector = np.select(
        [value == red, value == green],
        [green - blue, blue - red + 2 * chroma],
        red - green + 4 * chroma,
    ) / np.maximum(chroma, 1)
    phase = (
        hue_sector
        + 6 * hue_factor
        + np.array([5, 3, 1], dtype=np.float32)[:, None, None]
    ) % 6
    return _to_uint8(
        value - chroma * np.minimum(phase, 4 - phase).clip(0, 1)
    ).transpose(1, 2, 0)


def _apply_lookup_table(picture: np.ndarray, lut: np.ndarray) -> np.ndarray:
    if lut is _LEVELS:
        return picture
    values = bytearray(picture.data).translate(lut.tobytes())
    return np.frombuffer(values, np.uint8).reshape(picture.shape)


def _jitter_grayscale(picture: np.ndarray, change: dict) -> np.ndarray:
    """Adjust brightness and contrast with a 256-entry lookup table to avoid per-pixel blending."""
    lut = _LEVELS
    for step in change["step_order"]:
        if step == "b":
            lut = _blend(lut, change["brightness"], 0.0)
        elif step == "c":
            total = _apply_lookup_table(picture, lut).sum(axis=0, dtype=np.uint32).sum()
            lut = _blend(lut, change["contrast"], int(total) / picture.size)
    return _apply_lookup_table(picture, lut)


def jitter(picture: np.ndarray, change: dict) -> np.ndarray:
    """Adjust brightness, contrast, saturation and hue, in the order of ``change["step_order"]``."""
    if picture.shape[2] == 1:
        return _jitter_grayscale(np.ascontiguousarray(picture), change)
    is_rgb = picture.shape[2] == 3
    for step in change["step_order"]:
        if step == "b":
            picture = _blend(picture, change["brightness"], 0.0)
        elif step == "c":
            picture = _blend(
                picture, change["contrast"], float(_to_grayscale(picture).mean())
            )
        elif step == "s" and is_rgb:
            picture = _blend(picture, change["saturation"], _to_grayscale(picture))
        elif step == "h" and is_rgb:
            picture = _shift_hue(picture, change["hue"])
    return picture


def to_tensor(picture: np.ndarray) -> np.ndarray:
    """Convert an image to a channel-first float tensor scaled to 0..1."""
    return picture.transpose(2, 0, 1) / np.float32(255)


def standardize(
    tensor: np.ndarray, means: Sequence[float], stds: Sequence[float]
) -> np.ndarray:
    """Compute ``(x - mean) / std`` per channel, broadcasting single-channel input."""
    centered = tensor - np.asarray(means, dtype=np.float32)[:, None, None]
    centered *= np.reciprocal(stds).astype(np.float32)[:, None, None]
    return centered


def normalize(picture: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute three-channel ``standardize(to_tensor(picture))`` directly on the 0..255 scale."""
    means, stds = 255 * np.array([CHANNEL_MEANS, CHANNEL_STDS])[:, :, None, None]
    planes = picture.transpose(2, 0, 1).astype(np.float32, order="C")
    # Subtract the integer part of the mean first to preserve float32 precision near the mean.
    tensor = np.subtract(planes, np.floor(means).astype(np.float32), out=out)
    tensor -= (means % 1).astype(np.float32)
    tensor *= (1 / stds).astype(np.float32)
    return tensor


def normalize_batch(pictures: Sequence[np.ndarray]) -> np.ndarray:
    """Normalize images of the same size and stack the tensors into a batch."""
    tensors = np.empty((len(pictures), 3, *pictures[0].shape[:2]), np.float32)
    for picture, tensor in zip(pictures, tensors):
        normalize(picture, out=tensor)
    return tensors
