"""Pixel strings: square grayscale images serialized as whitespace-separated integers."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    replace,
    sqrt,
    when,
)

from mienframe.functions.arrow import IMAGE_SCHEMA, map_arrow_batches, per_row
from mienframe.functions.expressions import ColumnOrName, as_column, let

_ALLOWED_BYTES = (string.digits + string.whitespace).encode()

# Each byte value as text with a trailing space, null-padded to a fixed width for fast lookup.
_TOKENS = np.array([f"{value} " for value in range(256)], dtype="S4")


def token_count(pixels: ColumnOrName) -> Column:
    """Count the tokens separated by ASCII whitespace; return 0 for null input."""
    pixels = as_column(pixels)
    is_single_spaced = pixels.rlike(r"\A[!-~]++(?: [!-~]++)*+\z")
    n_spaces = octet_length(pixels) - octet_length(replace(pixels, lit(" ")))
    n_tokens = when(is_single_spaced, n_spaces + 1).otherwise(
        regexp_count(pixels, lit(r"\S+"))
    )
    return coalesce(n_tokens, lit(0))


def square_side(n_values: ColumnOrName) -> Column:
    """Return the square root of ``n_values``, or null if it is not a positive perfect square."""
    n_values = as_column(n_values)
    side = sqrt(n_values).cast("int")
    return when((side > 0) & (side * side == n_values), side)


def parse_values(text: bytes) -> np.ndarray | None:
    """Parse a pixel string into a square 8-bit grayscale image, or return None if invalid."""
    stripped = text.strip()
    if not stripped or stripped.translate(None, _ALLOWED_BYTES):
        return None
    values = np.fromstring(stripped, dtype=np.uint64, sep=" ")
    side = math.isqrt(len(values))
    if side * side != len(values) or values.max() > 255:
        return None
    return values.astype(np.uint8).reshape(side, side, 1)


def format_values(values: np.ndarray) -> str:
    """Format byte values as a space-separated string in row-major order."""
    return _TOKENS.take(values).tobytes().translate(None, b"\0")[:-1].decode()


def decode_pixels(pixels: ColumnOrName) -> Column:
    """Decode a pixel string into an image, or return null if it is invalid."""
    return per_row(
        "decode_pixels", parse_values, IMAGE_SCHEMA, as_column(pixels).cast("binary")
    )


def decoding_status(pixels: ColumnOrName, decoded: ColumnOrName) -> Column:
    """Return ``ok`` or the reason decoding failed: ``empty``, ``not_square`` or ``bad_value``."""

    def classify_failure(n_tokens: Column) -> Column:
        return (
            when(n_tokens == 0, "empty")
            .when(square_side(n_tokens).isNull(), "not_square")
            .otherwise("bad_value")
        )

    return when(isnotnull(decoded), "ok").otherwise(
        let(token_count(pixels), classify_failure)
    )


def encode_pixels(image: ColumnOrName) -> Column:
    """Encode an image as a pixel string."""
    return per_row("encode_pixels", format_values, "string", image)


def _sums_and_sizes(images: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and count of each image's pixel values from the shared Arrow buffer."""
    data = images.flatten()[-1].fill_null(b"")
    _, offsets_buffer, values = data.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[data.offset :][: len(data) + 1]
    sizes = np.diff(offsets)
    sums = np.zeros(len(data), np.int64)
    values = np.frombuffer(values, np.uint8, offsets[-1])
    sums[sizes > 0] = np.add.reduceat(values, offsets[:-1][sizes > 0], dtype=np.int64)
    return sums, sizes


def pixel_sum(image: ColumnOrName) -> Column:
    """Return the sum of an image's pixel values across all channels."""

    def compute_sums(images: pa.Array) -> Iterator[pa.Array]:
        sums, sizes = _sums_and_sizes(images)
        yield pa.array(sums, mask=sizes == 0)

    return map_arrow_batches("pixel_sum", compute_sums, "bigint", image)


def mean_pixel(image: ColumnOrName) -> Column:
    """Return the mean of an image's pixel values across all channels."""

    def compute_means(images: pa.Array) -> Iterator[pa.Array]:
        sums, sizes = _sums_and_sizes(images)
        yield pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)

    return map_arrow_batches("mean_pixel", compute_means, "double", image)
