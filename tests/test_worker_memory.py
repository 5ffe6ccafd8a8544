"""Tests that Python worker memory stays bounded regardless of the number of rows in a task."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, lit, repeat

from mienframe.functions.arrow import map_arrow_batches
from mienframe.functions.augmentation import flip
from mienframe.functions.pixels import decode_pixels, encode_pixels

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def pixel_rows(spark):
    """Yield 18 MB of pixel strings in one partition, using Spark's default Arrow batch size."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    pixel_token = format_string("%d ", 100 + col("id") % 100)
    yield spark.range(0, 2000, 1, 1).select(
        repeat(pixel_token, 48 * 48).alias("pixels")
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def get_batch_bytes(df, column):
    """Return, for each row, the size in bytes of the Arrow batch that contains its value."""
    size_col = map_arrow_batches(
        "size", lambda batch: [pa.repeat(batch.nbytes, len(batch))], "bigint", column
    )
    return [row[0] for row in df.select(size_col).collect()]


def test_arrow_batch_size_is_bounded_for_wide_rows(pixel_rows):
    sizes = get_batch_bytes(pixel_rows, "pixels")
    assert len(sizes) == 2000
    assert max(sizes) < 5 << 20


def test_configured_arrow_batch_size_is_respected(spark, pixel_rows):
    spark.conf.set(MAX_BATCH_BYTES_KEY, 32 << 20)
    assert min(get_batch_bytes(pixel_rows, "pixels")) > 18_000_000


def test_arrow_batch_size_is_bounded_when_encoding_flipped_images(pixel_rows):
    images_df = pixel_rows.select(decode_pixels("pixels").alias("image"))
    sizes = get_batch_bytes(images_df, encode_pixels(flip("image", lit(True))))
    assert len(sizes) == 2000
    assert max(sizes) < 5 << 20
