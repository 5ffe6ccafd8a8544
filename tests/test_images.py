"""Tests for image transforms against double-precision reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, struct, when

from mienframe.functions import augmentation, kernels, pixels
from mienframe.functions import images as transforms
from mienframe.functions.arrow import IMAGE_SCHEMA
from mienframe.queries import images
from mienframe.queries.project import read_uploaded_images
from tests.support import plain
from tests.support.compare import assert_same_rows, numbers

SIDES = st.integers(1, 40)
IMAGES = arrays(np.uint8, st.tuples(SIDES, SIDES, st.sampled_from([1, 3])))

# Allowed per-value difference between decoders: JPEG may vary, PNG must match exactly.
DECODER_TOLERANCE = {"png": 0, "jpeg": 3}


def make_image_df(spark, *image_arrays):
    rows = [
        (n, (*a.shape, a.astype(np.uint8).tobytes()))
        for n, a in enumerate(image_arrays)
    ]
    return spark.createDataFrame(
        rows, f"id bigint, image {IMAGE_SCHEMA.simpleString()}"
    ).coalesce(1)


def to_array(value):
    data = (
        value.data
        if isinstance(value.data, list)
        else np.frombuffer(value.data, np.uint8)
    )
    return np.reshape(data, value[:3])


def pair_by_id(result_df, expected_by_id):
    """Pair each result row with its expected value by ID, asserting that the IDs match."""
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(expected_by_id)
    return [(row, expected_by_id[row[0]]) for row in rows]


def make_noise_image(*shape):
    return np.random.default_rng(1).integers(0, 256, shape)


@given(st.text("0125 \t\n-.+x", max_size=14))
def test_parsing_accepts_exactly_the_valid_pixel_strings(text):
    assert_array_equal(pixels.parse_values(text.encode()), plain.image_of(text))


@given(IMAGES, st.integers(1, 90), st.integers(1, 90))
def test_bilinear_resize_matches_reference(image, height, width):
    assert_array_equal(
        kernels.resize(image, height, width), plain.resize(image, height, width)
    )


@given(IMAGES, st.tuples(st.integers(0, 30), st.integers(0, 50), SIDES, SIDES), SIDES)
def test_fused_resized_crop_matches_reference(image, box, size):
    top, left, height, width = box
    crop = plain.resize(image, 70, 90)[top : top + height, left : left + width]
    actual = kernels.resized_crop(image, 70, 90, box, size)
    assert_array_equal(actual, plain.resize(crop, size, size))


@pytest.mark.parametrize("order", ["bcsh", "hcsb"])
def test_greyscale_lookup_jitter_matches_per_pixel_jitter(order):
    image = expected = make_noise_image(32, 16, 1).astype(np.uint8)[:, ::-1]
    for step in filter("bc".count, order):
        adjusted = (
            1.125 * expected if step == "b" else 0.875 * expected + expected.mean() / 8
        )
        expected = np.floor(adjusted + 0.5).clip(0, 255)
    jitter_params = {"brightness": 1.125, "contrast": 0.875, "step_order": order}
    assert_array_equal(kernels.jitter(image, jitter_params), expected)


def test_uploads_decode_to_expected_rgb_values(spark, project):
    for row, (fmt, image) in pair_by_id(
        read_uploaded_images(spark, project), plain.uploads(project)
    ):
        assert_allclose(to_array(row.image), image, rtol=0, atol=DECODER_TOLERANCE[fmt])


def test_pixel_sum_and_mean_handle_interleaved_nulls(spark):
    df = make_image_df(spark, *(make_noise_image(side, 3, 3) for side in range(1, 8)))
    image = when(col("id") % 3 > 0, col("image"))
    actual = df.select(
        "id", pixels.pixel_sum(image), pixels.mean_pixel(image)
    ).collect()
    stats = {
        n: (make_noise_image(n + 1, 3, 3).sum(), make_noise_image(n + 1, 3, 3).mean())
        for n in (1, 2, 4, 5)
    }
    assert actual == [(n, *stats.get(n, (None, None))) for n in range(7)]


def test_resize_short_side(spark, project):
    result_df = images.resize_short_side(spark, project)
    for row, (fmt, image) in pair_by_id(result_df, plain.uploads(project)):
        resized = plain.resize_shorter_side(image)
        atol = DECODER_TOLERANCE[fmt]
        assert (row.height, row.width) == resized.shape[:2]
        assert_allclose(
            numbers(row.middle_row), resized[row.height // 2].ravel(), atol=atol
        )
        assert_allclose(
            numbers(row.middle_column), resized[:, row.width // 2].ravel(), atol=atol
        )
        assert_allclose(row.mean_value, resized.mean(), atol=atol / 3)


def test_center_crop(spark, project):
    for row, (fmt, image) in pair_by_id(
        images.center_crop(spark, project), plain.uploads(project)
    ):
        (top, left, crop), atol = (
            plain.centre_crop(plain.resize_shorter_side(image)),
            DECODER_TOLERANCE[fmt],
        )
        assert (row.box_top, row.box_left) == (top, left)
        assert_allclose(numbers(row.first_row), crop[0].ravel(), atol=atol)
        assert_allclose(numbers(row.first_column), crop[:, 0].ravel(), atol=atol)
        assert_allclose(row.mean_value, crop.mean(), atol=atol / 3)


def test_transforms_handle_extreme_aspect_ratios(spark):
    df = make_image_df(spark, make_noise_image(1, 630, 3), make_noise_image(630, 1, 3))
    box = augmentation.sample_crop_box("image", ["id"])
    transformed_cols = [
        transforms.resize_short_side("image"),
        transforms.center_crop(transforms.resize_short_side("image")),
        augmentation.resized_crop("image", box),
    ]
    positions = (np.arange(630 * 256) + 0.5) / 256 - 0.5
    line = np.interp(positions, range(630), make_noise_image(630, 3).mean(axis=1))
    expected = [
        line[(len(line) - size) // 2 :][:size].mean() for size in (len(line), 224, 341)
    ]
    for means in df.select(*map(pixels.mean_pixel, transformed_cols)).collect():
        assert_allclose(means, expected, atol=0.05)


def test_center_crop_zero_pads_small_image(spark):
    df = make_image_df(spark, np.arange(1, 7).reshape(1, 6, 1))
    crop = to_array(df.select(transforms.center_crop("image", 4)).first()[0])
    assert crop[:, :, 0].tolist() == [
        [0, 0, 0, 0],
        [2, 3, 4, 5],
        [0, 0, 0, 0],
        [0, 0, 0, 0],
    ]


def test_random_resized_crop(spark, project):
    result_df = images.random_resized_crop(spark, project)
    for row, (fmt, image) in pair_by_id(result_df, plain.uploads(project)):
        crop, (height, width, _) = (
            plain.resized_crop(image, row),
            plain.resize_shorter_side(image).shape,
        )
        assert_allclose(
            numbers(row.middle_row), crop[112].ravel(), atol=DECODER_TOLERANCE[fmt]
        )
        assert_allclose(row.mean_value, crop.mean(), atol=DECODER_TOLERANCE[fmt] / 3)
        if row.fallback:
            assert (row.box_height, row.box_width) == (
                min(height, 341),
                min(width, 341),
            )
            assert row.box_top == (height - row.box_height) // 2
            assert row.box_left == (width - row.box_width) // 2
        else:
            assert 0.695 < row.box_height * row.box_width / (height * width) <= 1
            assert 0.745 < row.box_width / row.box_height < 1.34


def test_random_flip(spark, project):
    pairs = pair_by_id(
        images.random_flip(spark, project), plain.load_face_images(project)
    )
    for row, image in pairs:
        assert row.side == len(image)
        assert_array_equal(
            numbers(row.pixels), (image[:, ::-1] if row.flipped else image).ravel()
        )
    assert abs(sum(row.flipped for row, _ in pairs) - len(pairs) / 2) <= 2 * math.sqrt(
        len(pairs)
    )


def test_color_jitter(spark, project):
    # Jitter amplifies JPEG decoder differences, so give the reference the same decoded images.
    decoded = {
        n: to_array(image)
        for n, image in read_uploaded_images(spark, project).collect()
    }
    for row, source_image in pair_by_id(images.color_jitter(spark, project), decoded):
        jitter_params = (
            row.step_order,
            row.brightness,
            row.contrast,
            row.saturation,
            row.hue,
        )
        error = numbers(row.rgb) - plain.jitter(source_image, *jitter_params).ravel()
        assert (row.height, row.width) == source_image.shape[:2]
        assert np.abs(error).mean() <= 0.05


@pytest.mark.parametrize(
    ("query", "convert"),
    [
        (images.normalize_images, plain.normalize),
        (images.to_tensor, lambda image: image.transpose(2, 0, 1) / 255),
    ],
    ids=["standardized", "scaled"],
)
def test_tensor_ranges(spark, project, query, convert):
    rows = query(spark, project).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (image_id, channel)
        for image_id in plain.uploads(project)
        for channel in range(3)
    )
    for row in rows:
        fmt, image = plain.uploads(project)[row.image_id]
        values = convert(image)[row.channel]
        expected = values.size, values.min(), values.max(), values.mean(), values[0, -1]
        assert_allclose(
            row[2:], expected, rtol=0, atol=1e-6 + 0.018 * DECODER_TOLERANCE[fmt]
        )


def test_eval_transform(spark, project):
    def rms(values):
        return math.sqrt(np.square(values).mean())

    expected = [
        (row_id, channel, v.min(), v.max(), rms(v), rms(v[:112, 112:]), v[112, 112])
        for row_id, image in plain.load_face_images(project).items()
        for channel, v in enumerate(plain.to_eval_tensor(image))
    ]
    assert_same_rows(images.eval_transform(spark, project).collect(), expected, 1e-6)


def test_train_transform(spark, project):
    result_df = images.train_transform(spark, project)
    for row, image in pair_by_id(result_df, plain.load_face_images(project, "train")):
        crop = plain.resized_crop(image, row)[:, :: -1 if row.flipped else 1]
        tensor = plain.normalize(
            plain.jitter(crop, row.step_order, row.brightness, row.contrast)
        )
        assert_allclose(numbers(row.middle_row), tensor[0, 112], atol=0.04)
        assert_allclose(row.mean_value, tensor.mean(), atol=0.005)


def test_augmentation_is_deterministic_and_varies_by_epoch(spark, awkward_project):
    epoch_1, epoch_1_rerun, epoch_2 = (
        dict(
            images.train_transform(spark, awkward_project, n)[
                ["row_id", "brightness"]
            ].collect()
        )
        for n in (1, 1, 2)
    )
    assert epoch_1 == epoch_1_rerun
    assert all(epoch_1[row_id] != epoch_2[row_id] for row_id in epoch_1)


def test_augmentation_params_follow_expected_distributions(spark):
    size = struct(lit(48).alias("height"), lit(48).alias("width"))
    df = spark.range(20_000).select(
        augmentation.sample_augmentation(size, ["id"]).alias("a")
    )
    samples = df.select("a.box.*", "a.flipped", "a.jitter.*").toPandas()
    factors = samples[["brightness", "contrast", "saturation"]]
    assert_allclose(factors.quantile([0, 0.5, 1]).T, [[0.85, 1, 1.15]] * 3, atol=0.005)
    assert_allclose(samples.hue.quantile([0, 0.5, 1]), [-0.02, 0, 0.02], atol=0.001)
    assert_allclose(samples.step_order.value_counts(), [20_000 / 24] * 24, rtol=0.15)
    assert_allclose((samples.top + samples.height / 2).mean(), 128, atol=0.5)
    assert (samples.left.min(), (samples.left + samples.width).max()) == (0, 256)
    independent = samples[
        ["brightness", "contrast", "saturation", "hue", "flipped", "height"]
    ]
    assert_allclose(independent.corr(), np.eye(6), atol=0.03)


def test_thumbnail(spark, project):
    for row, image in pair_by_id(
        images.thumbnail(spark, project), plain.load_face_images(project, "test")
    ):
        preview = plain.resize(image, 224, 224, cubic=True)
        assert (row.source_side, row.height, row.width) == (len(image), 224, 224)
        assert_allclose(numbers(row.middle_row), preview[112].ravel(), atol=1)
        assert_allclose(numbers(row.middle_column), preview[:, 112].ravel(), atol=1)
        assert_allclose(row.mean_value, preview.mean(), atol=0.02)


@pytest.mark.parametrize("size", [224, 100, 300])
def test_eval_transform_matches_chained_transforms(spark, size):
    cropped = transforms.center_crop(
        transforms.resize_short_side(transforms.to_rgb("image")), size
    )
    chained = transforms.standardize(transforms.to_tensor(cropped))
    df = make_image_df(spark, make_noise_image(48, 48, 1), make_noise_image(30, 71, 3))
    for actual, expected in df.select(
        transforms.eval_transform("image", size), chained
    ).collect():
        assert to_array(actual).shape == (3, size, size)
        assert_allclose(to_array(actual), to_array(expected), atol=1e-5)


def test_double_flip_is_identity(spark):
    flipped_once = augmentation.flip("image", lit(True))
    flipped_twice = augmentation.flip(flipped_once, lit(True))
    row = (
        make_image_df(spark, make_noise_image(3, 5, 3))
        .select("image", flipped_twice)
        .first()
    )
    assert row[0] == row[1]


def test_map_images_chains_custom_functions(spark):
    def zero_top_left_pixel(img):
        img[0, 0] = 0
        return img

    image = make_noise_image(4, 6, 3)
    df = make_image_df(spark, image)

    def apply_transforms(*functions):
        return to_array(
            df.select(transforms.map_images("image", *functions)).first()[0]
        )

    assert_array_equal(apply_transforms(), image)
    assert_array_equal(apply_transforms(None), image)
    assert_array_equal(
        apply_transforms(lambda x: x[:, :, 1], lambda x: x[::2]), image[::2, :, 1:2]
    )
    assert not apply_transforms(zero_top_left_pixel)[0, 0].any()
    with pytest.raises(PythonException, match="must return a uint8 picture"):
        apply_transforms(lambda x: x / 2)
