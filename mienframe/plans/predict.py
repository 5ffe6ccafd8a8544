"""Run inference on image files or selected test rows and annotate the images with predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    when,
    xxhash64,
)

from mienframe import storage
from mienframe.defaults import CLASS_NAMES, IMAGE_SIZE
from mienframe.functions.captions import format_image_caption, format_row_caption
from mienframe.functions.expressions import evaluate_once
from mienframe.functions.images import thumbnail
from mienframe.functions.labels import class_name
from mienframe.functions.overlay import draw_caption, encode_png
from mienframe.models.classifier import Network
from mienframe.operators.batching import resolve_position
from mienframe.operators.joins import lookup_join, salted_join
from mienframe.operators.scoring import image_logits, predict
from mienframe.operators.sizing import create_local_dataframe
from mienframe.operators.validation import is_usable
from mienframe.sources import csv
from mienframe.sources.checkpoints import SavedModel
from mienframe.sources.files import file_stem, sharded_name, write_files
from mienframe.sources.images import read_images


def caption_images(
    images_df: DataFrame,
    network: Network,
    class_names: Mapping[int, str] = CLASS_NAMES,
    image_size: int = IMAGE_SIZE,
) -> DataFrame:
    """Add a prediction and ``caption`` for each ``image``. Both are null if the image is null."""
    logits = evaluate_once(image_logits("image", network, image_size))
    predictions_df = predict(images_df.withColumn("logits", logits), class_names).drop(
        "logits"
    )
    return predictions_df.withColumn(
        "caption", format_image_caption("pred_name", "confidence")
    )


def _predict_files(
    spark: SparkSession, path: str, model: SavedModel, drawn: bool
) -> DataFrame:
    network = model.load(spark)
    images_df = read_images(spark, path)
    predictions_df = caption_images(
        images_df, network, model.class_names, model.image_size
    )
    if drawn:
        predictions_df = predictions_df.withColumn("content", _annotated_png())
    status = when(col("image_format") == "unreadable", "unreadable").otherwise("ok")
    return predictions_df.drop("image").withColumn("status", status)


def predict_images(
    spark: SparkSession,
    path: str,
    model: SavedModel,
    output_dir: str,
    annotate: bool = False,
) -> DataFrame:
    """Score an image file or every file in a directory, writing to ``output_dir/predictions``.

    Files that cannot be read have ``status`` set to ``unreadable``. If ``annotate`` is set, a
    captioned copy of each readable image is written to ``output_dir/pictures/<file_name>``.
    """
    predictions_df = _predict_files(spark, path, model, annotate)
    table_path = f"{output_dir}/predictions"
    if not annotate:
        return storage.write_table(predictions_df, table_path)
    stem = concat_ws("-", F.hex(xxhash64("path")), file_stem("path"))
    return _write_images(predictions_df, stem, output_dir, table_path)


def predict_image(spark: SparkSession, path: str, model: SavedModel) -> str:
    """Return the name of the predicted facial expression for a single image file."""
    predictions = (
        _predict_files(spark, path, model, drawn=False).select("pred_name").take(2)
    )
    if len(predictions) != 1 or predictions[0].pred_name is None:
        raise ValueError(f"Not a single readable PNG or JPEG file: {path}")
    return predictions[0].pred_name


def _annotated_png() -> Column:
    return encode_png(draw_caption("image", "caption"))


def _write_images(
    files_df: DataFrame, stem: Column, output_dir: str, index_path: str
) -> DataFrame:
    file_name = when(isnotnull("content"), sharded_name(stem, "png"))
    output_df = files_df.withColumns(
        {"file_name": file_name, "n_bytes": length("content")}
    )
    write_files(output_df, f"{output_dir}/pictures", index_path)
    reader = files_df.sparkSession.read.schema(output_df.drop("content").schema)
    return reader.parquet(storage.escape_glob(index_path))


def annotate_images(
    captioned_df: DataFrame, output_dir: str, id_column: str
) -> DataFrame:
    """Overlay each ``image`` with its ``caption`` and write a PNG under ``output_dir/pictures``.

    Returns the ``output_dir/index`` table: the remaining columns plus ``file_name`` and file size.
    """
    files_df = captioned_df.withColumn("content", _annotated_png()).drop("image")
    return _write_images(files_df, col(id_column), output_dir, f"{output_dir}/index")


def predict_rows(
    spark: SparkSession,
    positions: Sequence[int] | DataFrame,
    test_csv: str,
    model: SavedModel,
    extra_columns: Sequence[str] = (),
    previews: str | None = None,
) -> DataFrame:
    """Return the true and predicted classes of the test records at the given positions.

    ``positions`` is a list or a DataFrame of ``request_id`` and ``row_index``; negative indices
    count from the end. ``status`` is ``ok``, ``out_of_range``, or ``bad_row`` for an unknown class
    or invalid image. CSV columns in ``extra_columns`` are passed through to the output. If a
    ``previews`` directory is given, an enlarged, captioned image of each record is written there.

    Only requested records are decoded, scored and rendered, once each even if requested repeatedly.
    """
    network = model.load(spark)
    records, n_records = csv.open_csv(spark, test_csv)
    if not isinstance(positions, DataFrame):
        positions = create_local_dataframe(
            spark, enumerate(positions), "request_id bigint, row_index bigint"
        )
    position = resolve_position("row_index", n_records).alias("pos")
    requests_df = positions.select("request_id", position).distinct()

    is_valid = is_usable(model.n_classes)
    request_counts = requests_df.groupBy(col("pos").alias("_order")).agg(
        count("*").alias("_requests")
    )
    matched_df = lookup_join(
        csv.bind_column_roles(records, extra_columns),
        request_counts,
        ["_order"],
        salt_by="_order",
    )
    samples_df = csv.parse_samples(matched_df, [*extra_columns, "_requests"])
    masked_df = samples_df.withColumns(
        {name: when(is_valid, col(name)) for name in ("label", "image")}
    )
    logits = evaluate_once(image_logits("image", network, model.image_size))
    predictions_df = (
        predict(masked_df.withColumn("logits", logits), model.class_names)
        .withColumn("true_name", class_name("label", model.class_names))
        .withColumn(
            "caption", format_row_caption("true_name", "pred_name", "confidence")
        )
        .drop("logits")
    )
    if previews:
        thumbnails_df = predictions_df.withColumn("image", thumbnail("image"))
        predictions_df = annotate_images(thumbnails_df, previews, "pos")
    else:
        predictions_df = storage.materialize(predictions_df.drop("image"))
    status = (
        when(isnull("pos"), "out_of_range")
        .when(isnull("pred"), "bad_row")
        .otherwise("ok")
    )
    results_df = salted_join(
        requests_df, predictions_df, ["pos"], "request_id", "left", counts="_requests"
    )
    return results_df.drop("_requests").withColumn("status", status)
