"""Prepare one epoch of model-ready batches for a custom training loop."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
)

from mienframe.defaults import BATCH_SIZE, IMAGE_SIZE, N_CLASSES, SEED, SPLITS
from mienframe.functions.arrow import TENSOR_STACK_SCHEMA, per_row
from mienframe.functions.augmentation import augmented_view, sample_augmentation
from mienframe.functions.expressions import integer_divide
from mienframe.functions.images import centre_view
from mienframe.functions.kernels import normalize_batch
from mienframe.operators.classes import dataset_meta
from mienframe.operators.joins import fetch_rows_by_key
from mienframe.operators.ranking import with_ordered_row_number
from mienframe.operators.sampling import SAMPLERS
from mienframe.operators.sizing import task_count
from mienframe.operators.splitting import union_splits
from mienframe.operators.validation import is_usable
from mienframe.sources.csv import read_samples

log = logging.getLogger(__name__)


class PreparedSplits(NamedTuple):
    """Splits with one row per batch: ``batch_id``, ``ids``, ``labels`` and ``tensors``.

    Tensors are computed lazily, after the final shuffle.
    """

    train: DataFrame
    val: DataFrame
    test: DataFrame | None
    meta: dict


def _build_tensor_batches(df: DataFrame, image_size: int) -> DataFrame:
    """Group images into ordered batches before converting them to the much larger tensors."""
    if "augmentation" in df.columns:
        input_columns, transform = ["image", "augmentation"], partial(
            augmented_view, size=image_size
        )
    else:
        input_columns, transform = ["image"], partial(centre_view, size=image_size)

    def stack_tensors(*columns: list) -> np.ndarray:
        return normalize_batch(list(map(transform, *columns)))

    sorted_rows = sort_array(collect_list(struct("pos", "id", "label", *input_columns)))
    batches_df = df.groupBy("batch_id").agg(sorted_rows.alias("rows"))
    tensors = per_row(
        "stack_tensors",
        stack_tensors,
        TENSOR_STACK_SCHEMA,
        *(f"rows.{name}" for name in input_columns),
    )
    return batches_df.select(
        "batch_id",
        col("rows.id").alias("ids"),
        col("rows.label").alias("labels"),
        tensors.alias("tensors"),
    )


def prepare_splits(
    train: DataFrame,
    val: DataFrame,
    test: DataFrame | None = None,
    *,
    epoch: int = 1,
    sampler: str = "balanced",
    batch_size: int = BATCH_SIZE,
    image_size: int = IMAGE_SIZE,
    id_column: str = "row_id",
    seed: int = SEED,
) -> PreparedSplits:
    """Batch DataFrames of ``label`` and ``image``, sampling and augmenting the training split.

    Validation and test rows are batched in ID order. ``sampler`` is ``balanced`` or ``shuffle``.
    Sampling and augmentation vary by ``epoch``. Rows are ranked and sampled by ID, and images are
    joined back only just before batching.
    """
    splits = {"train": train, "val": val} | ({} if test is None else {"test": test})
    labels_df = union_splits({name: df.select("label") for name, df in splits.items()})
    meta = dataset_meta(labels_df, batch_size=batch_size).first().asDict()

    def build_batches(split: str) -> DataFrame:
        df = splits[split].select(col(id_column).alias("id"), "label", "image")
        if split == "train":
            sampled_ids = (
                SAMPLERS[sampler](df.drop("image"), "id", seed)
                .draw(epoch)
                .drop("label")
            )
            augmentation = sample_augmentation("image", ["epoch", "draw_id"], seed)
            sampled_df = fetch_rows_by_key(df, sampled_ids, ["id"], salt_by="draw_id")
            numbered_df = sampled_df.withColumn(
                "augmentation", augmentation
            ).withColumnRenamed("draw_id", "pos")
        else:
            numbered_df = fetch_rows_by_key(
                df, with_ordered_row_number(df.select("id"), "id"), ["id"], salt_by="id"
            )
        batched_df = numbered_df.withColumn(
            "batch_id", integer_divide("pos", batch_size)
        )
        n_partitions = task_count(train.sparkSession, meta[f"{split}_len"])
        return _build_tensor_batches(
            batched_df.repartition(n_partitions, "batch_id"), image_size
        )

    batched_splits = (
        build_batches(split) if split in splits else None for split in SPLITS
    )
    return PreparedSplits(
        *batched_splits, meta | {"image_size": image_size, "sampler": sampler}
    )


def count_classes(train: DataFrame) -> int:
    """Count the classes in the training set. Labels must be contiguous and start at 0."""
    n_classes, min_label, max_label = train.agg(
        count_distinct("label"), F.min("label"), F.max("label")
    ).first()
    if (min_label, max_label) != (0, n_classes - 1):
        raise ValueError(
            f"Cannot infer classes from {n_classes} labels in {min_label}..{max_label}."
        )
    return n_classes


def _filter_usable(
    samples_df: DataFrame, path: str, n_classes: int, strict: bool
) -> DataFrame:
    is_valid = is_usable(n_classes)
    n_invalid, first_pos = (
        samples_df.filter(~is_valid).agg(count("*"), F.min("pos")).first()
    )
    message = f"{path}: {n_invalid} records lack a known class or a valid image, first record {first_pos}"
    if n_invalid and strict:
        raise ValueError(message)
    if n_invalid:
        log.warning("%s; they are skipped", message)
    return samples_df.filter(is_valid)


def read_usable(
    spark: SparkSession,
    paths: Sequence[str],
    n_classes: int | None,
    strict: bool = False,
    extra_columns: Sequence[str] = (),
) -> tuple[list[DataFrame], int]:
    """Return each CSV's valid samples and ``n_classes``, inferred from the first CSV if None."""
    dfs = [read_samples(spark, path, extra_columns) for path in paths]
    n_classes = n_classes or count_classes(dfs[0])
    return [
        _filter_usable(*pair, n_classes, strict) for pair in zip(dfs, paths)
    ], n_classes


def prepare_csv_splits(
    spark: SparkSession,
    train_csv: str,
    val_csv: str,
    test_csv: str | None = None,
    *,
    n_classes: int | None = N_CLASSES,
    strict: bool = False,
    **options,
) -> PreparedSplits:
    """Run :func:`prepare_splits` on CSV files, using each record's position in its file as its ID.

    If ``n_classes`` is None, it is inferred from the training file. Records with an unknown class
    or an invalid image are skipped, or raise ``ValueError`` if ``strict`` is set.
    """
    paths = [path for path in (train_csv, val_csv, test_csv) if path is not None]
    dfs, _ = read_usable(spark, paths, n_classes, strict)
    return prepare_splits(*dfs, id_column="pos", **options)
