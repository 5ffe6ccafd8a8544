"""Splitting, sampling and batching queries that are reproducible on any cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    size,
    when,
)

from mienframe import storage
from mienframe.defaults import BATCH_SIZE, EPOCHS, SEED, SPLITS, TEST_BATCH_SIZE
from mienframe.functions import randomness
from mienframe.functions.arrow import per_row
from mienframe.functions.expressions import integer_divide
from mienframe.functions.pixels import decode_pixels
from mienframe.operators import batching, splitting
from mienframe.operators.classes import class_counts
from mienframe.operators.sampling import BalancedSampler, ShuffleSampler
from mienframe.operators.validation import filter_labelled_rows, filter_usable_rows
from mienframe.plans import prepare
from mienframe.queries.project import (
    read_faces,
    read_faces_for_decoding,
    read_labelled_faces,
    resolve_output_folder,
)

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


def seeded_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible uniform random number per row for each of two seeds."""
    seeds = explode(lit([SEED, SEED + 1])).alias("seed")
    df = read_faces(spark, data_dir).select("row_id", seeds)
    return df.withColumn("u", randomness.seeded_uniform(col("seed"), "row", "row_id"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a split and a position in it, using exact per-class quotas."""
    df = splitting.shuffle_splits(
        splitting.stratified_split(read_labelled_faces(spark, data_dir))
    )
    return df.select("row_id", "label", "split", "pos")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows by hash. Proportions are approximate, but assignments are stable as data grows."""
    return splitting.hash_split(read_labelled_faces(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a class-balanced sample for each epoch of a training run."""
    sampled_df = BalancedSampler(read_labelled_faces(spark, data_dir, "train")).draw(
        1, EPOCHS
    )
    return sampled_df.select("epoch", "draw_id", "row_id", "label")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle and batch the training rows for each epoch, without class balancing."""
    shuffled_df = ShuffleSampler(read_labelled_faces(spark, data_dir, "train")).draw(
        1, EPOCHS
    )
    batch_id = integer_divide("draw_id", BATCH_SIZE).alias("batch_id")
    return shuffled_df.select(
        "epoch", "row_id", "label", col("draw_id").alias("pos"), batch_id
    )


def approx_sampler_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct rows drawn by balanced sampling, per class and epoch."""
    train_df = read_labelled_faces(spark, data_dir, "train")
    sketches_df = (
        BalancedSampler(train_df)
        .draw(1, EPOCHS)
        .groupBy("label", "epoch")
        .agg(
            count("*").alias("draws"),
            hll_sketch_agg("row_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    epochs = explode(sequence(lit(1), lit(EPOCHS)))
    class_epochs_df = (
        class_counts(train_df)
        .withColumn("epoch", epochs)
        .join(sketches_df, ["label", "epoch"], "left")
    )
    cumulative_window = Window.partitionBy("label").orderBy("epoch")
    n_draws = coalesce(F.sum("draws").over(cumulative_window), lit(0))
    approx_distinct = hll_sketch_estimate(
        hll_union_agg("sketch").over(cumulative_window)
    )
    return class_epochs_df.select(
        "epoch",
        "label",
        col("n").alias("n_rows"),
        n_draws.alias("n_draws"),
        least(approx_distinct, "n", n_draws).alias("n_seen"),
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the validation and test rows to sequential mini-batches."""
    df = read_faces(spark, data_dir, "val", "test").select(
        "row_id", col("usage_tag").alias("split")
    )
    batch_size = when(col("split") == "val", BATCH_SIZE).otherwise(TEST_BATCH_SIZE)
    return batching.assign_batches(df, batch_size, by=["split"])


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size, labels and number of images that would fail to load."""
    df = filter_labelled_rows(read_faces_for_decoding(spark, data_dir, *SPLITS)).select(
        "row_id",
        "label",
        col("usage_tag").alias("split"),
        decode_pixels("pixels").isNotNull().alias("loads"),
    )
    batches_df = batching.assign_batches(storage.materialize(df), by=["split"])
    return batching.batch_profile(batches_df, ["split"]).select(
        "split",
        "batch_id",
        "n_rows",
        size("labels").alias("n_labels"),
        array_join("labels", " ").alias("labels"),
        "n_bad_images",
    )


def _shape_and_rms(tensors: np.ndarray) -> tuple:
    mean_square = np.vecdot(tensors, tensors).sum(dtype=float) / tensors.size
    return "x".join(map(str, tensors.shape)), np.sqrt(mean_square)


def prepare_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one epoch of batches and summarize each batch's shape, rows, labels and RMS value.

    The class count, split sizes, image size and sampler are written to ``meta.json``.
    """
    valid_df = filter_usable_rows(read_faces_for_decoding(spark, data_dir, *SPLITS))
    samples_df = storage.materialize(
        valid_df.select("usage_tag", "row_id", "label", "image")
    )
    split_dfs = [
        samples_df.filter(col("usage_tag") == split).drop("usage_tag")
        for split in SPLITS
    ]
    *prepared_dfs, meta = prepare.prepare_splits(*split_dfs)
    storage.write_json(
        spark,
        f"{resolve_output_folder(spark, output, 'prepare_splits')}/meta.json",
        meta,
    )

    tensor_stats = per_row(
        "shape_and_rms", _shape_and_rms, "shape string, rms double", "tensors"
    )
    summary_dfs = [
        batches_df.withColumn("tensors", tensor_stats) for batches_df in prepared_dfs
    ]
    return splitting.union_splits(dict(zip(SPLITS, summary_dfs))).select(
        "split",
        "batch_id",
        size("ids").alias("n_rows"),
        "tensors.shape",
        array_join("ids", " ").alias("row_ids"),
        array_join("labels", " ").alias("labels"),
        "tensors.rms",
    )
