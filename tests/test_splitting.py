"""Tests for stratified splits and class weights."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from mienframe.defaults import SPLITS
from mienframe.operators import classes, splitting, validation
from mienframe.queries import sampling
from mienframe.queries.classes import split_class_report
from mienframe.queries.project import read_labelled_faces
from tests.support import plain
from tests.support.compare import assert_same_rows


def test_split_quotas_match_reference_across_datasets(spark):
    rng = random.Random(5)
    datasets = [{0: 500}, {0: 1}, {3: 2, -1: 2}, {0: 3 * 10**12, 1: 10**12 + 1, 2: 7}]
    datasets += [{c: rng.randint(1, 30) for c in range(1 + n % 7)} for n in range(400)]
    sizes = [
        (n, label, size)
        for n, dataset in enumerate(datasets)
        for label, size in dataset.items()
    ]
    counts_df = spark.createDataFrame(sizes, "data_set int, label int, n bigint")
    rows = (
        splitting.compute_split_quotas(counts_df, ["data_set"])
        .orderBy("data_set")
        .collect()
    )
    assert (rows[0].n_train, rows[0].n_val, rows[0].n_test) == (349, 75, 76)
    assert len(rows) == len(sizes)
    for row in rows:
        quotas = plain.quotas(datasets[row.data_set])
        assert [row[f"n_{split}"] for split in SPLITS] == [
            quotas[s, row.label] for s in SPLITS
        ]


def test_stratified_split_matches_quotas(spark, project):
    rows = sampling.stratified_split(spark, project).collect()
    labels = plain.load_face_labels(project)
    assert sorted(row[:2] for row in rows) == list(labels.items())
    assert Counter((row.split, row.label) for row in rows) == plain.quotas(
        labels.values()
    )
    for split in SPLITS:
        positions = sorted(row.pos for row in rows if row.split == split)
        assert positions == list(range(len(positions)))


def test_split_assignment_and_order_are_uncorrelated_with_row_ids(spark):
    df = spark.range(20_000).select(
        col("id").alias("row_id"), (col("id") % 3).alias("label")
    )
    result = splitting.shuffle_splits(splitting.stratified_split(df)).toPandas()
    for split in SPLITS:
        in_split = result.split == split
        assert abs(np.corrcoef(in_split, result.row_id)[0, 1]) < 0.03
        assert abs(result[in_split].pos.corr(result[in_split].row_id)) < 0.07


def test_stratified_split_applies_and_validates_custom_fractions(spark):
    df = spark.range(1000).select(col("id").alias("row_id"), lit(0).alias("label"))
    counts_df = (
        splitting.stratified_split(df, shares=(0.5, 0.125, 0.375))
        .groupBy("split")
        .count()
    )
    assert dict(counts_df.collect()) == {"train": 500, "val": 125, "test": 375}
    with pytest.raises(ValueError, match="add up to 1"):
        splitting.stratified_split(df, shares=(0.7, 0.2, 0.2))


def test_hash_split_approximates_fractions_and_is_stable_on_subsets(
    spark, sample_project
):
    rows = set(sampling.approx_stratified_split(spark, sample_project).collect())
    assert sorted(row[:2] for row in rows) == list(
        plain.load_face_labels(sample_project).items()
    )
    sizes = Counter(row.split for row in rows)
    for split, fraction in zip(SPLITS, (0.7, 0.15, 0.15)):
        stddev = math.sqrt(len(rows) * fraction * (1 - fraction))
        assert abs(sizes[split] - len(rows) * fraction) < 4 * stddev
    subset_df = read_labelled_faces(spark, sample_project).where(col("row_id") % 3 == 0)
    assert set(splitting.hash_split(subset_df).collect()) < rows


def test_split_class_report(spark, project):
    rows = split_class_report(spark, project).collect()
    usable_faces = [face for face in plain.faces(project).values() if face.usable]
    quotas = plain.quotas(face.label for face in usable_faces)
    assert {(row.split, row.label): row.n for row in rows} == quotas
    inverse_counts = {
        label: 1 / n for (split, label), n in quotas.items() if split == "train"
    }
    weights = {
        label: value / np.mean(list(inverse_counts.values()))
        for label, value in inverse_counts.items()
    }
    for row in rows:
        assert row.class_name == plain.get_class_name(project, row.label)
        assert row.weight == pytest.approx(weights.get(row.label))
        total = sum(
            other.n * other.mean_pixel for other in rows if other.label == row.label
        )
        assert total == pytest.approx(
            sum(f.image.mean() for f in usable_faces if f.label == row.label)
        )


def test_dense_weights_include_absent_classes(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 3 + [(3,)], "label int")
    expected = [(0, 6, 1 / 3), (1, 3, 2 / 3), (2, 0, 1.0), (3, 1, 2.0)]
    assert_same_rows(classes.class_weights(df, dense=True).collect(), expected)


def test_union_overwrites_split_column_and_keeps_duplicates(spark):
    df = spark.createDataFrame([("old", 1)] * 2, "split string, id int")
    combined_df = splitting.union_splits({"train": df, "val": df.select("id", "split")})
    assert sorted(combined_df.collect()) == [("train", 1)] * 2 + [("val", 1)] * 2


def test_explicit_side_length_overrides_inferred_value(spark):
    pixel_strings = ["1 2 3", "1 2 3 4", "5 6 7 8"]
    df = spark.createDataFrame(
        enumerate(pixel_strings, 1), "row_id bigint, pixels string"
    )
    assert validation.infer_side(df).first() == (1, 3, None, 3, 2)
    assert validation.infer_side(df, side=2).first() == (1, 3, 2, 3, 1)
