"""Tests for random number generation, samplers and batch preparation."""

import math
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from mienframe.defaults import SPLITS
from mienframe.functions.pixels import decode_pixels
from mienframe.operators.sampling import SAMPLERS, BalancedSampler, stratified_sample
from mienframe.plans.prepare import prepare_csv_splits, prepare_splits
from mienframe.queries import sampling
from mienframe.queries.project import read_labelled_faces
from mienframe.storage import read_json
from tests.support import plain


def test_seeded_uniform(spark, sample_project):
    values = sampling.seeded_uniform(spark, sample_project).toPandas()
    by_seed = values.pivot(index="row_id", columns="seed", values="u")
    assert list(by_seed.index) == list(plain.faces(sample_project))
    assert list(by_seed.columns) == [42, 43]
    assert values.u.between(0, 1, inclusive="left").all()
    quantiles = np.linspace(0, 1, len(by_seed))
    bound = 3 / math.sqrt(len(by_seed))
    assert np.abs(np.sort(by_seed, axis=0).T - quantiles).max() < bound
    assert (
        np.abs(np.corrcoef([by_seed[42], by_seed[43], quantiles]) - np.eye(3)).max()
        < bound
    )


def test_balanced_sample(spark, project):
    draws = sampling.balanced_sample(spark, project)
    labels = plain.load_face_labels(project, "train")
    class_sizes = Counter(labels.values())
    total = len(labels)
    epochs = dict(list(draws.toPandas().groupby("epoch")))
    assert list(epochs) == list(range(1, 31))
    assert (
        len({tuple(epoch.sort_values("draw_id").row_id) for epoch in epochs.values()})
        == 30
    )
    for epoch in epochs.values():
        assert sorted(epoch.draw_id) == list(range(total))
        assert [labels[row_id] for row_id in epoch.row_id] == list(epoch.label)
        for label, size in class_sizes.items():
            sampled_ids = epoch.row_id[epoch.label == label]
            expected_count = total / len(class_sizes)
            assert abs(len(sampled_ids) - expected_count) <= 5 * math.sqrt(
                expected_count
            )
            expected_distinct = size * (
                1 - (1 - 1 / (len(class_sizes) * size)) ** total
            )
            assert (
                abs(sampled_ids.nunique() - expected_distinct)
                <= 2.5 * math.sqrt(size) + 1
            )


def test_single_row_class_samples_are_distributed_across_partitions(spark):
    df = spark.range(40_000).selectExpr("id AS row_id", "cast(id = 7 AS int) AS label")
    draws = BalancedSampler(df).draw(1).withColumn("task", spark_partition_id())
    per_task = [
        count
        for _, count in draws.where("row_id = 7").groupBy("task").count().collect()
    ]
    assert sum(per_task) == pytest.approx(20_000, abs=500)
    assert max(per_task) < sum(per_task) / 4


def test_shuffle_rows(spark, project):
    shuffled = sampling.shuffle_rows(spark, project).toPandas()
    labels = plain.load_face_labels(project, "train")
    positions = shuffled.pivot(index="row_id", columns="epoch", values="pos")
    assert (list(positions.index), list(positions.columns)) == (
        list(labels),
        list(range(1, 31)),
    )
    assert (np.sort(positions, axis=0).T == np.arange(len(labels))).all()
    assert (shuffled.batch_id == shuffled.pos // 32).all()
    assert [labels[row_id] for row_id in shuffled.row_id] == list(shuffled.label)
    correlations = np.corrcoef(
        [*positions.T.to_numpy(), np.arange(len(labels))]
    ) - np.eye(31)
    assert np.abs(correlations).max() < 5 / math.sqrt(len(labels))


@pytest.mark.parametrize("name", SAMPLERS)
def test_samplers_handle_empty_input(spark, sample_project, name):
    assert (
        SAMPLERS[name](read_labelled_faces(spark, sample_project, "absent"))
        .draw(1, 2)
        .isEmpty()
    )


def test_approx_sampler_coverage_is_close_to_exact_counts(spark, project):
    draws = sampling.balanced_sample(spark, project).toPandas()
    rows = sampling.approx_sampler_coverage(spark, project).collect()
    sizes = Counter(plain.load_face_labels(project, "train").values())
    assert sorted(row[:2] for row in rows) == [
        (e, c) for e in range(1, 31) for c in sorted(sizes)
    ]
    for row in rows:
        cumulative_ids = draws.row_id[
            (draws.epoch <= row.epoch) & (draws.label == row.label)
        ]
        assert (row.n_rows, row.n_draws) == (sizes[row.label], len(cumulative_ids))
        assert row.n_seen == pytest.approx(cumulative_ids.nunique(), rel=0.05)


def test_stratified_sample_rounds_each_class_up(spark):
    df = spark.range(1022).selectExpr(
        "id AS row_id", "cast(log10(id + 1) AS int) AS label"
    )
    sizes_df = stratified_sample(df, 10).groupBy("label").count()
    assert dict(sizes_df.collect()) == {0: 1, 1: 9, 2: 90, 3: 3}


def test_prepare_splits(spark, project, folder):
    rows = sampling.prepare_splits(spark, project, folder).orderBy("batch_id").collect()
    faces = plain.faces(project)
    meta = read_json(spark, f"{folder}/meta.json")
    assert (meta["image_size"], meta["sampler"]) == (224, "balanced")
    for split in SPLITS:
        usable = [
            face.row_id
            for face in faces.values()
            if face.usable and face.usage_tag == split
        ]
        assert meta[f"{split}_len"] == len(usable)
        batches = [row for row in rows if row.split == split]
        for batch_id, (row, expected) in enumerate(
            zip(batches, batched(usable, 32), strict=True)
        ):
            ids = tuple(map(int, row.row_ids.split()))
            assert (row.batch_id, row.n_rows, len(ids)) == (
                batch_id,
                len(expected),
                len(expected),
            )
            assert row.shape == f"{len(expected)}x3x224x224"
            assert row.labels == " ".join(str(faces[row_id].label) for row_id in ids)
            if split == "train":
                assert set(ids) <= set(usable)
            else:
                mean_sq = np.square(
                    [plain.to_eval_tensor(faces[n].image) for n in expected]
                ).mean()
                assert (ids, row.rms) == (expected, pytest.approx(math.sqrt(mean_sq)))


def test_train_batches_from_csv_files_are_balanced_and_augmented(spark, tmp_path):
    lines = [f"{label},0 80 160 240" for label in [0] * 594 + [1, 2, 3, 4, 5, 6]]
    (tmp_path / "train.csv").write_text("\n".join(["label,pixels", *lines]))
    (tmp_path / "val.csv").write_text("label,pixels\n6,1\n7,1\n0,x\n0,1")
    paths = str(tmp_path / "train.csv"), str(tmp_path / "val.csv")
    train, val, test, meta = prepare_csv_splits(
        spark, *paths, n_classes=None, image_size=4
    )
    assert (meta["num_classes"], meta["train_len"], val.first().ids, test) == (
        7,
        600,
        [0, 3],
        None,
    )
    batches = train.collect()
    class_counts = np.bincount([label for batch in batches for label in batch.labels])
    assert (
        len(class_counts) == 7 and 55 < class_counts.min() and class_counts.max() < 120
    )
    tensors = np.concatenate([batch.tensors.data for batch in batches]).reshape(600, -1)
    assert len(np.unique(tensors, axis=0)) > 590


def test_batches_contain_full_tensors_in_order(spark):
    image = decode_pixels(format_string("%d 1 2 3", 20 * col("id"))).alias("image")
    df = spark.range(10).select(col("id").alias("row_id"), lit(1).alias("label"), image)
    train, val, test, meta = prepare_splits(
        df, df, sampler="shuffle", batch_size=4, image_size=16
    )
    assert test is None
    assert (meta["num_classes"], meta["train_batches"], meta["test_len"]) == (1, 3, 0)
    train_batches, val_batches = (
        split.orderBy("batch_id").collect() for split in (train, val)
    )
    assert sorted(row_id for batch in train_batches for row_id in batch.ids) == list(
        range(10)
    )
    assert [batch.tensors[:4] for batch in train_batches] == [
        (n, 3, 16, 16) for n in (4, 4, 2)
    ]
    assert [tuple(batch.ids) for batch in val_batches] == list(batched(range(10), 4))
    for batch in val_batches:
        resized = [
            plain.resize_shorter_side(plain.image_of(f"{20 * row_id} 1 2 3"))
            for row_id in batch.ids
        ]
        expected = [plain.normalize(plain.centre_crop(img, 16)[2]) for img in resized]
        assert_allclose(
            np.reshape(batch.tensors.data, batch.tensors[:4]), expected, atol=1e-6
        )
