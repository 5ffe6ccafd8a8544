"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col

from mienframe.functions import pixels
from mienframe.functions.arrow import IMAGE_SCHEMA, per_row
from mienframe.operators import deliveries, splitting, validation
from mienframe.operators.sampling import BalancedSampler
from mienframe.operators.sizing import (
    cached,
    repartition_by_row_count,
    repartition_small_scan,
)
from mienframe.plans.predict import predict_rows
from mienframe.plans.prepare import prepare_splits
from mienframe.queries import classes, images, scores
from mienframe.queries.project import deployed_model, read_faces
from mienframe.sources import csv
from mienframe.sources.tables import read_table, table_path
from mienframe.storage import materialize
from tests.support.compare import get_physical_plan


def find_shuffles(plan):
    return re.findall(r"(?<![A-Za-z])Exchange (\w+)", plan)


@pytest.fixture
def large_scans(configured):
    """Simulate large tables by making scans produce a partition per core."""
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        yield


def test_only_small_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(0, 100, 1, cores)
    assert repartition_small_scan(large_df, "id") is large_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize(
    ("rows_per_core", "tasks_per_core"), [(0, 1), (1000, 1), (4001, 5)]
)
def test_partition_count_scales_with_row_count(spark, rows_per_core, tasks_per_core):
    cores = spark.sparkContext.defaultParallelism
    df = repartition_by_row_count(spark.range(100), cores * rows_per_core, "id")
    assert df.rdd.getNumPartitions() == cores * tasks_per_core


def test_class_weights_uses_column_pruning_and_predicate_pushdown(
    spark, sample_project
):
    plan = get_physical_plan(classes.class_weights(spark, sample_project))
    assert "ReadSchema: struct<emotion:string,usage_tag:string>" in plan
    assert "EqualTo(usage_tag,train)" in plan


def test_stratified_split_does_not_shuffle_rows(spark, sample_project):
    labelled_df = validation.filter_labelled_rows(read_faces(spark, sample_project))
    assert not find_shuffles(get_physical_plan(splitting.stratified_split(labelled_df)))


def test_load_files_parses_and_decodes_once_without_shuffle(spark, sample_project):
    plan = get_physical_plan(
        deliveries.load_files(read_table(spark, sample_project, "csv_files"))
    )
    assert not find_shuffles(plan)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_images_are_decoded_directly_from_source_scan(spark, sample_project):
    assert images.center_crop(spark, sample_project).inputFiles() == [
        f"file://{table_path(sample_project, 'image_files')}"
    ]


def test_only_requested_records_are_decoded(
    spark, awkward_project, tmp_path, monkeypatch
):
    decode_count = spark.sparkContext.accumulator(0)

    def parse_spy(text):
        decode_count.add(1)
        return pixels.parse_values(text.encode())

    monkeypatch.setattr(
        csv, "decode_pixels", partial(per_row, "counting", parse_spy, IMAGE_SCHEMA)
    )
    (tmp_path / "test.csv").write_text("label,pixels\n" + "1,1 2 3 4\n" * 500)
    model = deployed_model(awkward_project)
    predictions_df = predict_rows(
        spark, [3, -1, 3, 500], str(tmp_path / "test.csv"), model
    )
    assert predictions_df.filter("status = 'ok'").count() == 3
    assert decode_count.value == 2


def test_train_images_are_shuffled_only_by_batch_id(spark):
    image = pixels.decode_pixels(col("id").cast("string")).alias("image")
    label = (col("id") % 3).alias("label")
    df = materialize(spark.range(99).select(col("id").alias("row_id"), label, image))
    plan = get_physical_plan(prepare_splits(df, df).train)
    assert re.findall(r"(?<![A-Za-z])Exchange \w+\((\w+)", plan) == ["batch_id"]


def test_top_n_per_run_applies_partial_limit_before_shuffle(spark, sample_project):
    plan = get_physical_plan(scores.worst_predictions(spark, sample_project))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_sampler_shuffles_draws_but_not_cached_pool(spark):
    df = spark.range(1000).select(
        col("id").alias("row_id"), (col("id") % 3).alias("label")
    )
    sampler = BalancedSampler(df)
    with cached(sampler.pool):
        sampled_df = sampler.draw(1)
        # Spark only knows a cache's output partitioning once the cache is materialized.
        assert len(sampled_df.collect()) == 1000
        uncached_plan = get_physical_plan(sampled_df).partition("InMemoryRelation")[0]
    assert find_shuffles(uncached_plan) == ["hashpartitioning"]
