"""Fault tolerance tests: results are unchanged by mid-task failures or cache loss."""

from collections import Counter
from dataclasses import replace

import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from mienframe.operators.validation import filter_usable_rows
from mienframe.plans import train
from mienframe.plans.ingest import ingest_faces
from mienframe.queries.project import read_faces
from mienframe.sources.checkpoints import load_backbone
from mienframe.sources.tables import stream_table, table_path
from mienframe.streaming import arrivals


def inject_task_failure(df):
    """Return the same rows, but fail each task's first attempt on its fourth Arrow batch."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def tiny_batches(configured):
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        yield


@pytest.mark.usefixtures("tiny_batches")
def test_retried_tasks_ingest_each_row_once(spark, awkward_project, folder):
    faces_df = read_faces(spark, awkward_project)
    baseline = ingest_faces(faces_df, f"{folder}/calm")
    retried = ingest_faces(inject_task_failure(faces_df), f"{folder}/troubled")
    for expected_df, actual_df in zip(baseline, retried):
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_load_recovers_from_mid_batch_failure_without_duplicates(
    spark, awkward_project, folder
):
    files_df = stream_table(spark, awkward_project, "csv_files").repartition(
        4, "file_id"
    )
    content = when(col("file_id") == 48, raise_error("stopped")).otherwise(
        col("content")
    )
    with pytest.raises(Exception, match="stopped"):
        arrivals.load_csv(files_df.withColumn("content", content), folder).result()
    resumed_df = arrivals.load_csv(files_df, folder).result()
    baseline_df = arrivals.load_csv(files_df, f"{folder}/unbroken").result()
    assert Counter(resumed_df.collect()) == Counter(baseline_df.collect())


def test_training_recomputes_lost_caches_exactly(
    spark, awkward_project, folder, monkeypatch
):
    backbone = load_backbone(spark, table_path(awkward_project, "backbone_layers"))
    splits = [
        filter_usable_rows(read_faces(spark, awkward_project, tag))
        for tag in ("train", "val")
    ]
    settings = replace(train.IMAGE_SETTINGS, epochs=2, steps_per_epoch=2)
    measure = train.measure

    def measure_and_evict_caches(*args):
        totals = measure(*args)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return totals

    baseline = train.train_on_images(*splits, backbone, folder, settings)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    monkeypatch.setattr(train, "measure", measure_and_evict_caches)
    recomputed = train.train_on_images(*splits, backbone, folder, settings)
    assert_allclose(recomputed.model.matrix, baseline.model.matrix, atol=1e-9)
