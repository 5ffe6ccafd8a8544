"""Tests that streaming results match batch results across micro-batching, restarts and crashes."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mienframe.plans.ingest import Loaded
from mienframe.queries import streams, streams_sql
from mienframe.queries.project import load_deployed_network
from mienframe.sources.file_stream import stream_files
from mienframe.sources.keyed_table import KeyedTable
from mienframe.sources.tables import read_table, stream_table, table_path
from mienframe.streaming import arrivals, monitors
from tests.support import plain, plain_csv
from tests.support.compare import assert_matches_sql, assert_same_rows, table_rows
from tests.support.pictures import make_png


def backdate(path, days):
    os.utime(path, (time.time() - days * 86400,) * 2)


def check_loaded_files(result, project):
    expected = []
    for file in table_rows(project, "csv_files"):
        status, side, records = plain_csv.load(file["content"])
        pixel_sums = [int(image.sum()) for _, image in records if image is not None]
        stats = (
            (side, len(pixel_sums), len(records) - len(pixel_sums), sum(pixel_sums))
            if side
            else (None,) * 4
        )
        expected.append((file["file_id"], status, *stats))
    assert_same_rows(result.collect(), expected)


def check_current_predictions(result, project):
    versions = sorted(
        (file["modified_at"], file["image_id"], file["file_path"])
        for file in table_rows(project, "image_files")
    )
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {path: image_id for _, image_id, path in versions}.items()
    )
    for row in rows:
        if row.image_id not in plain.uploads(project):
            assert row[2:] == ("unreadable", None, None, None)
            continue
        image_format, image = plain.uploads(project)[row.image_id]
        percentages = 100 * plain.predict_image_probabilities(project, image)
        assert (row.status, row.pred_name) == (
            "ok",
            plain.get_class_name(project, row.pred),
        )
        for percentage in (percentages[row.pred], percentages.max()):
            assert row.confidence == pytest.approx(
                percentage, abs=1e-3 if image_format == "png" else 1
            )


def check_daily_accuracy(result, project):
    expected = plain.evaluate_by_group(project, lambda face: (face.added_at.date(),))
    assert_same_rows(result.collect(), expected, 1e-5)


def make_sql_check(statement):
    return lambda result, project: assert_matches_sql(result, statement, project)


STREAMS = {
    streams.stream_load_csv: ("csv_files", check_loaded_files),
    streams.stream_predict_images: ("image_files", check_current_predictions),
    streams.stream_daily_accuracy: ("face_rows", check_daily_accuracy),
    streams.stream_class_weights: (
        "face_rows",
        make_sql_check(streams_sql.CLASS_COUNTS_AND_WEIGHTS),
    ),
    streams.stream_training_monitor: (
        "batch_logs",
        make_sql_check(streams_sql.TRAINING_PROGRESS),
    ),
    streams.stream_confusion: (
        "sample_scores",
        make_sql_check(streams_sql.CONFUSION_COUNTS),
    ),
    streams.stream_hourly_predictions: (
        "sample_scores",
        make_sql_check(streams_sql.HOURLY_PREDICTIONS),
    ),
}


@pytest.mark.parametrize("query", list(STREAMS)[:3], ids=lambda query: query.__name__)
def test_single_batch_stream_matches_reference(spark, sample_project, query):
    STREAMS[query][1](query(spark, sample_project), sample_project)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_handles_late_files_and_recovers_from_crash(
    spark, awkward_project, tmp_path, folder, query
):
    table_name, check_result = STREAMS[query]
    project_dir = tmp_path / "growing"
    shutil.copytree(
        awkward_project, project_dir, ignore=shutil.ignore_patterns(f"{table_name}.*")
    )
    input_dir = Path(table_path(project_dir, table_name))
    table = pq.read_table(table_path(awkward_project, table_name))
    input_dir.mkdir()
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("stopped before the batch was committed")

    for batch_index in range(3):
        pq.write_table(
            table.take(shuffled_indices[batch_index::3]),
            input_dir / f"wave-{batch_index}.parquet",
        )
        backdate(input_dir / f"wave-{batch_index}.parquet", 30 * batch_index)
        if batch_index == 1 and query is not streams.stream_load_csv:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                patch.setattr(KeyedTable, "upsert", upsert_and_crash)
                query(spark, str(project_dir), folder)
        else:
            result = query(spark, str(project_dir), folder)
    check_result(result, awkward_project)


def test_multi_batch_stream_is_correct_across_snapshot_boundary(
    spark, awkward_project, tmp_path, monkeypatch
):
    monkeypatch.setattr("mienframe.sources.keyed_table.SNAPSHOT_EVERY", 3)
    logs_df = read_table(spark, awkward_project, "batch_logs")
    logs_df.repartition(5).write.parquet(table_path(tmp_path, "batch_logs"))
    stream_df = stream_table(spark, str(tmp_path), "batch_logs", bytes_per_batch=1)
    live_table = monitors.track_training_progress(stream_df, str(tmp_path / "live"), 85)
    assert_matches_sql(
        live_table.result(), streams_sql.TRAINING_PROGRESS, awkward_project
    )
    assert live_table.query.lastProgress.batchId == 4


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, awkward_project, folder
):
    streams.stream_confusion(spark, awkward_project, folder)
    assert "RocksDB" in Path(folder, "progress", "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_ingests_new_files(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files_df = stream_files(spark, str(input_dir), f"{folder}/journal")
    live_table = arrivals.load_csv(files_df, folder, interval="100 milliseconds")
    try:
        for label in (1, 2):
            (tmp_path / "arriving").write_text(f"label|pixels\n{label}|1 2 3 4\n")
            backdate(tmp_path / "arriving", 30 * label)
            (tmp_path / "arriving").rename(input_dir / f"_{label}.csv")
            # Wait twice: the first call may return on a listing started before the file arrived.
            live_table.query.processAllAvailable()
            live_table.query.processAllAvailable()
            assert Loaded.of(live_table.read()).samples.count() == label
    finally:
        live_table.query.stop()


def test_prediction_stream_processes_new_and_overwritten_images(
    spark, awkward_project, tmp_path, folder
):
    def run_and_get_statuses():
        uploads_df = stream_files(
            spark, str(input_dir), f"{folder}/journal", "image_id"
        )
        live_table = arrivals.predict_uploads(
            uploads_df, load_deployed_network(spark, awkward_project), folder
        )
        return {
            Path(row.file_path).stem: row.status
            for row in live_table.result().collect()
        }

    input_dir = tmp_path / "inbox [1]"
    png_bytes = make_png([[0, 90], [160, 255]])
    input_dir.mkdir()
    (input_dir / "_face.png").write_bytes(png_bytes)
    (input_dir / "notes.png").write_text("no picture")
    (input_dir / "empty.png").touch()
    assert run_and_get_statuses() == {
        "_face": "ok",
        "notes": "unreadable",
        "empty": "unreadable",
    }

    (input_dir / "notes.png").write_bytes(png_bytes)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="callable"
    ):
        patch.setattr(KeyedTable, "upsert", None)
        run_and_get_statuses()
    (input_dir / "late.png").write_bytes(png_bytes)
    backdate(input_dir / "late.png", 30)
    assert run_and_get_statuses() == {
        "_face": "ok",
        "notes": "ok",
        "empty": "unreadable",
        "late": "ok",
    }
