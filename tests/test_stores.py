"""Tests for checkpoints, the keyed table and the history store."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from numpy.testing import assert_array_equal
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from mienframe import storage
from mienframe.models.head import Head
from mienframe.operators.sizing import create_local_dataframe
from mienframe.queries import runs_sql
from mienframe.queries.project import deployed_model
from mienframe.sources import checkpoints, keyed_table
from mienframe.sources.checkpoints import SavedModel
from mienframe.sources.histories import HistoryStore
from mienframe.sources.tables import SCHEMAS, read_table
from tests.support.compare import assert_matches_sql


def test_save_overwrites_only_checkpoints_with_matching_names(spark, folder):
    def save_heads(**fill_values):
        heads = [
            (name, [[value] * 10] * 2, [value] * 2)
            for name, value in fill_values.items()
        ]
        checkpoints.save_checkpoints(
            create_local_dataframe(spark, heads, SCHEMAS["head_checkpoints"]),
            store_path,
        )

    def load_matrix(name):
        return checkpoints.load_head(spark, store_path, 10, name, n_classes=2).matrix

    store_path = f"{folder}/new/store"
    save_heads(a=0.1, b=0.2)
    save_heads(b=0.3, c=0.4)
    for name, value in {"a": 0.1, "b": 0.3, "c": 0.4}.items():
        assert_array_equal(load_matrix(name), [[value] * 11] * 2)
    with pytest.raises(FileNotFoundError):
        load_matrix("d")
    with pytest.raises(ValueError, match="several checkpoints"):
        load_matrix(None)


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        ("short bias", "5 classes"),
        ("ragged", "64 weights"),
        ("null weight", "not finite"),
    ],
)
def test_load_rejects_invalid_checkpoint(spark, awkward_project, name, reason):
    model = replace(deployed_model(awkward_project), name=name)
    with pytest.raises(ValueError, match=reason):
        model.load(spark)


def test_load_raises_on_missing_checkpoint_or_backbone(spark, folder):
    with pytest.raises(FileNotFoundError):
        SavedModel(f"{folder}/head.parquet").load(spark)
    checkpoints.save_model(spark, Head.zeros(5, 64), f"{folder}/head.parquet", "head")
    with pytest.raises(ValueError, match="only a head"):
        SavedModel(f"{folder}/head.parquet").load(spark)


def test_keyed_table_upsert_is_idempotent_and_atomic_across_snapshots(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    schema, expected = "key string, value int", {}
    table = keyed_table.KeyedTable(spark, folder, StructType.fromDDL(schema), ["key"])
    assert table.read().isEmpty()
    for version in (0, 1, 1, 2, 3, 3, 4):
        changes = {"always": version, f"only {version}": version, None: version or None}
        table.upsert(create_local_dataframe(spark, changes.items(), schema), version)
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert {Path(file).parent.name[-1] for file in table.read().inputFiles()} == {
        "3",
        "4",
    }

    failing_df = spark.range(2).select(
        lit("always").alias("key"), expr("int(1 / id) AS value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert dict(table.read().collect()) == expected


def test_keyed_table_expires_only_versions_written_by_same_instance(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    schema = "key int, value int"
    for versions in (range(1), range(1, 8)):
        table = keyed_table.KeyedTable(
            spark, folder, StructType.fromDDL(schema), ["key"]
        )
        for version in versions:
            table.upsert(
                create_local_dataframe(
                    spark, [(version, version), (-1, version)], schema
                )
            )
    assert storage.list_names(spark, folder) == [
        f"_version={n}" for n in (0, 4, 5, 6, 7)
    ]
    assert dict(table.read().collect()) == {-1: 7} | {n: n for n in range(8)}


def test_history_merge_is_order_independent_and_idempotent(
    spark, awkward_project, folder
):
    store = HistoryStore(spark, folder)
    histories_df = read_table(spark, awkward_project, "run_histories")
    assert store.load("outputs").isEmpty()
    for predicate in ("run_id >= 12", "run_id < 12", "run_id % 2 = 0"):
        store.merge(histories_df.filter(predicate))
    epochs_df = store.load().select(
        "out_dir", "epoch", "run_id", *histories_df.columns[3:]
    )
    assert_matches_sql(epochs_df, runs_sql.LATEST_HISTORIES, awkward_project)
    assert store.load("never used").isEmpty()


def test_write_table_overwrites_table_but_not_unrelated_files(spark, folder):
    storage.write_table(spark.range(3), folder)
    assert storage.write_table(spark.range(2), folder).count() == 2
    Path(folder, "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.write_table(spark.range(1), folder)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    shared_dir = storage.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
