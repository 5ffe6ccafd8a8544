"""Utilities for small files and working folders on any file system available to Spark."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    location = _get_hadoop_fs_class(spark, "Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, escaped URI that resolves the same on every node."""
    file_system, location = _resolve_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, without escaping."""
    file_system, location = _resolve_path(spark, path)
    return file_system.makeQualified(location).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _resolve_path(spark, path)
    return file_system.exists(location)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Fail fast if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def file_size(spark: SparkSession, path: str) -> int:
    file_system, location = _resolve_path(spark, path)
    return file_system.getFileStatus(location).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if the folder does not exist."""
    file_system, location = _resolve_path(spark, folder)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, location = _resolve_path(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file via rename, so readers never see a partial write."""
    file_system, location = _resolve_path(spark, path)
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        location.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _get_hadoop_fs_class(spark, "FileContext")
    file_context = file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(location),
        options,
    )


def read_json(spark: SparkSession, path: str):
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2, ensure_ascii=False).encode())


def read_records(spark: SparkSession, path: str) -> list[dict]:
    """Read the rows of a file written by :func:`write_records`."""
    return pq.read_table(pa.BufferReader(read_bytes(spark, path))).to_pylist()


def write_records(
    spark: SparkSession, path: str, records: list[dict], schema: str
) -> None:
    """Write a few rows as a single Parquet file, without the overhead of a Spark job."""
    table = pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="mienframe-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/mienframe/{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = make_unique_path(spark, purpose)
    file_system, location = _resolve_path(spark, folder)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


class CreatedFolderTracker:
    """Tracks the folders a job creates in this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def claim(self, folder: str) -> None:
        """Track ``folder`` unless it already exists. Call this before writing to it."""
        if not exists(self._spark, folder):
            self._made.add(folder)

    def remove_all_but(self, retained_folders: Iterable[str]) -> None:
        for folder in self._made - set(retained_folders):
            file_system, location = _resolve_path(self._spark, folder)
            file_system.delete(location, True)
            self._made.remove(folder)


def make_overwrite_writer(
    rows: DataFrame, path: str, *partition_columns: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising an error if ``path`` contains non-table files.

    The output is partitioned by ``partition_columns``, if given.
    """
    allowed_prefixes = (
        "_",
        ".",
        "part-",
        *(f"{column}=" for column in partition_columns),
    )
    for name in list_names(rows.sparkSession, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"Will not replace {path}: {name!r} is not part of a table."
            )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_columns) if partition_columns else writer


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting any existing one, and read it back."""
    make_overwrite_writer(rows, path, *partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage.

    Unlike a cache, the result survives executor loss, and later reads benefit from column
    pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
