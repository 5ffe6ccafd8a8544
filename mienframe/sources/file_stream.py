"""A streaming source for new and overwritten files in a folder.

Spark's file source tracks files by path only, so it misses overwrites. It also skips empty,
late-arriving and unusually named files. This source tracks path, modification time and length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from mienframe import storage
from mienframe.operators.expanding import to_arrow_batches
from mienframe.operators.sizing import task_count
from mienframe.session import ship_package
from mienframe.sources.task_files import (
    read_file_if_exists,
    list_entries,
    open_file,
    write_file,
)

_FILE_VERSION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_FILES_PER_PAGE = 100_000


def _walk_files(folder: str) -> Iterator[dict]:
    for entry in list_entries(folder):
        if entry["is_folder"]:
            yield from _walk_files(entry["path"])
        elif entry["modified_at"]:
            yield entry


def _concat_version_tables(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables([_FILE_VERSION_SCHEMA.empty_table(), *tables])


class _FileVersionStreamReader(DataSourceStreamReader):
    """Logs new file versions to numbered journal pages. The stream offset is the page count."""

    def __init__(self, schema: StructType, folder: str, journal: str, n_tasks: int):
        self._schema = schema
        self._folder = folder
        self._journal = journal
        self._n_tasks = n_tasks

    def _page(self, page_index: int) -> pa.Table:
        with open_file(f"{self._journal}/{page_index}.parquet") as stream:
            return pq.read_table(stream)

    @cached_property
    def _pages(self) -> list[pa.Table]:
        return [
            self._page(page_index)
            for page_index, _ in enumerate(list_entries(self._journal))
        ]

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        chunks = batched(_walk_files(self._folder), 4096)
        current_versions = _concat_version_tables(
            pa.Table.from_pylist(chunk, _FILE_VERSION_SCHEMA) for chunk in chunks
        )
        new_versions = current_versions.join(
            _concat_version_tables(self._pages),
            _FILE_VERSION_SCHEMA.names,
            join_type="left anti",
        )
        for start in range(0, len(new_versions), _FILES_PER_PAGE):
            page = new_versions.slice(start, _FILES_PER_PAGE)
            buffer = pa.BufferOutputStream()
            pq.write_table(page, buffer)
            write_file(
                self._journal, f"{len(self._pages)}.parquet", [buffer.getvalue()]
            )
            self._pages.append(page)
        return {"pages": len(self._pages)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition((page_index, task_index))
            for page_index in range(start["pages"], end["pages"])
            for task_index in range(min(self._n_tasks, len(self._pages[page_index])))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        page_index, task_index = partition.value
        files = self._page(page_index)[task_index :: self._n_tasks].to_pylist()
        records = (
            file | {"content": read_file_if_exists(file["path"])} for file in files
        )
        return to_arrow_batches(records, self._schema)


class FileVersionDataSource(DataSource):
    def schema(self) -> str:
        return "path string, modified_at timestamp, content binary"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = self.options
        return _FileVersionStreamReader(
            schema, options["folder"], options["journal"], int(options["tasks"])
        )


def stream_files(
    spark: SparkSession, folder: str, journal: str, id_column: str = "file_id"
) -> DataFrame:
    """Stream every file version under a folder, using the schema of the file and upload tables.

    Files are included regardless of age. ``journal`` is a folder dedicated to this stream that
    tracks the versions already seen; reuse it on restart. Move files into place only once fully
    written, or each partial write may be ingested as a separate version.
    """
    storage.require_path(spark, folder, "Folder")
    ship_package(spark)
    spark.dataSource.register(FileVersionDataSource)
    source = spark.readStream.format(FileVersionDataSource.name()).load(
        folder=storage.qualify_path(spark, folder),
        journal=storage.qualify_path(spark, journal),
        tasks=task_count(spark),
    )
    return source.select(
        xxhash64("path", "modified_at", length("content")).alias(id_column),
        col("path").alias("file_path"),
        "content",
        "modified_at",
    )
