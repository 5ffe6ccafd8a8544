"""The Parquet tables of a corpus folder, each stored as ``<folder>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text`` and any other columns, such as ``n_chars``.
- ``labels``: ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text`` of evaluation items that must not leak into training data.
- ``pages``: ``page_id``, ``url`` and ``html`` of crawled web pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mienframe.sources.tables import table_path
from mienframe.storage import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(folder, name)))
