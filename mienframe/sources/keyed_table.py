"""A versioned Parquet table with one row per key and crash-safe upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from mienframe import storage

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write versioned deltas, and reads keep each key's latest row.

    An upsert never modifies earlier versions and is visible only once committed, so a crash leaves
    the table unchanged and retrying a version is idempotent. Every ``SNAPSHOT_EVERY``-th version
    is a full snapshot. Writing one deletes the versions this instance created before the previous
    snapshot, which gives active readers time to finish. Earlier runs' versions are never deleted.

    The latest row is determined by the ``newest_by`` columns, if any, and then by version.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def read(
        self, keys_df: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        If ``keys_df`` is given, return only rows with matching keys. Snapshots are sorted by key,
        so part files outside the range of the first column of ``keys_df`` are skipped.
        """
        versions = self._versions_for(
            self._last_version() if version is None else version
        )
        rows = self._read_versions(versions)
        if keys_df is not None:
            key = col(keys_df.columns[0])
            in_range = key.between(*keys_df.agg(F.min(key), F.max(key)).first())
            rows = rows.filter(in_range).join(keys_df, keys_df.columns, "left_semi")
        return self._newest(rows) if len(versions) > 1 else rows.drop("_version")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows as ``version`` (the batch ID when streaming), or else as the next version."""
        if version is None:
            version = self._last_version() + 1
        changes = rows.select(*self.schema.names, lit(version).alias("_version"))
        versions_to_compact = (
            self._versions_for(version - 1) if version % SNAPSHOT_EVERY == 0 else []
        )
        if versions_to_compact:
            snapshot = self._newest(
                changes.unionByName(self._read_versions(versions_to_compact))
            )
            changes = snapshot.orderBy(*self.keys)
        elif self.newest_by:
            changes = self._newest(changes)
        folder = self._folder(version)
        self._own.claim(folder)
        writer = storage.make_overwrite_writer(changes.drop("_version"), folder)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        if versions_to_compact:
            self._own.remove_all_but(map(self._folder, [version, *versions_to_compact]))

    @cached_property
    def _own(self) -> storage.CreatedFolderTracker:
        return storage.CreatedFolderTracker(self.spark)

    def _folder(self, version: int) -> str:
        return f"{self.path}/_version={version}"

    def _is_complete(self, version: int) -> bool:
        return storage.exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _last_version(self) -> int:
        names = storage.list_names(self.spark, self.path)
        versions = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith("_version=")
        ]
        return next(filter(self._is_complete, sorted(versions, reverse=True)), -1)

    def _versions_for(self, version: int) -> list[int]:
        """List committed versions from ``version`` back to the nearest snapshot, inclusive."""
        versions = []
        for candidate in filter(self._is_complete, range(version, -1, -1)):
            versions.append(candidate)
            if candidate % SNAPSHOT_EVERY == 0:
                break
        return versions

    def _read_versions(self, versions: list[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if versions:
            return reader.parquet(
                *(storage.escape_glob(self._folder(version)) for version in versions)
            )
        return self.spark.createDataFrame([], schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_row = max_by(struct(*value_columns), struct(*self.newest_by, "_version"))
        deduplicated_df = rows.groupBy(*self.keys).agg(latest_row.alias("_row"))
        return deduplicated_df.select(*self.keys, "_row.*").select(*self.schema.names)
