"""Validate raw text once so that downstream jobs can read typed samples.

Valid and invalid rows are written to separate partitions in a single pass and a single commit.
This avoids caching or decoding twice, and keeps the tables consistent if a job is interrupted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from mienframe.operators import deliveries
from mienframe.operators.validation import validate_rows
from mienframe.sources.csv_records import read_csv_folder
from mienframe.storage import write_table


class IngestResult(NamedTuple):
    """Valid and quarantined rows. Every input row is in exactly one of the two tables."""

    samples: DataFrame
    quarantine: DataFrame


class Loaded(NamedTuple):
    """Loaded records, records quarantined for invalid pixels, and files rejected entirely."""

    samples: DataFrame
    quarantine: DataFrame
    refused_files: DataFrame

    @classmethod
    def of(cls, routed_df: DataFrame) -> Loaded:
        """Split the output of :func:`route_records` into its three tables."""
        rejected_df = _table(routed_df, "refused_files")
        return cls(
            _table(routed_df, "samples").drop("file_status", "pixels"),
            _table(routed_df, "quarantine").drop("file_status", "image"),
            rejected_df.drop("side", "record_no", "label", "pixels", "image"),
        )


def _table(routed_df: DataFrame, name: str) -> DataFrame:
    return routed_df.filter(col("table") == name).drop("table")


def _write_tables(routed_df: DataFrame, output_dir: str) -> DataFrame:
    return write_table(routed_df, f"{output_dir}/tables", "table")


def ingest_faces(df: DataFrame, output_dir: str) -> IngestResult:
    """Write valid rows with ``label`` and ``image``; quarantine others as is with a ``status``."""
    is_valid = col("status") == "ok"
    routed_df = validate_rows(df).withColumns(
        {
            "table": when(is_valid, "samples").otherwise("quarantine"),
            "image": when(is_valid, col("image")),
            "pixels": when(~is_valid, col("pixels")),
        }
    )
    stored_df = _write_tables(routed_df, output_dir)
    return IngestResult(
        _table(stored_df, "samples").drop("pixels", "status"),
        _table(stored_df, "quarantine").drop("label", "image"),
    )


def route_records(loaded_df: DataFrame) -> DataFrame:
    """Add the destination ``table`` to each row from ``load_files`` or ``load_records``."""
    table = (
        when(col("file_status") != "ok", "refused_files")
        .when(isnull("image"), "quarantine")
        .otherwise("samples")
    )
    return loaded_df.withColumn("table", table)


def load_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    side: int | None = None,
    rgb: bool = True,
) -> Loaded:
    """Load a directory of CSV files of any dialect and size into one sample table.

    ``side`` overrides the side length inferred from each file's first record. ``rgb=False`` keeps
    images in greyscale, which is a third of the size and also accepted by the models.
    """
    small_files, large_files = read_csv_folder(spark, input_dir)
    loaded_df = deliveries.load_files(small_files, side, rgb)
    if large_files is not None:
        loaded_df = loaded_df.unionByName(
            deliveries.load_records(*large_files, side, rgb)
        )
    return Loaded.of(_write_tables(route_records(loaded_df), output_dir))


def read_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every cell in a directory of CSV files as a string, regardless of dialect or schema."""
    small_files, large_files = read_csv_folder(spark, input_dir)
    records_df = deliveries.explode_records(small_files)
    if large_files is not None:
        records_df = records_df.unionByName(large_files.records)
    return deliveries.explode_cells(records_df)
