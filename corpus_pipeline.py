"""Preprocess raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. The corpus folder contains
the tables described in ``mienframe.llm.tables``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mienframe import storage
from mienframe.llm import stages
from mienframe.llm.tables import read_table
from mienframe.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack_documents),
]


def run(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir`` and return the final DataFrame.

    Each result is written as Parquet to ``<output_dir>/<stage>`` and read back for the next stage.
    ``output_dir`` defaults to a shared scratch directory that exists until the application ends.
    """
    output_dir = output_dir or storage.create_scratch_folder(spark, "corpus")
    docs_df = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs_df = storage.write_table(
            stage(spark, docs_df, corpus_dir), f"{output_dir}/{name}"
        )
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
