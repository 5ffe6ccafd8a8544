"""Corpus preprocessing stages. Each takes a Spark session, documents and the corpus folder.

All stages except ``pack_documents`` return the same columns as their input. Null text is treated
as empty and stays null; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from mienframe.functions.expressions import evaluate_once, unique_column_name
from mienframe.llm import near_duplicates, pii, queries
from mienframe.llm.decontamination import drop_contaminated
from mienframe.llm.tables import read_table
from mienframe.operators.sizing import repartition_small_scan


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity model on the folder's labels and drop rows that score 0.5 or higher."""
    model = queries.train_toxicity_model(spark, folder)
    score_col = unique_column_name(docs, "score")
    scored_df = repartition_small_scan(docs, "doc_id").withColumn(
        score_col, evaluate_once(model.judge("text").score)
    )
    return scored_df.filter(col(score_col) < 0.5).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows that contain a passage from the folder's benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No rows are dropped."""
    model = queries.personal_data_model(spark)
    spans_col = unique_column_name(docs, "spans")
    spans_df = docs.withColumn(spans_col, evaluate_once(model.find("text")))
    redacted_df = spans_df.withColumn("text", pii.redact("text", spans_col))
    if "n_chars" in docs.columns:
        length = when(size(spans_col) > 0, F.length("text")).otherwise(col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", length)
    return redacted_df.drop(spans_col)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document piece with its ``ids`` and position in a 2,048-token sequence."""
    return queries.build_packed_pieces(docs)
