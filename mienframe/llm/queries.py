"""Predefined queries, each of which applies one operator to a full table in a corpus folder."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from mienframe import storage
from mienframe.functions.expressions import evaluate_once
from mienframe.llm import main_text, pii, quality, toxicity, warc
from mienframe.llm.decontamination import with_leaks
from mienframe.llm.html_examples import generate_synthetic_pages
from mienframe.llm.licenses import scan_licenses
from mienframe.llm.near_duplicates import cluster_duplicates
from mienframe.llm.packing import pack_pieces, pack_with_ids
from mienframe.llm.pii_examples import generate_synthetic_examples
from mienframe.llm.tables import read_table
from mienframe.llm.tokenizing import tokenize_documents
from mienframe.operators.sizing import repartition_small_scan

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read the archives back to audit them."""
    output_path = output or storage.create_scratch_folder(spark, "archives")
    records_df = warc.read_archives(
        warc.write_archives(read_table(spark, folder, "pages"), output_path)
    )
    fields = col("fields")
    revisit_size = when(
        col("record_type") == "revisit", col("http_fields")["content-length"]
    )
    return records_df.select(
        warc.parse_page_id("record_id").alias("page_id"),
        coalesce(revisit_size.cast("bigint"), length("payload")).alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
        "url",
        "error",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.fit_from_documents(
        read_table(spark, folder, "documents"), labels_df
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and toxic spans for each document."""
    prediction = train_toxicity_model(spark, folder).judge("text").alias("verdict")
    scored_df = _read_documents(spark, folder).select("doc_id", prediction)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        "verdict.toxic_words",
        "verdict.spans",
    )


@lru_cache(maxsize=1)
def personal_data_model(spark: SparkSession) -> pii.PiiModel:
    """Return a cached PII model trained on the built-in synthetic examples."""
    return pii.fit(generate_synthetic_examples(spark))


def detect_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    spans = evaluate_once(personal_data_model(spark).find("text")).alias("found")
    certain_spans = F.filter("found", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    spans_df = read_table(spark, folder, "documents").select("doc_id", spans)
    return spans_df.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(pii.format_spans(certain_spans), 256).alias("base_sha256"),
        pii.format_spans("found").alias("spans"),
    )


def _pieces(docs: DataFrame, tokenizer_file: str | None) -> DataFrame:
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return tokenize_documents(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("ids")
    )


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum instead of its token ids.

    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    return pack_pieces(_pieces(docs, tokenizer_file).drop("ids"))


def build_packed_pieces(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the rows of :func:`build_packing_plan` with their token ``ids`` included."""
    return pack_with_ids(_pieces(docs, tokenizer_file))


def build_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of at most 2,048 tokens."""
    return build_packing_plan(_read_documents(spark, folder))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    tree = main_text.fit(
        main_text.build_training_blocks(generate_synthetic_pages(spark))
    )
    pages_df = repartition_small_scan(read_table(spark, folder, "pages"), "page_id")
    texts_df = pages_df.select(
        "page_id", "url", main_text.extract_main_text("html", tree).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters_df = cluster_duplicates(_read_documents(spark, folder))
    return clusters_df.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's probability of being high-quality prose using weak supervision."""
    docs = _read_documents(spark, folder)
    scored_df = docs.select("doc_id", quality.fit(docs).score("text").alias("score"))
    return scored_df.withColumn("keep", col("score") >= 0.5)


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document, both by exact phrase alone and with template matching."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the locations of any benchmark passages."""
    leaks_df = with_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).alias("n_items"),
        "leaks",
    )
