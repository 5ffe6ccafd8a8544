"""Test the corpus pipeline on synthetic data with injected toxicity, duplicates, leaks and PII."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mienframe.llm import packing, queries, stages
from mienframe.llm.tables import read_table
from mienframe.operators.sizing import create_local_dataframe
from mienframe.sources.tables import table_path
from tests.llm.plain import generate_text
from tests.llm.test_toxicity import generate_toxic_text

CLEAN_DOCS = {n: generate_text(n, 80) for n in range(100, 300)}
TOXIC_DOCS = {n: generate_toxic_text(n) for n in range(300, 350)}
INJECTED_DOCS = {
    400: generate_toxic_text("unlabelled"),
    401: CLEAN_DOCS[100],
    402: f"{CLEAN_DOCS[101]} The end.",
    403: f"{generate_text(403, 80)} {generate_text('item', 30)}",
    404: f"{generate_text(404, 80)} jo@example.com",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, documents, odd_rows):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = documents([*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *odd_rows])
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": docs_df.selectExpr("bigint(length(text)) AS n_chars", "*"),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, generate_text("item", 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return corpus_dir


def test_each_stage_changes_only_expected_rows(spark, corpus, folder, odd_rows):
    plan_df = corpus_pipeline.run(spark, corpus, folder)
    docs_df = read_table(spark, corpus, "documents")
    removed_by_stage = {
        "toxicity": {*TOXIC_DOCS, 400},
        "near_dedup": {2, 401, 402},
        "decontamination": {403},
    }
    expected = set(docs_df.collect())
    for stage_name, removed_ids in removed_by_stage.items():
        result_df = spark.read.parquet(f"{folder}/{stage_name}")
        expected = {row for row in expected if row.doc_id not in removed_ids}
        assert (result_df.dtypes, set(result_df.collect())) == (
            docs_df.dtypes,
            expected,
        )

    redacted_df = spark.read.parquet(f"{folder}/pii")
    text = f"{generate_text(404, 80)} [EMAIL]"
    assert (redacted_df.dtypes, redacted_df.count()) == (docs_df.dtypes, len(expected))
    assert [row[:3] for row in set(redacted_df.collect()) - expected] == [
        (len(text), 404, text)
    ]
    assert {row.doc_id for row in plan_df.collect()} == {row.doc_id for row in expected}


def test_packing_stage_preserves_all_tokens(
    spark, corpus, documents, odd_rows, tokenizer_file
):
    rows = [
        *odd_rows,
        (4, generate_text("same id", 30)),
        (None, generate_text("no id either", 20)),
    ]
    packed_df = stages.pack_documents(spark, documents(rows), corpus)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
    actual = [
        (doc_id, ids.tolist())
        for _, tokens, doc_ids, offsets in packing.assemble_sequences(
            packed_df
        ).collect()
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(tokens, "<u4"), offsets[1:])
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    plan_df = queries.build_packing_plan(documents(rows))
    assert set(packed_df.drop("ids").collect()) == set(plan_df.collect())


def test_each_stage_handles_empty_input(spark, corpus):
    empty_df = read_table(spark, corpus, "documents").filter("doc_id = 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus).collect() == []
