"""Test CRF marginals against brute-force enumeration and classifier accuracy on held-out data.

The insults are invented words.
"""

import random
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from mienframe.llm import crf, queries, toxicity
from mienframe.llm.tables import read_table
from mienframe.operators.sizing import create_local_dataframe
from tests.llm.plain import generate_text

INSULTS = ["zorkwit", "Glumpfh", "kräxel"]
LABELS_SCHEMA = "doc_id bigint, toxic int, text string"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark, documents):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 80))
        for n in range(300)
    ]
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} harmless {n}") for n in range(300, 1000, 5)
    ]
    labels = [(n, int(n % 5 == 0), "") for n, _ in rows + near_duplicates]
    edge_case_labels = [(None, 1, ""), (1, None, ""), (9999, 1, ""), labels[0]]
    docs_df = documents([*rows, *near_duplicates, rows[0], (None, "x"), (2000, None)])
    return toxicity.fit_from_documents(
        docs_df, create_local_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    rng, expected = np.random.default_rng(0), []
    chains = [rng.normal(0, 2, size) for size in rng.integers(1, 9, 60)]
    for scores in chains:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        pairs = np.pad(tags[:, :-1] * tags[:, 1:], [(0, 0), (0, 1)])
        weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
        expected.append(np.array([weights @ tags, weights @ pairs]) / weights.sum())
    has_previous = np.concatenate([np.arange(len(scores)) > 0 for scores in chains])
    actual = crf.forward_backward(np.concatenate(chains), has_previous, coupling)
    assert_allclose(actual, np.hstack(expected))


def test_classifies_held_out_documents(model, documents):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else f"{generate_text(n, 80)} harmless")
        for n in range(5000, 5100)
    ]
    scores = documents(rows).select("doc_id", model.judge("text").score).collect()
    assert all((score >= 0.5) == n % 2 for n, score in scores)


def test_spans_use_code_point_offsets_in_long_text(model, documents):
    text = f"😀 İ KRÄXEL, {generate_text(1, 100_000)} zorkwit glumpfh"
    predictions_df = (
        documents([(1, "zorkwit"), (2, text)]).coalesce(1).select(model.judge("text"))
    )
    short_text_spans, long_text_spans = (
        prediction.spans for (prediction,) in predictions_df.collect()
    )
    assert [span[:2] for span in short_text_spans] == [(0, 7)]
    assert [text[span.start : span.end] for span in long_text_spans] == [
        "KRÄXEL",
        "zorkwit glumpfh",
    ]


def test_edge_case_texts_are_non_toxic(model, documents, odd_rows):
    predictions = documents(odd_rows).select(model.judge("text")).collect()
    assert [
        (0 <= prediction.score < 0.5, prediction.spans) for (prediction,) in predictions
    ] == [(True, [])] * len(odd_rows)
    assert documents([]).select(model.judge("text")).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1, ""), (2, 1, "")], [(1, 0, "")]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, documents, labels):
    docs_df = documents([(1, generate_toxic_text(1)), (2, None)])
    model = toxicity.fit_from_documents(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert docs_df.filter(model.judge("text").score < 0.5).count() == 2


def test_fit_from_tokens_flags_toxic_bigram_but_not_its_unigrams(spark, documents):
    def make_tagged_sentence(seed, *phrase):
        prefix = generate_text(seed, 5).split()
        suffix = generate_text(-seed, 5).split()
        return [*prefix, *phrase, None, *suffix], [0] * 5 + [len(phrase) - 1] * len(
            phrase
        )

    phrases = [("rotten", "turnip"), ("rotten",), ("turnip",), ("rotten",), ("turnip",)]
    rows = [make_tagged_sentence(n, *phrases[n % 5]) for n in range(500)] + [
        (None, None)
    ]
    model = toxicity.fit_from_tokens(
        create_local_dataframe(spark, rows, "tokens array<string>, tags array<int>")
    )
    text = "ba rotten de turnip fi rotten turnip go"
    (prediction,) = documents([(1, text)]).select(model.judge("text")).first()
    assert [text[span.start : span.end] for span in prediction.spans] == [
        "rotten turnip"
    ]


def test_recall_and_false_positive_rate_on_held_out_split(spark, sample_project):
    scores_df = queries.score_toxicity(spark, sample_project).filter("held_out")
    rows = scores_df.join(
        read_table(spark, sample_project, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.5
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03
