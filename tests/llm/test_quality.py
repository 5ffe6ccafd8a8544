"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import numpy as np
from numpy.testing import assert_allclose
from pyspark.sql.functions import struct

from mienframe.llm import quality, queries
from mienframe.llm.tables import read_table
from mienframe.llm.weak_labels import LabelModel
from mienframe.operators.sizing import create_local_dataframe
from tests.llm.plain import generate_text, words


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.8, 0.7, 0.55, 0.3]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    rows = np.where(rng.random(votes.shape) < 0.7, votes, None).tolist()
    votes_df = create_local_dataframe(spark, rows, "a int, b int, c int, d int, e int")
    model = LabelModel.fit(votes_df)
    assert_allclose(
        [model.good_share, *model.accuracies.values()], [0.7, *accuracies], atol=0.02
    )
    posteriors = np.array(votes_df.select(model.posterior(struct("*"))).collect())
    assert (
        posteriors[true_labels > 0].mean() > 0.85
        and posteriors[true_labels < 0].mean() < 0.35
    )


def generate_low_quality_text(seed):
    """Generate text degraded by symbols, repetition or all caps."""
    tokens = words(generate_text(seed, 60))
    return [
        " ~~ ".join(tokens),
        " ".join(tokens[:3] * 30),
        "!!! ".join(tokens).upper(),
    ][seed % 3]


def test_scores_unseen_low_quality_text_and_edge_cases(documents, odd_rows):
    def generate_rows(doc_ids):
        return [
            (n, generate_low_quality_text(n) if n % 5 == 0 else generate_text(n, 60))
            for n in doc_ids
        ]

    model = quality.fit(documents(generate_rows(range(400)) + odd_rows))
    scores = (
        documents(generate_rows(range(1000, 1100)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert all((score < 0.5) == (n % 5 == 0) for n, score in scores)
    edge_scores = dict(
        documents(odd_rows).select("doc_id", model.score("text")).collect()
    )
    assert (
        edge_scores[1] == edge_scores[2] == edge_scores[3] == 0
        and min(edge_scores[6], edge_scores[-8], edge_scores[None]) > 0.5
    )


def test_empty_training_set_yields_neutral_score(documents):
    model = quality.fit(documents([]))
    assert documents([(1, "Some text.")]).select(model.score("text")).first()[0] == 0.5


def test_quality_filter_agrees_with_sample_labels(spark, sample_project):
    labels_df = read_table(spark, sample_project, "labels")
    rows = (
        queries.score_quality(spark, sample_project).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.keep for row in rows if row.quality]) >= 0.99
    assert np.mean([row.keep for row in rows if not row.quality]) <= 0.1
