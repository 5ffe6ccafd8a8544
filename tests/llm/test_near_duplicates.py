"""Test signature collision rates, connected components and near-duplicate clustering."""

import random
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql.functions import col, lit

from mienframe.llm import near_duplicates
from mienframe.llm.arrays import mix64
from mienframe.llm.components import connected_components
from mienframe.llm.darts import dart_signatures
from mienframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
)
from mienframe.operators.sizing import create_local_dataframe
from tests.llm import plain
from tests.llm.plain import generate_text


def apply_word_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"new{seed}x{edit}"])
    return " ".join(words)


def compute_signatures(weights, size):
    row_indices, elements = np.nonzero(weights)
    hashes = mix64(elements.astype(np.uint64))
    return dart_signatures(
        hashes, weights[row_indices, elements], row_indices, len(weights), size
    )


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 1), (40, 0.01), (40, 300), (20_000, 3)]
)
def test_signature_collision_rate_matches_weighted_jaccard(n_elements, scale):
    weights = np.random.default_rng(0).exponential(scale, (2, n_elements))
    weights[0, ::3] = 0
    signature_a, signature_b = compute_signatures(weights, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.025)
    assert_array_equal(compute_signatures(weights[:1], 4000)[0], signature_a)


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 600)), (7000, 7000)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ] * 2
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint").coalesce(2)
    ).collect()
    roots = plain.components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_shared_passage_alone_produces_no_candidate_pairs(spark):
    rows = [
        (n, f"{generate_text('passage', 100)} {generate_text(n, 25)}")
        for n in range(300)
    ]
    texts_df = create_local_dataframe(spark, rows, "id bigint, text string").coalesce(2)
    singletons_df = texts_df.withColumns({"family": col("id"), "company": lit(0)})
    assert near_duplicates._generate_candidate_pairs(
        singletons_df, SimilarityConfig()
    ).isEmpty()


def test_avoids_all_pairs_comparison_when_original_is_missing(documents, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    words = generate_text("absent", 150).split()

    def make_near_duplicate(n):
        edit_positions = random.Random(n).sample(range(5, 145, 7), 2)
        return " ".join(
            f"new{n}" if i in edit_positions else word for i, word in enumerate(words)
        )

    clusters_df = cluster_duplicates(
        documents((n, make_near_duplicate(n)) for n in range(1500))
    )
    assert {row.class_id for row in clusters_df.collect()} == {0}
    assert sum(pair_counts) < 20 * 1500


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(14)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:size]) for size in (14, 12, 11)
    )
    assert SimilarityConfig().are_linked(
        [full_text] * 2, [at_threshold, below_threshold]
    ).to_pylist() == [True, False]


def test_deduplication_handles_edge_case_rows(documents, odd_rows):
    docs_df = documents([*odd_rows, (30, "X!"), (None, "x")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    id_counts = Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    )
    assert id_counts == Counter([1, 3, 4, 5, 6, 7, -8, None, None, 2**62 + 1])


def test_empty_input_produces_no_clusters(documents):
    assert cluster_duplicates(documents([])).collect() == []
