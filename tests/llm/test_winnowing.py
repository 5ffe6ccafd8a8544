"""Test winnowing against a sliding-window reference and verify its guarantee threshold."""

import random

import pytest
from pyspark.sql.functions import lit, split, transform, xxhash64

from mienframe.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    jaccard_similarity,
    shared_positions,
)
from mienframe.operators.sizing import create_local_dataframe
from tests.llm.plain import generate_text
from tests.support.compare import get_physical_plan


def compute_rolling_hashes(token_hashes, k):
    """Hash each k-gram with Buzhash: rotate, XOR in the new token and XOR out the oldest."""

    def rotate_left(value, n):
        return (value << n | value >> (64 - n)) % 2**64

    unsigned = [value % 2**64 for value in token_hashes]
    state = 0
    hashes = []
    for i, value in enumerate(unsigned + [0] * (k - len(unsigned))):
        state = (
            rotate_left(state, 1)
            ^ value
            ^ (rotate_left(unsigned[i - k], k) if i >= k else 0)
        )
        hashes.append(state - (state >> 63 << 64))
    return hashes[k - 1 :]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 7), (5, 4), (11, 3)])
def test_selects_rightmost_minimum_per_window(documents, k, window):
    rng = random.Random(k)
    texts = ["".join(rng.choices("ab", k=n)) for n in range(1, 80)] + ["a" * 30]
    token_hashes_col = transform(split("text", ""), lambda token: xxhash64(token))
    fingerprint_col = Winnowing(k, window, CHARACTER_PATTERN).fingerprint("text")
    for token_hashes, actual in (
        documents(enumerate(texts)).select(token_hashes_col, fingerprint_col).collect()
    ):
        kgram_hashes = compute_rolling_hashes(token_hashes, k)
        windows = [
            range(len(kgram_hashes))[i : i + window]
            for i in range(max(len(kgram_hashes) - window, 0) + 1)
        ]
        selected = sorted(
            {
                min(reversed(positions), key=kgram_hashes.__getitem__)
                for positions in windows
            }
        )
        assert actual == (selected, [kgram_hashes[i] for i in selected])


def test_detects_shared_passage_at_guarantee_threshold(spark):
    winnowing = Winnowing()

    def make_text_pair(seed, length):
        passage = generate_text(seed, length)
        return (
            seed % 9,
            length,
            f"{'left ' * (seed % 9)}{passage} x y z",
            f"{passage.upper()} right",
        )

    rows = [
        make_text_pair(n, length)
        for n in range(150)
        for length in (winnowing.k - 1, winnowing.guarantee)
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "start int, length int, one string, other string"
    )
    positions_col = shared_positions(
        winnowing.fingerprint("one"), winnowing.fingerprint("other")
    )
    for start, length, positions in (
        pairs_df.coalesce(2).select("start", "length", positions_col).collect()
    ):
        assert bool(positions) == (length == winnowing.guarantee)
        assert all(
            start <= position <= start + length - winnowing.k for position in positions
        )


def test_jaccard_similarity_handles_edge_case_texts(documents, odd_rows):
    winnowing = Winnowing()
    fingerprints_df = documents(odd_rows).select(
        "doc_id", winnowing.fingerprint("text").alias("print")
    )
    empty_fingerprint = winnowing.fingerprint(lit(""))
    similarity_df = fingerprints_df.select(
        "doc_id",
        jaccard_similarity("print", "print"),
        jaccard_similarity("print", empty_fingerprint),
    )
    assert similarity_df.collect() == [(n, 1, float(not text)) for n, text in odd_rows]
    assert not any(
        name in get_physical_plan(similarity_df)
        for name in ("Python", "Arrow", "Exchange")
    )
    assert documents([]).select(winnowing.fingerprint("text")).collect() == []
