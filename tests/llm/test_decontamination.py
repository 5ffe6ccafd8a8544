"""Test the q-gram filter against brute-force edit distance and leak detection on synthetic text."""

import random

import numpy as np
import pytest

from mienframe.llm import qgrams
from mienframe.llm.arrays import group_offsets
from mienframe.llm.decontamination import drop_contaminated, with_leaks
from mienframe.operators.sizing import create_local_dataframe
from tests.llm import plain
from tests.llm.plain import generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def apply_char_edits(text, n_edits, rng, alphabet="abc"):
    characters = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(characters))
        characters[pos : pos + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return "".join(characters)


def concat_with_offsets(texts):
    return np.array(list("".join(texts).encode()), np.uint32), group_offsets(
        list(map(len, texts))
    )


@pytest.mark.parametrize(
    ("q", "error_rate", "max_hits"), [(3, 0.2, 50), (5, 0.1, 10**6), (8, 0, 9)]
)
def test_qgram_filter_has_no_false_negatives(monkeypatch, q, error_rate, max_hits):
    monkeypatch.setattr(qgrams, "_MAX_HITS", max_hits)
    rng = random.Random(q)

    def random_text(min_length, max_length):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    patterns = [random_text(8, 40) for _ in range(8)] + ["a" * 20]
    variants = (apply_char_edits(rng.choice(patterns), n % 7, rng) for n in range(90))
    texts = [
        random_text(0, n % 3 * 15) + variant + random_text(0, n % 2 * 9)
        for n, variant in enumerate(variants)
    ]
    texts += ["", patterns[0][:5], patterns[0][5:], "a" * 200]
    characters, offsets = concat_with_offsets(patterns)
    index = qgrams.QGramIndex(characters, offsets[:-1], np.diff(offsets), q, error_rate)

    actual = {
        (text, pattern): edits
        for text, pattern, edits, *_ in index.search(*concat_with_offsets(texts))[::-1]
    }
    assert actual == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (edits := plain.substring_edit_distance(pattern, text)) <= index.budgets[p]
    }


@pytest.mark.parametrize(
    ("q", "error_rate", "batch"), [(3, 0.2, 7), (4, 0.1, 10**6), (8, 0, 9)]
)
def test_finds_partial_matches_at_any_offset_and_length(
    monkeypatch, q, error_rate, batch
):
    monkeypatch.setattr(qgrams, "_MAX_HITS", batch)
    monkeypatch.setattr(qgrams, "_REGION_GRAMS", batch)
    rng = random.Random(q)

    def random_text(length):
        return "".join(rng.choices("abc", k=length))

    # The patterns and their corrupted excerpts are synthetic test data.
    patterns = [random_text(32), random_text(20)]
    excerpts = (
        patterns[n % 2][rng.randrange(9) :][: rng.randint(9, 32)] for n in range(40)
    )
    texts = [
        random_text(n % 3) + apply_char_edits(excerpt, n % 5, rng)
        for n, excerpt in enumerate(excerpts)
    ]
    characters, offsets = concat_with_offsets(patterns)
    index = qgrams.QGramIndex(
        characters, offsets[:-1], np.diff(offsets), q, error_rate, 12
    )

    def get_distances_within_budget(pattern, text):
        return [
            edits
            for start in range(len(pattern))
            for end in range(start + 12, len(pattern) + 1)
            if (edits := plain.substring_edit_distance(pattern[start:end], text))
            <= (end - start) * error_rate
        ]

    assert {
        (t, p): edits
        for t, p, edits, *_ in index.search(*concat_with_offsets(texts))[::-1]
    } == {
        (t, p): min(distances)
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (distances := get_distances_within_budget(pattern, text))
    }


def test_drops_documents_with_benchmark_excerpts_from_any_offset(spark, documents):
    # The benchmark item and its corrupted excerpts are synthetic test data.
    item, contaminated = " ".join(plain.words(generate_text("item", 50))), []
    for start in range(len(item) - 101):
        excerpt = item[start : start + 100]
        # These adjacent edits exceed the budget of any 60-character window, but not of all 100.
        contaminated += [excerpt, f"{excerpt[:45]}{'x' * 10}{excerpt[55:]}"]
    contaminated += [item[start : start + 60] for start in range(len(item) - 59)]
    too_short = [item[start : start + 45] for start in range(len(item) - 44)]
    docs_df = documents(
        enumerate(f"xxxx xxxx {text} xxxx xxxx" for text in too_short + contaminated)
    )
    clean_df = drop_contaminated(
        docs_df, create_local_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(
        range(len(too_short))
    )


@pytest.mark.parametrize("block_chars", [400, 1 << 20])
def test_detects_exact_edited_and_partial_leaks(spark, documents, block_chars):
    items = {n: generate_text(f"item {n}", 60).rstrip(".,") for n in range(4)}
    benchmark_rows = [
        *items.items(),
        (0, items[0]),
        (7, None),
        (8, "Ba de."),
        (None, "?"),
    ]
    texts = [
        f"😀 {generate_text(0, 80_000)} {items[0]}",
        f"{generate_text(1, 50)}\n{items[1].upper().replace(' ', ' -- ')} {items[3]} {generate_text(2, 50)}",
        apply_char_edits(items[2], 25, random.Random(0)),
        f"{generate_text(3, 50)} {items[3][70:240]} {generate_text(4, 50)}",
        f"Ba de. {generate_text(5, 500)} {items[3][:50]}",
    ]
    benchmark_df = create_local_dataframe(spark, benchmark_rows, ITEMS_SCHEMA)
    result_df = with_leaks(
        documents(enumerate(texts)), benchmark_df, block_chars=block_chars
    ).orderBy("doc_id")
    leaks = [row.leaks for row in result_df.collect()]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [0],
        [1, 3],
        [2],
        [3],
        [],
    ]
    assert (texts[0][leaks[0][0].start : leaks[0][0].end], leaks[0][0].edits) == (
        items[0],
        0,
    )
