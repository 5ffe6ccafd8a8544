"""Test the containment join against brute force and license detection on synthetic text."""

import random

import pytest

from mienframe.llm.containment import containment_join
from mienframe.llm.licenses import PHRASES, scan_licenses
from mienframe.operators.sizing import create_local_dataframe
from tests.llm import plain


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def sample_tokens(size_limit):
        return set(rng.choices(range(25), range(1, 26), k=rng.randrange(size_limit)))

    templates = [sample_tokens(14) for _ in range(30)] + [set(range(25))]
    blocks = [sample_tokens(40) for _ in range(400)]
    blocks_df = create_local_dataframe(
        spark, enumerate(map(list, blocks)), "block int, tokens array<int>"
    )
    matches_df = containment_join(blocks_df, templates, threshold).select(
        "block", "template", "containment"
    )
    assert sorted(matches_df.collect()) == [
        (b, t, len(block & template) / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
        if template and len(block & template) / len(template) >= threshold
    ]


def test_phrases_and_word_counts_match_reference(documents, odd_rows):
    fragments = [
        "MIT",
        "mit ",
        "License ",
        "apache\n",
        "general public ",
        "-",
        "_",
        "é",
        "\xa0",
        "K",
        " ",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 25))) for n in range(100, 1500)
    ] + odd_rows
    actual = (
        scan_licenses(documents(rows)).select("doc_id", "n_words", "phrases").collect()
    )
    expected = [
        (n, len(plain.tokenize_ascii(t)), plain.find_phrase_positions(t, PHRASES))
        for n, t in rows
    ]
    assert sorted(actual, key=lambda row: row[0] or 0) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert scan_licenses(documents([])).collect() == []


def test_detects_wrapped_or_reworded_notices_but_not_scattered_words(documents):
    wrapped_notice = """Redistribution and use in source and binary form, with or without
     * modification, are permitted provided that the following
     * conditions are met"""
    expected = {
        f"😀 Intro.\n/* {wrapped_notice}: */\n\n{plain.generate_text(0, 50_000)}": [
            "bsd"
        ],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0.\nAll rights reserved": [
            "all-rights-reserved",
            "cc-by",
        ],
        "Licensed under the Apache License, Version 2.0, or the MIT license.": [
            "apache",
            "mit",
        ],
        "All is well.\nKnow your rights.\nThe table is reserved.": [],
    }
    actual = scan_licenses(documents(enumerate(expected))).orderBy("doc_id").collect()
    assert [row.labels for row in actual] == list(expected.values())
    assert [round(row.score, 2) for row in actual] == [0.95, 1, 1, 1, 0]
    (notice,) = actual[0].notices
    assert next(iter(expected))[notice.start : notice.end] == wrapped_notice
