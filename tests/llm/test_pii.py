"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit, size

from mienframe.llm import pii
from mienframe.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.support.compare import get_physical_plan


@pytest.fixture(scope="module")
def spans(spark):
    return pii.fit(generate_synthetic_examples(spark)).find("text").alias("found")


def test_spans_marked_certain_match_reference_regexes(spans, documents):
    fragments = [
        *"0123456789 .-+@()aZ_é😀\n",
        "255",
        "256",
        ".1",
        "a@b.c",
        "4111111111111111",
        "+49 30 ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "000000000000000000000255.0.0.0",
    ]
    for text, detected in documents(enumerate(texts)).select("text", spans).collect():
        assert [span[:3] for span in detected if span.certain] == plain.find_pii_spans(
            text
        ), text


def test_prefilters_do_not_drop_candidate_spans(documents, monkeypatch):
    # The email addresses are synthetic test data.
    at_variants = [" at ", " At ", " AT ", "[at]", " [At] ", "(aT) ", " (AT]"]
    dot_variants = [".", " dot ", " Dot ", "[dot]", " [Dot] ", "(DOT) ", " (dOt]"]
    texts = list(
        map(
            "".join,
            product(
                ["john"], at_variants, ["example", "Ex-1"], dot_variants, ["com", "ORG"]
            ),
        )
    )
    docs_df = documents(enumerate(texts))
    prefiltered = dict(
        docs_df.select("text", pii.find_candidate_spans("text")).collect()
    )
    monkeypatch.setattr(
        pii, "_SIGNS", dict.fromkeys(pii._SIGNS, lambda text: lit(True))
    )
    assert prefiltered == dict(
        docs_df.select("text", pii.find_candidate_spans("text")).collect()
    )
    assert all(
        ("email", 0, len(text)) in [span[:3] for span in prefiltered[text]]
        for text in texts
    )


def test_model_generalizes_to_unseen_sentences(spark, spans):
    rows = (
        generate_synthetic_examples(spark, 1000, seed=1)
        .select("spans", spans)
        .collect()
    )
    expected, actual = (
        {(n, *s[:3]) for n, row in enumerate(rows) for s in row[col_index]}
        for col_index in (0, 1)
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_redaction_depends_on_context(spans, documents):
    hex_string = "9f14a7029c8514dfe98aba92898d323168e199da"
    expected = {
        "😀 jo@mail.example.com, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "ring +1 (212) 555-0142 or (212) 555-0143": "ring [PHONE] or [PHONE]",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "card number: 4111 1111 1111 1112": "card number: [CARD]",
        "+1 (212) 555-0142 4111111111111111 5555555555554444": "[PHONE] [CARD] [CARD]",
        "SSN 123-45-6789": "SSN [SSN]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        f'token = "{hex_string}"': 'token = "[SECRET]"',
        "+378282246310005": "[PHONE]",
    }
    non_pii = [
        "order 4111111111111112",
        f"commit {hex_string}",
        "on 2026-03-01 at 12:30:45",
        "",
        None,
    ]
    expected |= {text: text for text in non_pii}
    spans_df = documents(enumerate(expected)).select("text", spans)
    redacted_df = spans_df.select("text", pii.redact("text", "found"))
    assert dict(redacted_df.collect()) == expected
    assert not any(
        name in get_physical_plan(redacted_df)
        for name in ("Python", "Arrow", "Exchange")
    )


def test_handles_long_repetitive_texts_and_many_spans(spans, documents, odd_rows):
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @ dot ",
        "a@" + "b." * 100_000 + "c",
    ]
    rows = [*odd_rows, *enumerate(long_texts, 10), (20, "é 1.2.3.4 " * 10_000)]
    spans_df = documents(rows).select("doc_id", "text", spans)
    actual = spans_df.select(
        "doc_id", size("found"), pii.redact("text", "found")
    ).collect()
    expected_redactions = {13: (1, "[EMAIL]"), 20: (10_000, "é [IP] " * 10_000)}
    assert actual == [(n, *expected_redactions.get(n, (0, text))) for n, text in rows]
    assert documents([]).select(spans).collect() == []


def test_empty_training_set_keeps_only_spans_marked_certain(spark, documents):
    model = pii.fit(generate_synthetic_examples(spark, 0))
    spans_df = documents([(1, "phone: 555-0142, a@b.c")]).select(
        pii.format_spans(model.find("text"))
    )
    assert spans_df.first()[0] == "email:17:22"
