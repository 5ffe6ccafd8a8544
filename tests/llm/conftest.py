import os

import pytest

from mienframe.llm.queries import DEFAULT_TOKENIZER
from mienframe.operators.sizing import create_local_dataframe
from tests.llm.plain import generate_text

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key n score leaks _leaks _key _spans spans first digest length offset value".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory for (id, text) pairs that adds potentially conflicting columns."""

    def create_documents_df(rows):
        extra_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
        full_rows = [(*row, "kept", *CONFLICTING_COLUMNS) for row in rows]
        return create_local_dataframe(
            spark, full_rows, f"doc_id bigint, text string, `a.b` string, {extra_ddl}"
        ).coalesce(3)

    return create_documents_df


@pytest.fixture(scope="session")
def odd_rows():
    """Return null, empty, wordless, non-ASCII and very long texts, a duplicate and a null id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t.!\0"),
        (4, "x"),
        (5, "İstanbul ẞ 😀 日本語の文 é"),
        (6, generate_text("long", 120_000)),
        (7, "z" * 300_000),
        (-8, generate_text("repeated", 40)),
        (-8, generate_text("repeated", 40)),
        (None, generate_text("nameless", 40)),
        (2**62 + 1, generate_text("far", 40)),
    ]


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
