"""Small made-up documents with odd rows, shared by the text-operator tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key long, tokens string, position double, id long, row string, line string"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def as_rows(documents):
    """(doc_id, text, source) with clashing extra columns filled in."""
    return [(i, t, None, s, len(t or ""), 1, 2, "x", 0.5, 9, "r", "l") for i, t, s in documents]


@pytest.fixture(scope="session")
def odd_documents():
    """Null and empty texts, a null id and source, repeated rows, ties, shared passages and a very long text."""
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "no id here", "b"), (4, PASSAGE, "a"),
        (5, "before it " + PASSAGE + " after it", "b"), (5, "before it " + PASSAGE + " after it", "b"),
        (6, "the same line\nthe same line\nanother line", None), (7, "ünïcode – 😀 text\r\nof two lines", "b"),
        (8, " ".join(f"long{i % 977}" for i in range(30_000)), "c"), (9, "short", "c"), (10, "short", "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_documents):
    return spark.createDataFrame(as_rows(odd_documents), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
