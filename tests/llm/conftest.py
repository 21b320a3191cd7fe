"""Small documents with the odd cases that every text operator must take."""

import os

import pytest
from doorgap.sources.store import Store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, version long, n string, gone int, row int"
BASE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, equal rows, ties, and extra columns named as operators might name theirs."""
    rows = [
        (1, BASE), (2, BASE), (3, BASE.replace("word7 ", "changed ")), (4, None), (5, ""), (6, "  \n\t "), (7, "one two"),
        (8, "One TWO"), (9, "ÉCOLE é ß 日本 naïve\x00x"), (10, "tall " * 30_000), (11, "x" * 120_000), (12, BASE), (12, BASE),
        (13, "a line of six words here\nother\na line of six words here"), (14, "a line of six words there\n\n"),
        (None, "a text without an id, of seven words"), (None, None),
    ]
    full = [(i, t, None, None if i in (3, 4) else "s", len(t or ""), 1, "n", 2, 3) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def store(spark):
    return Store.fresh(spark, "test")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
