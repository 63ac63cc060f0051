"""Small tables for the operators' tests; all texts, vectors and pages in these tests are made up."""

from __future__ import annotations

import os

import pytest

from tunestar.llm import bpe


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file):
    return bpe.load(spark, tokenizer_file)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, a very long text, repeated rows and a column of another meaning."""
    rows = [
        (1, "The cat sat on the mat, and it's 12 o'clock.", "en", "x"),
        (2, None, "en", "x"),
        (3, "", None, None),
        (4, " \n\t ", "de", "x"),
        (5, "naïve Ærøskøbing ΣΊΣΥΦΟΣ <|endoftext|> 日本語 🎉 $$$ a\x1cb", "de", "x"),
        (6, "word " * 30_000, "en", "x"),
        (7, "aaaaaaaa" * 500, "en", "x"),
        (8, "The cat sat on the mat, and it's 12 o'clock.", "en", "x"),
        (8, "The cat sat on the mat, and it's 12 o'clock.", "en", "x"),
        (None, "No id here.", "en", "x"),
        (9, "... !!! ???", "en", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string")
