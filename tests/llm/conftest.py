"""Model files for the tests, from the folder in TOKENIZER_DIR."""

import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, an empty text, blanks, repeats, a long text and clashing column names."""
    rows = [
        (1, "The cat sat on the mat.\nIt was warm.", "en"),
        (2, "The cat sat on the mat.\nIt was warm.", None),
        (3, None, "en"),
        (4, "", "en"),
        (5, " \t\n ", None),
        (6, "long words and more words " * 4000, "en"),
        (7, "x" * 5000, None),
        (8, "漢字 и кириллица \U0001F600 é ▁", "xx"),
        (8, "another text under the same key", "en"),
        (None, "a text without a key", "en"),
        (None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr("*", "'mine' AS fingerprint", "'mine' AS found", "1 AS n", "'mine' AS score", "2 AS bits")
