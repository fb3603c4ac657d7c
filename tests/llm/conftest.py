"""Made-up documents with odd rows, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, id string, component string, host string"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR (the folder holding tokenizer files) is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column but the id, blank and long texts, repeated rows, and clashing names."""
    rows = [
        (1, None, "en", 0, "x", "y", "z", "h"),
        (2, "", None, None, None, None, None, None),
        (3, " \n\t ", "en", 3, "x", "y", "z", "h"),
        (4, "one", "en", 3, "x", "y", "z", "h"),
        (5, "the same words again and again " * 5000, "en", 1, "x", "y", "z", "h"),
        (6, "repeated row of a few plain words", "en", 1, "x", "y", "z", "h"),
        (6, "repeated row of a few plain words", "en", 1, "x", "y", "z", "h"),
        (7, "漢字 ñandú ß 💡 <|endoftext|>", "es", 1, "x", "y", "z", "h"),
        (8, "... 123 !!", "en", 1, "x", "y", "z", "h"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
