import os

import pytest

LONG = "word " * 9000 + "end"

# Invented texts with odd rows among them: null, empty, very long, repeated.
TEXTS = [(1, "same text here"), (2, "same text here"), (3, None), (4, ""), (5, LONG), (6, "Same text here"),
         (7, "naïve café 日本語 <|endoftext|> it's"), (7, "naïve café 日本語 <|endoftext|> it's"), (9, " \t\n")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with columns whose names the operators might use themselves."""
    rows = [(i, text, "a" if i % 2 else None, i, text) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
