import os

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from texts; ids count from 10."""

    def build(texts, first=10):
        rows = [(first + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
