from __future__ import annotations

import os

import pytest

#: Made-up texts for the tests: null, empty, blank, repeated, accented and long ones.
ODD = [None, "", " \n\t", "Word.", "Word.", "Élan – naïve text\x85 next", "x" * 5_000, "a b c d e f g " * 400]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(k, text, None if k % 3 == 0 else f"s{k % 3}", k) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
