"""Small made-up documents with odd rows, for every text operator."""

import os

import pytest

ODD = "doc_id long, text string, lang string, n_tokens string, node string"


@pytest.fixture(scope="session")
def documents(spark):
    """Null, empty, long, repeated and near-equal texts, and columns that operators use inside."""
    base = " ".join(f"word{i} runs, over {i * 7 % 13}" for i in range(80))
    texts = [None, "", " ", base, base, base.replace("word40", "other"), "It's a DOG'S life",
             "x" * 3000, "né à l'été… 日本語 🎉 <|endoftext|>", "a  b \n\n c", base[::-1],
             "mail jo@example.com or +1 (415) 555-0133", base * 40]
    rows = [(i, t, "en", "n", "m") for i, t in enumerate(texts)] + [(3, base, "en", "n", "m")]
    return spark.createDataFrame(rows, ODD).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], ODD)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
