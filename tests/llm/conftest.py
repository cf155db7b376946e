import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    # Made-up texts, with nulls, repeated rows, no words, no language, and a column that the operators use as well.
    a = " ".join(f"w{k}" for k in range(60))
    b = " ".join(f"v{k}" for k in range(60))
    rows = [
        (1, a, "en"),
        (2, a.upper(), "en"),
        (3, a + " end", None),
        (4, f"start {b}\n\n{a} {a}", "de"),
        (5, b, "en"),
        (6, None, "en"),
        (7, "", None),
        (8, " \t\n ", "en"),
        (9, "two words", "en"),
        (9, "two words", "en"),
        (10, "tick " * 3000, "en"),
        (11, "été 😀 don't they'll  \n x", "fr"),
        (12, "say <|endoftext|> twice", "en"),
    ]
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, lang string, spans string")


@pytest.fixture(scope="session")
def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]
