"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: odd texts, copies, near copies and rows with nulls; the extra columns
    bear names that operators use themselves."""
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " ", "one", "a b\tc", " ".join(words), " ".join(words[:-1]), " ".join(words),
             " ".join(words[::-1]), "é ß 中文  <|endoftext|> ²", "x" * 30_000, "line\n" * 3000]
    rows = [(i, text, "rest", i) for i, text in enumerate(texts)] + [(None, "one", None, None), (3, "one", "rest", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, copies long")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
