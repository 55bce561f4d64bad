"""Shared corpus and tokenizer fixtures for the LLM tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfrank.llm.tokens.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    documents = corpora.make_edge_case_documents()
    bodies = [
        None,
        "",
        "é" * 499,
        "é" * 500,
        "a" * 999,
        "<p>\r\n\r\nWARC/1.1\r\n" * 80,
        corpora.prose(1, 90_000),
    ]
    pages = [
        (n - 3, [None, "http://a.example/x y\r\n"][n % 2], body)
        for n, body in enumerate(bodies * 3)
    ]
    benchmark = [(1, documents[5][1]), (2, None), (3, ""), (None, documents[6][1])]
    labels = [(row[0], [1, 0, None][n % 3], None) for n, row in enumerate(documents)]
    data_dir = tmp_path_factory.mktemp("odd")
    return corpora.write(
        data_dir, documents=documents, pages=pages, benchmark=benchmark, labels=labels
    )


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> str:
    """Write a corpus with two rows per table, where every column except the id is null."""
    return corpora.write(
        tmp_path_factory.mktemp("blank"), **dict.fromkeys(corpora.SCHEMAS, [(1,), (2,)])
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def messy_rows() -> list[tuple]:
    return corpora.make_dirty_documents()


@pytest.fixture
def messy(spark, messy_rows):
    """Return documents with nulls, duplicate rows and ids, and extra columns that collide with operator columns."""
    return corpora.with_clashing_columns(corpora.table(spark, "documents", messy_rows))
