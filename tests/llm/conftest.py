from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write small versions of all corpus tables, including edge-case rows."""
    labels = [
        (doc_id, [1, 1, 0, None][doc_id // 10**9 % 4]) for doc_id, *_ in corpus.DOCS
    ]
    tables = {
        "labels": labels,
        "pages": corpus.pages(120),
        "embeddings": corpus.embeddings(300),
    }
    return corpus.write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents=corpus.DOCS, **tables
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return corpus.write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))
