"""Shared corpus and tokenizer fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.vocabulary import load_vocabulary
from tests.llm.corpus import as_table, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory) -> dict[str, str]:
    """Return the data directory of each corpus: one sample and two synthetic datasets."""
    documents = make_edge_case_documents()
    labels = [(n, n % 2, n % 3 // 2) for n in range(28)] + [
        (3, 0, 1),
        (100,),
        (None, 1, 1),
    ]
    benchmark = [
        (1, documents[19][1][:150]),
        (1, documents[19][1][:150]),
        (2,),
        (3, ""),
        (None, "x" * 40),
    ]
    edge_case_tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward_corpus"), **edge_case_tables
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(scope="session")
def rows_from(spark, corpora):
    """Yield a function that collects a query's rows for a corpus.

    Each query runs on all corpora concurrently to speed up the suite.
    """
    with ThreadPoolExecutor(len(corpora)) as pool:

        @cache
        def submit_query(query):
            def collect_rows(data_dir):
                return query(spark, data_dir).collect()

            return {
                name: pool.submit(collect_rows, data_dir)
                for name, data_dir in corpora.items()
            }

        yield lambda query, corpus: submit_query(query)[corpus].result()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a corpus table (``documents`` by default) from tuples."""
    return lambda rows, name="documents": spark.createDataFrame(
        as_table(name, list(rows))
    )


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)
