"""Test that operators and stages preserve extra columns and overwrite only their output columns."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from shelfrank.llm.decontamination import find_benchmark_items
from shelfrank.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from shelfrank.llm.language_id import fit_language_model
from shelfrank.llm.merkle import build_manifest
from shelfrank.llm.near_duplicates import link_near_duplicates
from shelfrank.llm.piece_sampling import decode_pieces, sample_pieces
from shelfrank.llm.quality_rules import learn_decision_list
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.llm.text_statistics import with_text_statistics
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from shelfrank.llm.window_dedup import remove_repeated_windows
from tests.llm.corpus import generate_text

EXTRA_COLUMNS = (
    "block slice key digest others document part position is_bad quality toxic tokens item_id a.b "
    "score threshold piece_ids n_tokens matches size slot class_id n_words n_removed kept "
    "id tree leaf row word"
).split()
REPLACED_COLUMNS = {
    "pieces": {"piece_ids"},
    "toxicity": {"score", "threshold"},
    "language": {"score"},
    "benchmark": {"matches"},
    "tokens": {"n_tokens"},
    "shards": {"size", "slot"},
    "links": {"class_id"},
    "windows": {"n_words", "n_removed"},
    "quality": {"n_words", "kept"},
    "bytes": {"n_removed"},
    "language_id": set(),
    "near_duplicates": set(),
    "substring_dedup": set(),
    "decontamination": set(),
    "piece_encoding": {"piece_ids"},
    "manifest": {"leaf"},
    "copies": {"kept"},
    "without_copies": set(),
}


@pytest.fixture(scope="module")
def results(spark, frame, vocabulary, corpora):
    rng = random.Random(5)
    docs = frame((n, generate_text(rng, 60), "north") for n in range(6))
    docs = docs.withColumns({name: F.array(F.lit("extra")) for name in EXTRA_COLUMNS})
    labels = frame([(n, n % 2, n % 2) for n in range(6)], "labels")

    def apply_toxicity_model():
        scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
        return flag_toxic(scored, calibrate_thresholds(scored, labels))

    def apply_quality_rules():
        statistics = with_text_statistics(docs)
        return learn_decision_list(statistics, labels).judge(statistics)

    operators = {
        "pieces": lambda: decode_pieces(sample_pieces(docs, vocabulary), vocabulary),
        "toxicity": apply_toxicity_model,
        "language": lambda: fit_language_model(docs, vocabulary).identify(docs),
        "benchmark": lambda: find_benchmark_items(
            docs, frame([(1, "x" * 30)], "benchmark")
        ),
        "tokens": lambda: count_tokens(docs, vocabulary),
        "shards": lambda: assign_shards(docs, 2),
        "links": lambda: link_near_duplicates(docs),
        "windows": lambda: remove_repeated_windows(docs),
        "quality": apply_quality_rules,
        "bytes": lambda: remove_repeated_bytes(docs),
        "manifest": lambda: build_manifest(docs),
        "copies": lambda: mark_exact_duplicates(docs),
        "without_copies": lambda: drop_exact_duplicates(docs),
        **{
            name: lambda stage=stage: stage(spark, docs, corpora["awkward"])
            for name, stage in STAGES
        },
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda run=run: run().collect())
            for name, run in operators.items()
        }


@pytest.mark.parametrize("name", REPLACED_COLUMNS)
def test_extra_columns_pass_through(results, name):
    rows = results[name].result()
    assert sorted(row.doc_id for row in rows) == list(range(6))
    for row in rows:
        assert len(row.asDict()) == len(row)
        assert {
            column for column in EXTRA_COLUMNS if row[column] != ["extra"]
        } == REPLACED_COLUMNS[name]
