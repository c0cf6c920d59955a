"""Test word-window deduplication against SQL and Python references, and with undersized sketches."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from shelfrank.llm.blocks import Blocks
from shelfrank.llm.queries import repeated_window_removal
from shelfrank.llm.queries_sql import REPEATED_WINDOW_REMOVAL
from shelfrank.llm.window_dedup import CountMinSketch, remove_repeated_windows
from tests.llm.corpus import as_table, generate_text, read_rows


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
def test_dedup_matches_sql(rows_from, corpora, corpus):
    documents = duckdb.read_parquet(f"{corpora[corpus]}/documents.parquet")
    expected = documents.query("documents", REPEATED_WINDOW_REMOVAL).fetchall()
    assert Counter(map(tuple, rows_from(repeated_window_removal, corpus))) == Counter(
        expected
    )


@pytest.mark.parametrize("corpus", ["sample", "awkward"])
def test_dedup_matches_python_reference(rows_from, corpora, corpus):
    rows = read_rows(corpora[corpus])
    tokenized_docs = [
        (row[0], re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows
    ]
    first_doc_by_window, expected = {}, Counter()
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: doc[0] or 0):
        removed = set()
        for start in range(0 if doc_id is None else len(words) - 12):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 13]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + 13))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[
            doc_id,
            len(words),
            len(removed),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        ] += 1
    assert Counter(map(tuple, rows_from(repeated_window_removal, corpus))) == expected


@pytest.mark.parametrize("counters_per_window", [0.01, 4.0])
def test_frequent_passage_is_kept_only_in_first_document(frame, counters_per_window):
    rng = random.Random(0)
    passage = generate_text(rng, 55)
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {passage * (n % 3 == 1)} {generate_text(rng, 20)}",
        )
        for n in range(600)
    ]
    deduped_df = remove_repeated_windows(
        frame(rows), counters_per_window=counters_per_window, block_bytes=5000
    )
    expected = duckdb.from_arrow(as_table("documents", rows)).query(
        "documents", REPEATED_WINDOW_REMOVAL
    )
    removed_counts = {row.doc_id: row.n_removed for row in deduped_df.collect()}
    assert removed_counts == {row[0]: row[2] for row in expected.fetchall()}
    assert removed_counts[1] == 0 and removed_counts[4] >= 55


def test_heavily_duplicated_row_does_not_skew_blocks(frame):
    blocks = Blocks(
        frame((None, "same") if n % 3 == 0 else (n, "own") for n in range(3000)), 8000
    )
    sizes = [
        row.n for row in blocks.ask(lambda block: [[len(block)]], "n long").collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 200


def test_preserves_whitespace_in_remaining_text(frame):
    texts = [
        "a b c",
        " x\ty a  b\nc\n\nz ",
        "x\na b c\n",
        "a b c z",
        "a b c",
        "p q r p q r",
        None,
    ]
    deduped_rows = (
        remove_repeated_windows(frame(enumerate(texts)), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        "a b c",
        " x\ty z ",
        "x\n",
        "",
        "",
        "p q r p q r",
        None,
    ]


def test_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    hashes = np.unique(rng.integers(2**32, size=20_000, dtype=np.uint32))
    counts = rng.integers(1, 3, (2, len(hashes)))
    sketch = CountMinSketch(3, 4 * len(hashes))
    for partial_counts in counts:
        sketch.merge(hashes, partial_counts)
    errors = sketch.estimate(hashes) - counts.sum(axis=0)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
