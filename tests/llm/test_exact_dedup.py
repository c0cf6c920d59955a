"""Test that exact deduplication with prefiltering matches grouping by full text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from shelfrank.llm.exact_dedup import (
    PrefilterSettings,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from shelfrank.llm.queries import exact_duplicate_groups
from shelfrank.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import make_edge_case_documents


def reference_dedup_results(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        groups[text or ""].append(doc_id)
    return Counter(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in groups.values()
        for rank, doc_id in enumerate(ids, 1)
    )


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
def test_duplicate_groups_match_sql(rows_from, corpora, corpus):
    documents = duckdb.read_parquet(f"{corpora[corpus]}/documents.parquet")
    expected = documents.query("documents", EXACT_DUPLICATE_GROUPS).fetchall()
    assert Counter(map(tuple, rows_from(exact_duplicate_groups, corpus))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "refinement",
    [PrefilterSettings(), PrefilterSettings(prefix_bytes=1, filter_words=1)],
)
def test_handles_long_shared_prefixes_skewed_groups_and_ties(frame, refinement):
    padding = "é" * 400
    rows = make_edge_case_documents() + [
        (200 + n, f"{padding}{n % 7}{padding}") for n in range(10)
    ]
    rows += [(300 + n % 500, "a third of all rows") for n in range(1500)]
    rows += [(None, "no id")] * 2 + [(901, "Case"), (902, "case"), (903, "case ")]
    marked = mark_exact_duplicates(frame(rows), refinement)
    actual = marked.select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, actual)) == reference_dedup_results(rows)


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(frame):
    texts = ["abcd one", "abcd two", "abcd three", "wxyz one", "same", "same"]
    flagged = PrefilterSettings(prefix_bytes=4).screen(frame(enumerate(texts)))
    assert sorted(row.doc_id for row in flagged.collect() if row.is_suspect) == [
        0,
        1,
        4,
        5,
    ]


def test_dedup_keeps_one_row_per_text_without_python_udfs_or_windows(frame, capsys):
    rows = [
        (1, "a", "north"),
        (1, "a", "south"),
        (0, "a"),
        (2, None),
        (3, ""),
        (4, "b"),
    ]
    deduplicated = drop_exact_duplicates(frame(rows))
    assert sorted(deduplicated.select("doc_id", "text").collect()) == [
        (1, "a"),
        (3, ""),
        (4, "b"),
    ]
    deduplicated.explain()
    assert not re.search("Python|Arrow|Pandas|Window", capsys.readouterr().out)
