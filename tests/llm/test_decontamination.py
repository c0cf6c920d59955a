"""Test benchmark matching against dynamic-programming edit distance, using synthetic data."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import decontamination
from shelfrank.llm.columns import with_arrow_columns
from shelfrank.llm.decontamination import (
    Matcher,
    find_benchmark_items,
    least_distance,
    normalize,
)
from shelfrank.llm.item_pieces import build_piece_layout
from shelfrank.llm.queries import benchmark_matches
from shelfrank.sources.files import HadoopFolder
from tests.llm.corpus import generate_text, read_rows, write_corpus


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(character)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        position = rng.randrange(len(text))
        n_deleted, inserted = rng.choice([(0, "ß"), (1, ""), (1, "z")])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=150))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_chars"), [(0.1, 10**6), (0.01, 10**6), (0.25, 500)]
)
def test_finds_all_matches_within_edit_budget(frame, error_rate, block_chars):
    rng = random.Random(0)
    items = [
        normalize(generate_text(rng, n_words)) for n_words in (6, 9, 14, 22, 35, 60)
    ]
    texts = []
    for item in items * 25:
        edited = add_typos(
            rng, item, rng.randint(0, int(1.5 * error_rate * len(item)) + 1)
        )
        texts.append(
            generate_text(rng, rng.choice([0, 15]))
            + edited
            + generate_text(rng, rng.choice([0, 15]))
        )
    texts += [items[3][:60], items[3][60:], " ".join(items).upper().replace(" ", " \n")]

    docs = frame(enumerate(texts)).coalesce(2)
    benchmark = frame(enumerate(items), "benchmark")
    rows = find_benchmark_items(
        docs, benchmark, error_rate, block_chars=block_chars
    ).collect()
    assert len(rows) == len(texts) > sum(bool(row.matches) for row in rows) > 50
    for row in rows:
        distances = (
            reference_edit_distance(item, normalize(row.text)) for item in items
        )
        expected = [
            (n, d)
            for n, d in enumerate(distances)
            if d <= int(error_rate * len(items[n]))
        ]
        assert list(map(tuple, row.matches)) == [
            (n, d, len(items[n])) for n, d in expected
        ]


def search_and_count_scans(
    docs, benchmark, block_chars: int
) -> tuple[dict[int, list], float]:
    """Return the matches for each document and the number of scans over the documents."""
    rows_read = docs.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_docs = docs.mapInArrow(count_rows, docs.schema)
    rows = find_benchmark_items(
        instrumented_docs, benchmark, block_chars=block_chars
    ).collect()
    return {
        row.doc_id: list(map(tuple, row.matches)) for row in rows
    }, rows_read.value / len(rows)


def test_scan_count_is_constant_unless_tasks_cannot_read_benchmark(frame, monkeypatch):
    rng = random.Random(5)
    items = [normalize(generate_text(rng, rng.randint(6, 20))) for _ in range(40)]
    texts = [
        f"{generate_text(rng, 5)} {add_typos(rng, item, rng.randint(0, 9))}"
        for item in items
    ]
    texts += [None, "", " ".join(items)]
    expected = {}
    for doc_id, text in enumerate(texts):
        candidates = (
            (n, reference_edit_distance(item, normalize(text)), len(item))
            for n, item in enumerate(items)
        )
        expected[doc_id] = [match for match in candidates if match[1] <= match[2] // 10]
    docs = frame(enumerate(texts)).coalesce(2)
    benchmark = frame(
        [*enumerate(items), (0, items[0].upper()), (40,), (41, " ")], "benchmark"
    )
    monkeypatch.setattr(decontamination, "HELD_BYTES", 2000)

    # One scan finds the matches, and one attaches them to the documents.
    assert search_and_count_scans(docs, benchmark, 10**6) == (expected, 2)
    assert search_and_count_scans(docs, benchmark, 100) == (expected, 2)
    assert find_benchmark_items(frame([]), benchmark, block_chars=100).collect() == []
    monkeypatch.setattr(HadoopFolder, "uri", lambda _: "wasbs://made-up/checkpoints")
    assert search_and_count_scans(docs, benchmark, sum(map(len, items))) == (
        expected,
        3,
    )


def test_gather_combines_batches_into_chunks_and_preserves_row_alignment(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = session.range(11, numPartitions=1).selectExpr("rpad(id, 1000, '.') AS text")
    rows = with_arrow_columns(
        df,
        lambda texts: [texts, np.full(len(texts), len(texts))],
        "copy string, held long",
        F.col("text"),
        chunk_size=5000,
        gather=True,
    ).collect()
    assert [row.held for row in rows] == [4] * 8 + [3] * 3
    assert all(row.copy == row.text for row in rows)


def test_flags_exactly_the_contaminated_sample_documents(rows_from, corpora):
    items = [text for _, text in read_rows(corpora["sample"], "benchmark")]
    contaminated_ids = {
        row[0]
        for row in read_rows(corpora["sample"])
        if any(item in row[1] for item in items)
    }
    assert contaminated_ids == {
        row.doc_id for row in rows_from(benchmark_matches, "sample") if row.contaminated
    }


def test_handles_null_empty_and_duplicate_items_and_documents(rows_from, corpora):
    rows = rows_from(benchmark_matches, "awkward")
    assert len(rows) == len(read_rows(corpora["awkward"]))
    _, item = read_rows(corpora["awkward"], "benchmark")[0]
    assert {tuple(row) for row in rows if row.contaminated} == {
        (19, True, 1, 1, 0, len(normalize(item))),
        (11, True, 1, None, 0, 40),
    }
    assert rows_from(benchmark_matches, "empty") == []


def test_empty_benchmark_matches_nothing(frame):
    assert (
        find_benchmark_items(frame([(1, "yes")]), frame([], "benchmark"))
        .first()
        .matches
        == []
    )


def test_finds_short_items_and_breaks_ties_by_lowest_id(spark, tmp_path):
    items = [
        (7, "Who wrote Hamlet?"),
        (5, "谁写了这本书？"),
        (9, "Qed"),
        (3, "who wrote hamlets"),
    ]
    texts = [
        "So, who wrote Hamlet? QED",
        "问题：谁写了这本书？答案",
        "Who wrote Hamlat?",
        "Qad",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=items
    )
    assert sorted(benchmark_matches(spark, corpus_dir).collect()) == [
        (0, True, 3, 7, 0, 17),
        (1, True, 1, 5, 0, 7),
        (2, True, 1, 7, 1, 17),
        (3, False, 0, None, None, None),
    ]


@pytest.mark.parametrize("n_items", [250, 1000])
def test_skips_most_distance_computations_for_items_with_shared_prefix(
    monkeypatch, n_items
):
    rng = random.Random(1)
    prefix = "which of the following statements is correct about the "
    items = [
        prefix + normalize(generate_text(rng, rng.randint(8, 30)))
        for _ in range(n_items)
    ]
    texts = [
        f"{generate_text(rng, 20)} {prefix}{generate_text(rng, 40)}" for _ in range(50)
    ]
    texts += [
        f"{add_typos(rng, item, len(item) // 10)} {generate_text(rng, 9)}"
        for item in items[:3]
    ]
    calls = []
    monkeypatch.setattr(
        decontamination,
        "least_distance",
        lambda *pair: calls.append(1) or least_distance(*pair),
    )
    (matches,) = Matcher({item: [n] for n, item in enumerate(items)}, 0.1)(
        pa.array(texts)
    )
    assert len(calls) < 0.01 * len(texts) * n_items
    assert not any(matches[:50])
    for text, actual in zip(texts[50:], matches[50:]):
        distances = enumerate(
            reference_edit_distance(item, normalize(text)) for item in items[:50]
        )
        assert actual == [
            (n, d, len(items[n])) for n, d in distances if d <= len(items[n]) // 10
        ]


def make_templated_items(rng: random.Random, n_items: int) -> list[str]:
    """Generate distinct items with a shared phrase at the start, end, both ends or middle.

    Some items consist almost entirely of the shared phrase.
    """
    templates = [
        "which of the following statements is correct about the {} {}",
        "{} {} answer with a single word and explain nothing",
        "translate this sentence for a child: {} {} then count all of its letters",
        "{} stands in the same relation to {}",
    ]
    return list(
        dict.fromkeys(
            normalize(
                templates[n % 4].format(
                    *(generate_text(rng, rng.randint(1, 12)) for _ in range(2))
                )
            )
            for n in range(n_items)
        )
    )


@pytest.mark.parametrize("error_rate", [0, 0.03, 0.1, 0.2, 0.9])
def test_every_item_has_edit_budget_plus_one_disjoint_pieces(error_rate):
    items = [*make_templated_items(random.Random(2), 160), "a", "a" * 200]
    budgets = [int(error_rate * len(item)) for item in items]
    layout = build_piece_layout(items, budgets)
    item_indices = range(len(items)), {item for item, _ in layout.shared}
    for groups, indices in zip(
        (layout.telling + layout.shared, layout.short), item_indices
    ):
        for n in indices:
            pieces = sorted(
                span
                for item, bounds in groups
                if item == n
                for span in pairwise(bounds)
            )
            assert len(pieces) == budgets[n] + 1
            assert all(0 <= start < end <= len(items[n]) for start, end in pieces)
            assert all(left[1] <= right[0] for left, right in pairwise(pieces))


@pytest.mark.parametrize("error_rate", [0.03, 0.1, 0.15])
def test_finds_item_when_only_shared_phrase_has_an_intact_piece(error_rate):
    rng = random.Random(3)
    items = make_templated_items(rng, 160)
    budgets = [int(error_rate * len(item)) for item in items]
    layout = build_piece_layout(items, budgets)
    item_chars = list(map(list, items))
    remaining_edits = budgets.copy()
    assert len({item for item, _ in layout.shared}) > 40
    for item, bounds in layout.telling:
        for start, end in pairwise(bounds):
            midpoint = (start + end) // 2
            item_chars[item][midpoint] = rng.choice(
                ["", "#", "#" + items[item][midpoint]]
            )
            remaining_edits[item] -= 1
    corrupted = (
        add_typos(rng, "".join(chars), count)
        for chars, count in zip(item_chars, remaining_edits)
    )
    texts = [
        generate_text(rng, n % 3) + text + generate_text(rng, n % 2)
        for n, text in enumerate(corrupted)
    ]

    matcher = Matcher({item: [n] for n, item in enumerate(items)}, error_rate)
    (matches,) = matcher(pa.array(texts))
    for n, (text, actual) in enumerate(zip(texts, matches)):
        ids_to_check = (
            range(len(items)) if n % 41 == 0 else {n, *(match[0] for match in actual)}
        )
        distances = (
            (m, reference_edit_distance(items[m], normalize(text)))
            for m in sorted(ids_to_check)
        )
        assert sorted(actual) == [
            (m, d, len(items[m])) for m, d in distances if d <= budgets[m]
        ]
        if n % 3 == 0:
            assert sorted(matcher(pa.array([text]))[0][0]) == sorted(actual)


def test_shared_phrase_alone_generates_few_candidates(monkeypatch):
    rng = random.Random(4)
    prefix = "which of the following statements is correct about the "
    items = {
        prefix + normalize(generate_text(rng, rng.randint(12, 30))): [n]
        for n in range(1000)
    }
    texts = [
        f"{generate_text(rng, 20)} {prefix}{generate_text(rng, 40)}" for _ in range(50)
    ]
    original_filter = decontamination._ItemChunks.weed
    counts = []
    monkeypatch.setattr(
        decontamination._ItemChunks,
        "weed",
        lambda *args: counts.append(len(args[1])) or original_filter(*args),
    )
    assert not any(Matcher(items, 0.1)(pa.array(texts))[0])
    assert sum(counts) < 0.005 * len(texts) * len(items)
