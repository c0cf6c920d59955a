"""Test that each pipeline stage removes its injected bad records and preserves clean documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    SCHEMAS,
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    rng = random.Random(0)
    clean = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["north", "south"] * 15)
    ]
    item = generate_text(rng, 30)
    prefix = generate_text(rng, 200)
    injected = {
        100: "12 34 !!",
        101: None,
        102: clean[0][1],
        103: replace_random_words(rng, clean[2][1], 1),
        104: f"{prefix} {clean[4][1]}",
        105: f"{generate_text(rng, 80)} {replace_random_words(rng, item, 1)}",
        106: " ".join(clean[6][1].split()[:60]),
    }
    documents = [
        *clean,
        *((doc_id, text, "north") for doc_id, text in injected.items()),
    ]
    rows = run(
        spark, write_corpus(tmp_path, documents=documents, benchmark=[(1, item)])
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        **{row[0]: row[1] for row in clean},
        104: prefix,
    }
    assert all(
        row.n_chars == len(row.text) and tokenizer.decode(row.piece_ids) == row.text
        for row in rows
    )


def test_drops_contaminated_document_even_if_dedup_pushes_it_past_edit_budget(
    spark, tmp_path
):
    rng = random.Random(1)
    item = generate_text(rng, 60)
    bodies = [generate_text(rng, 150) for _ in range(4)]
    quote = " ".join(item.split()[:13])
    # Substring deduplication removes the item's prefix from the third text because the second
    # quotes it, and removes the entire item from the fourth.
    texts = [
        bodies[0],
        f"{bodies[1]} {quote}",
        f"{bodies[2]} {item}",
        f"{bodies[3]} {item}",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=[(None, item)]
    )
    assert dict(run(spark, corpus_dir).select("doc_id", "text").collect()) == {
        0: texts[0],
        1: texts[1],
        3: bodies[3],
    }


def test_language_stage_without_labels_keeps_all_texts_with_letters(
    spark, frame, corpora
):
    rows = [row[:2] for row in make_edge_case_documents()]
    expected = Counter(row for row in rows if any(map(str.isalpha, row[1] or "")))
    for docs in (frame(rows), frame(rows).drop("lang")):
        result = dict(STAGES)["language_id"](spark, docs, corpora["awkward"])
        assert result.columns == docs.columns
        assert Counter(row[:2] for row in result.collect()) == expected


@pytest.mark.parametrize(
    ("stage", "dropped_ids"),
    [
        ("near_duplicates", [15, 16, 17, 100, 2**63 - 1]),
        ("substring_dedup", [15, 24, 2**63 - 1]),
        ("decontamination", [11, 19]),
        ("piece_encoding", []),
    ],
)
def test_later_stages_handle_edge_cases_in_isolation(
    spark, frame, corpora, stage, dropped_ids
):
    rows = make_edge_case_documents()
    result = dict(STAGES)[stage](spark, frame(rows), corpora["awkward"]).toArrow()
    assert Counter(result["doc_id"].to_pylist() + dropped_ids) == Counter(
        row[0] for row in rows
    )
    assert result["text"].null_count == 2
    assert result.select(range(5)).schema == SCHEMAS["documents"]
    assert result.num_columns == 5 or stage == "piece_encoding"


def test_pipeline_handles_empty_edge_case_and_sample_corpora(rows_from):
    assert rows_from(run, "empty") == []
    assert all(any(map(str.isalpha, row.text)) for row in rows_from(run, "awkward"))
    assert 800 < len(rows_from(run, "sample")) < 920
