"""Test lattices, sampled segmentations and token counts against enumeration and the tokenizer."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import lattice as lattices
from shelfrank.llm.lattice import Lattice, PieceTrie
from shelfrank.llm.piece_sampling import decode_pieces, piece_log_weights, sample_pieces
from shelfrank.llm.queries import sampled_pieces, token_counts
from shelfrank.llm.token_counts import count_tokens, find_single_token_pieces
from tests.llm.corpus import read_rows

CORPORA = ["sample", "awkward", "empty"]


def enumerate_segmentations(vocabulary, text: str) -> list[tuple[int, ...]]:
    pieces = enumerate(vocabulary.spellings.to_pylist())
    ids = {
        piece: piece_id for piece_id, piece in pieces if vocabulary.is_text[piece_id]
    }

    def segment(suffix: bytes):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in ids:
                yield from (
                    (ids[suffix[:size]], *tail) for tail in segment(suffix[size:])
                )

    return list(segment(text.encode()))


def reference_forward(vocabulary, weights: np.ndarray, data: bytes) -> list[float]:
    """Return the log of the total weight of all segmentations of each prefix."""
    spellings = vocabulary.spellings.to_pylist()
    usable_ids = [
        *np.flatnonzero(vocabulary.is_byte),
        *np.flatnonzero(vocabulary.is_text),
    ]
    pieces = {spellings[piece]: float(weights[piece]) for piece in usable_ids}
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = range(max(end - vocabulary.lengths.max(), 0), end)
        scores = [
            forward[i] + pieces[data[i:end]] for i in starts if data[i:end] in pieces
        ]
        forward.append(np.logaddexp.reduce(scores))
    return forward


def test_banding_preserves_totals_and_counts_for_long_unbroken_text(
    vocabulary, monkeypatch
):
    strings = ["-" * 3000, "ab", "ére" * 200]
    occurrences = np.array([1, 3, 2])
    weights = piece_log_weights(vocabulary, 0.5)
    trie = PieceTrie(vocabulary)
    counts = Lattice(trie, pa.array(strings)).expected_counts(weights, occurrences)
    monkeypatch.setattr(lattices, "BAND_COLUMNS", 7)
    banded = Lattice(trie, pa.array(strings))
    totals = [
        reference_forward(vocabulary, weights, string.encode())[-1]
        for string in strings
    ]
    np.testing.assert_allclose(banded.log_totals(weights), totals, rtol=1e-12)
    np.testing.assert_allclose(banded.expected_counts(weights, occurrences), counts)


def test_sampled_boundaries_are_unbiased_for_long_unbroken_text(
    frame, vocabulary, monkeypatch
):
    docs = frame((n, "-" * 3000) for n in range(400)).coalesce(1)
    baseline = sample_pieces(docs, vocabulary).toArrow()["piece_ids"].to_pylist()
    monkeypatch.setattr(lattices, "BAND_COLUMNS", 1024)
    assert (
        sample_pieces(docs, vocabulary).toArrow()["piece_ids"].to_pylist() == baseline
    )
    boundary_counts = Counter(
        end for ids in baseline for end in np.cumsum(vocabulary.lengths[ids])
    )
    weights = piece_log_weights(vocabulary, 0.5)
    forward, backward = (
        reference_forward(vocabulary, weights, prefix + b"-" * 3000)
        for prefix in (b" ", b"")
    )
    for end in range(1, 3001):
        expected = 400 * np.exp(forward[end] + backward[3001 - end] - forward[-1])
        assert abs(boundary_counts[end] - expected) < 5 * np.sqrt(expected) + 2


def test_lattice_totals_and_expected_counts_match_enumeration(vocabulary):
    strings = [" unrelated", "a", "mississippi", "  in"]
    occurrences = np.array([2, 1, 1, 5])
    weights = np.random.default_rng(0).normal(-5, 2, len(vocabulary))
    totals, counts = [], np.zeros(len(vocabulary))
    for string, frequency in zip(strings, occurrences):
        segmentations = enumerate_segmentations(vocabulary, string)
        masses = np.array([np.exp(weights[list(ids)].sum()) for ids in segmentations])
        totals.append(np.log(masses.sum()))
        for ids, mass in zip(segmentations, masses):
            np.add.at(counts, list(ids), frequency * mass / masses.sum())
    lattice = Lattice(PieceTrie(vocabulary), pa.array(strings))
    np.testing.assert_allclose(lattice.log_totals(weights), totals)
    np.testing.assert_allclose(lattice.expected_counts(weights, occurrences), counts)


@pytest.mark.parametrize("alpha", [0.0, 0.15])
def test_samples_segmentations_in_proportion_to_weight(frame, vocabulary, alpha):
    n_samples = 20_000
    sampled = sample_pieces(
        frame((n, "then, a") for n in range(n_samples)), vocabulary, alpha
    )
    observed = Counter(map(tuple, sampled.toArrow()["piece_ids"].to_pylist()))
    segmentations = enumerate_segmentations(vocabulary, " then, a")
    masses = np.array(
        [
            np.exp(piece_log_weights(vocabulary, alpha)[list(ids)].sum())
            for ids in segmentations
        ]
    )
    expected = n_samples * masses / masses.sum()
    assert set(observed) <= set(segmentations)
    assert (
        np.abs([observed[ids] for ids in segmentations] - expected)
        < 4.5 * np.sqrt(expected) + 2
    ).all()


def test_sampling_depends_on_seed_and_key_but_not_partitioning(
    frame, corpora, vocabulary
):
    docs = frame(read_rows(corpora["sample"])[:60])

    def collect_samples(df, seed):
        return {
            row.doc_id: row.piece_ids
            for row in sample_pieces(df, vocabulary, seed=seed).collect()
        }

    assert (
        collect_samples(docs.coalesce(1), 7)
        == collect_samples(docs.repartition(5), 7)
        != collect_samples(docs, 8)
    )


@pytest.mark.parametrize("corpus", CORPORA)
def test_pieces_round_trip_through_decoder_and_tokenizer(
    rows_from, corpora, tokenizer, corpus
):
    rows = rows_from(sampled_pieces, corpus)
    assert all(
        row.round_trip and row.n_pieces == len(row.piece_ids or []) for row in rows
    )
    decoded = Counter(
        (
            row.doc_id,
            None if row.piece_ids is None else tokenizer.decode(row.piece_ids) or "",
        )
        for row in rows
    )
    assert decoded == Counter(row[:2] for row in read_rows(corpora[corpus]))


def test_decoding_skips_control_and_null_ids(spark, vocabulary, tokenizer):
    ids = [tokenizer.bos_id(), *tokenizer.encode("So  be it"), None, tokenizer.eos_id()]
    df = spark.createDataFrame(pa.table({"piece_ids": [ids, [], None]}))
    assert [row.decoded for row in decode_pieces(df, vocabulary).collect()] == [
        "So  be it",
        "",
        None,
    ]


@pytest.mark.parametrize("corpus", CORPORA)
def test_token_counts_match_tokenizer(rows_from, corpora, tokenizer, corpus):
    expected = Counter()
    for doc_id, text, *_ in read_rows(corpora[corpus]):
        n_tokens = len(tokenizer.encode(text or ""))
        expected[doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096] += 1
    assert Counter(row[:4] for row in rows_from(token_counts, corpus)) == expected


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\r;)theinsé漢0"), min_size=150, max_size=150))
def test_arbitrary_text_has_exact_token_count_and_round_trips(
    frame, vocabulary, tokenizer, texts
):
    counted = count_tokens(frame(enumerate(texts)), vocabulary)
    for row in decode_pieces(sample_pieces(counted, vocabulary), vocabulary).collect():
        assert (row.n_tokens, row.decoded) == (
            len(tokenizer.encode(row.text)),
            row.text,
        )


def test_single_token_pieces_skip_merges(frame, vocabulary, tokenizer):
    pieces = [
        token.decode() for token in find_single_token_pieces(vocabulary).to_pylist()
    ]
    words = [token[1:] for token in pieces if token.startswith(" ") and token != " "]
    assert len(words) > 10_000 and {len(ids) for ids in tokenizer.encode(words)} == {1}
    row = count_tokens(frame([(1, "the house of thenerstion")]), vocabulary).first()
    assert row.n_whole_tokens == 3 < row.n_tokens
