"""Test language identification on held-out documents and on texts with no clear language."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.language_id import MAX_LANGUAGES, fit_language_model
from shelfrank.llm.queries import language_predictions
from tests.llm.corpus import SYLLABLES, generate_text, read_rows
from tests.llm.test_pieces import reference_forward


@pytest.fixture(scope="module")
def model(frame, vocabulary):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        (None, generate_text(rng, 50, "east"), None),
        (0, None, "north"),
        (1, "1234", "digits"),
    ]
    return fit_language_model(frame(rows), vocabulary, bytes_per_language=10_000)


def test_identifies_held_out_documents(rows_from, corpora):
    labels = {row[0]: row[2] for row in read_rows(corpora["sample"])}
    rows = rows_from(language_predictions, "sample")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct)


def test_identifies_short_uppercase_texts_with_bounded_training_sample(model, frame):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 6, lang).upper() + "!!", lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    assert model.languages == sorted(SYLLABLES)
    assert (
        model.identify(frame(rows)).filter("lang_pred != lang OR score < 0.9").isEmpty()
    )


def test_predictions_match_reference_forward_algorithm(model, frame, vocabulary):
    def compute_log_joint(language_model, text: str) -> np.ndarray:
        unknown_weights = np.full(len(vocabulary), -np.log(len(vocabulary)))
        weights = [*language_model.log_probabilities, unknown_weights]
        data = f" {text.lower()}".encode()
        log_likelihoods = [reference_forward(vocabulary, w, data)[-1] for w in weights]
        return (
            np.append(language_model.log_priors, language_model.log_priors.min())
            + log_likelihoods
        )

    # Nearly identical languages keep the posterior from saturating even on long unbroken text,
    # so any missed segmentation would show up in the score.
    noise = np.random.default_rng(0).normal(0, 0.001, model.log_probabilities.shape)
    near_uniform_model = replace(
        model, log_probabilities=noise - np.log(len(vocabulary))
    )
    texts = ["La", "elra", "Ti do", "un so mi", "да la", "x" * 3000, "el" * 1500]
    for language_model in (model, near_uniform_model):
        for row in language_model.identify(frame(enumerate(texts))).collect():
            log_joint = compute_log_joint(language_model, row.text)
            assert row.lang_pred == language_model.languages[log_joint[:-1].argmax()]
            assert row.score == pytest.approx(
                np.exp(log_joint[:-1].max() - np.logaddexp.reduce(log_joint))
            )


def test_prediction_uses_full_text(model, frame):
    rng = random.Random(2)
    text = (
        f"{generate_text(rng, 20_000, 'north')} {generate_text(rng, 60_000, 'south')}"
    )
    assert model.identify(frame([(1, text, "north")])).first().lang_pred == "south"


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    model, frame
):
    texts = [None, "", " \n", "12 + 3 = 15 😀", "これは日本語の文章です"]
    *non_alpha_rows, unseen_language_row = model.identify(
        frame(enumerate(texts))
    ).collect()
    assert {(row.lang_pred, row.score) for row in non_alpha_rows} == {("und", 0.0)}
    assert (
        unseen_language_row.lang_pred in SYLLABLES and unseen_language_row.score < 0.01
    )


def test_breaks_language_ties_alphabetically(frame, vocabulary):
    docs = frame([(1, "same words here", "b"), (2, "same words here", "a")])
    for row in fit_language_model(docs, vocabulary).identify(docs).collect():
        assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_preserves_row_count_for_edge_case_and_empty_corpora(rows_from, corpora):
    for corpus in ("awkward", "empty"):
        rows = rows_from(language_predictions, corpus)
        assert len(rows) == len(read_rows(corpora[corpus]))
        assert all(
            0 <= row.score <= 1 and row.lang_pred in {*SYLLABLES, "und"} for row in rows
        )


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(
    frame, vocabulary
):
    docs = frame((n, "word") for n in range(MAX_LANGUAGES + 1))
    assert (
        fit_language_model(docs, vocabulary).identify(docs).first().lang_pred == "und"
    )
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(docs.withColumn("lang", F.col("doc_id")), vocabulary)
