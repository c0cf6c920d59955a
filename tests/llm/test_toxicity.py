"""Test the toxicity classifier and threshold calibration using made-up insults."""

from __future__ import annotations

import copy
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.queries import toxicity_scores
from shelfrank.llm.text_cnn import CnnSettings, TextCnn, hash_words
from shelfrank.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_out_of_fold,
    score_toxicity,
)
from tests.llm.corpus import generate_text, read_rows, write_corpus

INSULTS = ["blorf", "snargle", "grütz"]


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (n % 8 == 0)} {generate_text(rng, 30)}"
        for n in range(900)
    ]
    labels_df = frame([(n, None, int(n % 8 == 0)) for n in range(900)], "labels")
    return fit_toxicity_model(frame(enumerate(texts)), labels_df, max_examples=600)


def test_detects_single_insult_at_end_of_long_text(model, frame):
    clean_text = generate_text(random.Random(1), 50_000)
    texts = [f"{clean_text} “SNARGLE!”", "GRÜTZ", clean_text, "", None]
    scores = [
        row.score for row in score_toxicity(frame(enumerate(texts)), model).collect()
    ]
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[3] == scores[4]


def test_batched_scores_match_unbatched_scores(model):
    texts = ["sk blorf", "", "vo un", "snargle ha", "ti"]
    unbatched = [model.scores(*hash_words(pa.array([text])))[0] for text in texts]
    np.testing.assert_allclose(
        model.scores(*hash_words(pa.array(texts))), unbatched, rtol=1e-6
    )


def test_scores_match_reference_forward_pass(model):
    rng = random.Random(3)
    for text in [
        "",
        "blorf",
        f"{generate_text(rng, 4)} grütz unheard",
        f"{generate_text(rng, 9000)} snargle",
    ]:
        buckets, offsets = hash_words(pa.array([text]))
        vectors = model.embeddings[[-1] * 3 + list(model.rows_of(buckets)) + [-1] * 2]
        conv_outputs = [
            model.filters @ vectors[i : i + 3].ravel() for i in range(len(vectors) - 2)
        ]
        pooled = np.maximum(np.sort(conv_outputs, axis=0)[::-1][:2] + model.biases, 0)
        logit = (pooled * model.weights).sum() + model.intercept
        assert model.scores(buckets, offsets) == pytest.approx(
            1 / (1 + np.exp(-logit)), rel=1e-4
        )


def test_gradients_match_finite_differences(model):
    network = copy.deepcopy(model)
    rng = np.random.default_rng(0)
    param_names = ("filters", "biases", "weights", "intercept", "embeddings")
    masks = {name: np.ones(getattr(model, name).shape) for name in param_names}
    masks["filters"], masks["embeddings"][-1] = model.filters != 0, 0
    for name in param_names:
        setattr(network, name, rng.normal(0, 0.3, masks[name].shape) * masks[name])
    buckets, offsets = hash_words(
        pa.array([generate_text(random.Random(n), 12) for n in range(3)])
    )
    batch = (
        network.rows_of(buckets),
        offsets,
        np.array([1, 0, 1]),
        np.array([0.5, 0.3, 0.2]),
    )
    loss, dense_grads, word_indices, word_grads = network.gradients(*batch)
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, word_indices, word_grads)
    for name, gradient in zip(param_names, [*dense_grads, embedding_grads]):
        perturbed = copy.copy(network)
        delta = rng.normal(0, 1e-7, gradient.shape) * masks[name]
        setattr(perturbed, name, getattr(network, name) + delta)
        loss_delta = perturbed.gradients(*batch)[0] - loss
        assert (
            loss_delta == pytest.approx((gradient * delta).sum(), rel=1e-3)
            and loss_delta
        )


def test_training_on_long_texts_runs_until_convergence():
    rng = random.Random(4)
    labels, settings = np.arange(4) % 2, CnnSettings()
    texts = [f"{generate_text(rng, 12_000)} {'blorf' * label}" for label in labels]
    buckets, offsets = hash_words(pa.array(texts))
    model = TextCnn(np.split(buckets, offsets[1:-1]), labels, settings)
    assert len(model.losses) > settings.halvings * settings.period_steps
    assert ((model.scores(buckets, offsets) >= 0.5) == labels).all()


def test_sampling_skips_oversized_texts_without_dropping_others(frame):
    large_texts = (f"{n} {'filler ' * 800}" for n in range(3000))
    lowest_hash_texts = sorted(
        large_texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )[:2]
    texts = [*lowest_hash_texts, *(f"short {n}" for n in range(100)), None]
    labels_df = frame([(n, None, 0) for n in range(len(texts))], "labels")
    model = fit_toxicity_model(frame(enumerate(texts)), labels_df, max_bytes=20_000)
    # With a single class, the intercept encodes the sample size. Only one large text is excluded.
    assert 0.5 / np.exp(model.intercept) - 1 == pytest.approx(len(texts) - 1)


def test_out_of_fold_scores_have_no_label_leakage(frame):
    rng = random.Random(5)
    labels = [rng.randrange(2) for _ in range(200)]
    docs_df = frame((n, generate_text(rng, 30)) for n in range(220))
    labels_df = frame([(n, None, toxic) for n, toxic in enumerate(labels)], "labels")

    def accuracy(scored_df) -> float:
        rows = scored_df.collect()
        assert sorted(row.doc_id for row in rows) == list(range(200))
        return np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in rows])

    in_sample_df = score_toxicity(
        docs_df.filter("doc_id < 200"), fit_toxicity_model(docs_df, labels_df)
    )
    assert (
        accuracy(score_out_of_fold(docs_df, labels_df))
        < 0.65
        < 0.9
        < accuracy(in_sample_df)
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(600) % 2
    texts = [
        f"{generate_text(rng, 8)} {'go away' if label else 'away go'} {generate_text(rng, 8)}"
        for label in labels
    ]
    buckets, offsets = hash_words(pa.array(texts))
    model = TextCnn(np.split(buckets, offsets[1:])[:500], labels[:500], CnnSettings())
    assert ((model.scores(buckets, offsets) >= 0.5) == labels)[500:].mean() >= 0.97


def test_holdout_recall_meets_per_class_minimum(rows_from, corpora):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_rows(corpora["sample"], "labels")
    }
    rows = rows_from(toxicity_scores, "sample")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.93), (1, 0.65)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_scores_ignore_languages_and_holdout_labels(
    spark, rows_from, corpora, tmp_path
):
    rows = rows_from(toxicity_scores, "awkward")
    holdout_ids = {row.doc_id for row in rows if row.held_out}
    labels = read_rows(corpora["awkward"], "labels")
    data_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in read_rows(corpora["awkward"])],
        labels=[(row[0], 1, 1) if row[0] in holdout_ids else row for row in labels],
    )
    rescored = toxicity_scores(spark, data_dir).collect()
    assert sorted(row.score for row in rescored) == pytest.approx(
        sorted(row.score for row in rows)
    )


def test_preserves_row_count_for_edge_case_and_empty_corpora(rows_from, corpora):
    for corpus in ("awkward", "empty"):
        rows = rows_from(toxicity_scores, corpus)
        assert len(rows) == len(read_rows(corpora[corpus]))
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0, 0], False), ([1], True)]
)
def test_single_class_model_predicts_that_class_with_constant_score(labels, toxic):
    buckets, offsets = hash_words(pa.array(["a b", "a c"]))
    model = TextCnn(
        np.split(buckets, offsets[1:])[: len(labels)],
        np.array(labels, int),
        CnnSettings(),
    )
    (score,) = set(model.scores(buckets, offsets))
    assert (score > 0.5) == toxic


def test_per_language_thresholds_separate_classes(spark, frame):
    ranges = {
        "shy": (0.1, 0.3),
        "loud": (0.7, 0.9),
        "plain": (0.2, 0.8),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in ranges.items()
        for toxic in [0, 1] * 5
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.3, 1)]
    langs, scores, labels = zip(*rows)
    scored_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(rows)), "lang": langs, "score": scores})
    )
    labels_df = frame([(n, None, toxic) for n, toxic in enumerate(labels)], "labels")
    flagged = flag_toxic(
        scored_df, calibrate_thresholds(scored_df, labels_df)
    ).collect()
    expected = {"shy": 0.3, "loud": 0.701, "plain": 0.5, "rare": 0.5, None: 0.5}
    assert {row.lang: row.threshold for row in flagged} == expected
    assert all(
        row.flagged == labels[row.doc_id]
        for row in flagged
        if row.lang in ("shy", "loud")
    )
