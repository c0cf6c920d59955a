"""Language identification using per-language unigram models over a fixed subword vocabulary.

The forward algorithm marginalizes a text's likelihood over all segmentations, so no language is
penalized by one particular tokenization. Piece probabilities are fitted with
expectation-maximization (EM) on the same lattices. Texts are lowercased, and pre-tokens without a
letter, such as numbers and punctuation, are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import iter_row_slices
from shelfrank.llm.columns import CHUNK_BYTES, Arrays, chunks, with_arrow_columns
from shelfrank.llm.lattice import Lattice, PieceTrie
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PSEUDO_COUNT = 0.01


def _iter_parts_with_letters(
    vocabulary: Vocabulary, texts: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct pre-tokens that contain a letter, one chunk at a time.

    Each item also holds the pre-token index and the text index of every occurrence.
    """
    tokens = vocabulary.pre_tokens(pc.utf8_lower(texts))
    text_idx = tokens.texts()
    for chunk in iter_row_slices(tokens.cuts, 2 * CHUNK_BYTES):
        strings, inverse = tokens.distinct(chunk)
        has_letter = pc.match_substring_regex(strings.view(pa.string()), r"\pL")
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        if has_letter.any():
            mask = has_letter[inverse]
            filtered_idx = np.cumsum(has_letter) - 1
            yield strings.filter(has_letter), filtered_idx[inverse[mask]], text_idx[
                chunk
            ][mask]


@dataclass(frozen=True)
class LanguageModel:
    """The log prior and per-piece log probabilities for each of ``languages``."""

    vocabulary: Vocabulary
    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def _predict(self, texts: pa.Array) -> Arrays:
        uniform_model = np.full(len(self.vocabulary), -np.log(len(self.vocabulary)))
        models = [*self.log_probabilities, uniform_model]
        log_priors = np.append(self.log_priors, self.log_priors.min())
        log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
        has_letter = np.zeros(len(texts), bool)
        for strings, inverse, text_idx in _iter_parts_with_letters(
            self.vocabulary, texts
        ):
            lattice = Lattice(self.trie, strings)
            has_letter[text_idx] = True
            for total, model in zip(log_joint, models):
                total += np.bincount(
                    text_idx, lattice.log_totals(model)[inverse], len(texts)
                )
        known_log_joint = log_joint[:-1]
        score = np.exp(
            known_log_joint.max(axis=0) - np.logaddexp.reduce(log_joint, axis=0)
        )
        predictions = pa.array(self.languages).take(known_log_joint.argmax(axis=0))
        return pc.if_else(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, score, 0.0
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the full text's most likely language, and its posterior ``score``.

        The posterior includes a uniform background model, so a text in an unknown language scores
        near 0. Ties are broken by language name, ascending. Null texts and texts without letters
        get ``und`` with score 0, as does every text if the model has no languages. Each text must
        fit in one task. All segmentations are included, however long a pre-token is.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        text = F.make_valid_utf8("text")
        return with_arrow_columns(
            docs, self._predict, "lang_pred string, score double", text
        )


def _count_parts(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        raw_batch[chunk] for raw_batch in batches for chunk in chunks(raw_batch["text"])
    ):
        languages = batch["language"].to_numpy()
        for parts, inverse, text_idx in _iter_parts_with_letters(
            vocabulary, batch["text"]
        ):
            keys, counts = np.unique(
                languages[text_idx] * len(parts) + inverse, return_counts=True
            )
            language, part_idx = np.divmod(keys, len(parts))
            yield pa.record_batch(
                {"language": language, "part": parts.take(part_idx), "n": counts}
            )


def _compute_expected_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in np.unique(batch["language"]):
            lang_rows = batch.filter(pc.equal(batch["language"], language))
            lattice = Lattice(trie, lang_rows["part"])
            counts = lattice.expected_counts(
                log_probabilities[language], lang_rows["n"].to_numpy()
            )
            pieces = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * len(counts) + pieces, "uses": counts[pieces]}
            )


def _run_em_step(
    parts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per language and piece to the driver."""
    e_step = partial(_compute_expected_counts, trie, log_probabilities)
    expected_counts = parts.mapInArrow(e_step, "cell long, uses double")
    totals = expected_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.full(log_probabilities.shape, PSEUDO_COUNT)
    counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    bytes_per_language: int = 8 << 20,
    steps: int = 3,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Priors are computed from all such rows. Piece probabilities are fitted on a deduplicated,
    hash-based sample of whole texts, averaging ``bytes_per_language`` bytes per language, or on
    all texts of a smaller language. The model is sent to every task, so more than
    ``MAX_LANGUAGES`` languages raise a ``ValueError``.
    """
    spark = docs.sparkSession
    trie = PieceTrie(vocabulary)
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    stats = labelled.groupBy("lang").agg(
        F.count("*").alias("n_docs"),
        F.greatest(
            bytes_per_language / F.sum(F.octet_length("text")), F.min(draw)
        ).alias("share"),
    )
    stats = stats.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different values"
        )

    uniform_log_prob = -np.log(len(vocabulary))
    log_probabilities = np.full(
        (len(stats), len(vocabulary)), uniform_log_prob, np.float32
    )
    if len(stats):
        fractions = spark.createDataFrame(
            stats.append_column("language", [np.arange(len(stats))])
        )
        sampled = labelled.join(F.broadcast(fractions), "lang").filter(
            draw <= F.col("share")
        )
        parts = (
            sampled.select("language", "text")
            .distinct()
            .mapInArrow(
                partial(_count_parts, vocabulary), "language long, part binary, n long"
            )
        )
        parts = parts.groupBy("language", "part").agg(F.sum("n").alias("n"))
        with scratch_scope(spark):
            parts = materialize(parts, "parts")
            for _ in range(steps):
                log_probabilities = _run_em_step(parts, trie, log_probabilities)
    languages = stats["lang"].to_pylist()
    n_docs = stats["n_docs"].to_numpy()
    log_priors = np.log(n_docs / n_docs.sum())
    return LanguageModel(vocabulary, trie, languages, log_priors, log_probabilities)
