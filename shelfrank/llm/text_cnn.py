"""A small convolutional text classifier (Kim, 2014) over hashed words, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.arrays import lengths_to_bounds, ranges
from shelfrank.llm.words import Words

# A single hash collision can dominate a max-pooled score, so use many buckets, stored sparsely.
BUCKET_BITS = 28
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
WINDOWS_PER_BATCH = 8192
TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    Both learning rates are halved whenever the mean loss over ``period_steps`` steps improves by
    less than ``least_gain``. Training stops after ``halvings`` such reductions.
    """

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 2
    period_steps: int = 60
    least_gain: float = 0.002
    halvings: int = 5
    batch_size: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.5
    decay: float = 0.0005
    word_dropout: float = 0.05
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each lowercased alphanumeric word, and per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words(normalized, IS_WORD_BYTE)
    return (words.hashes() >> 64 - BUCKET_BITS).astype(np.int32), words.bounds


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class TextCnn:
    """A text CNN with embeddings, multi-width filters, ReLU, k-max pooling and a logistic output.

    Pooling keeps each filter's top k activations to distinguish an isolated word from a pattern.
    Only buckets seen in at least two training texts get an embedding. Other buckets and padding map
    to the last row, which is fixed at zero. Filters are zero-padded to the maximum width.
    """

    def __init__(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
    ):
        """Train on each text's word buckets and binary label."""
        rng = np.random.default_rng(settings.seed)
        self._span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._taps = np.repeat(
            np.arange(self._span) < widths[:, None], settings.dimensions, axis=1
        )
        self.filters = (rng.normal(0, 0.1, self._taps.shape) * self._taps).astype(
            np.float32
        )
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros((settings.maxima, len(widths)), np.float32)
        self.intercept = np.log(
            [(labels.sum() + 0.5) / ((1 - labels).sum() + 1)], dtype=np.float32
        )

        self._buckets, log_odds = self._word_evidence(texts, labels)
        shape = (len(log_odds) + 1, settings.dimensions)
        self.embeddings = rng.normal(0, 0.01, shape).astype(np.float32)
        self.embeddings[:-1, 0], self.embeddings[-1] = log_odds, 0
        self.losses: list[float] = []
        if 0 < labels.sum() < len(labels):
            self._train([self.rows_of(text) for text in texts], labels, settings, rng)

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's embedding row index, or -1 if it is out of vocabulary."""
        return self._buckets.get_indexer(buckets)

    @staticmethod
    def _word_evidence(
        texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[pd.Index, np.ndarray]:
        """Return buckets seen in multiple texts and their log odds ratios, shrunk to 0 if noisy.

        Initializing one dimension from these helps pooling find predictive words in long texts.
        """
        distinct = [np.unique(text) for text in texts]
        buckets, inverse, freq = np.unique(
            np.concatenate([np.empty(0, np.int32), *distinct]),
            return_inverse=True,
            return_counts=True,
        )
        n_pos = np.bincount(
            inverse, np.repeat(labels, [len(ids) for ids in distinct]), len(freq)
        )
        prior = (labels.sum() + 1) / (len(labels) + 2)
        log_odds = np.log((n_pos + 1) / ((freq - n_pos) * prior / (1 - prior) + 1))
        bucket_rate = (n_pos + prior) / (freq + 1)
        log_likelihood_ratio = n_pos * np.log(bucket_rate / prior)
        log_likelihood_ratio += (freq - n_pos) * np.log((1 - bucket_rate) / (1 - prior))
        confidence = _sigmoid(log_likelihood_ratio - np.log(len(freq) + 1))
        return pd.Index(buckets[freq > 1]), (confidence * log_odds)[freq > 1]

    def _windows(
        self, rows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of each window of the padded texts, and per-text offsets."""
        padded_bounds = bounds + self._span * np.arange(len(bounds))
        padded = np.full(padded_bounds[-1] + self._span - 1, -1)
        padded[ranges(padded_bounds[:-1] + self._span, np.diff(bounds))] = rows
        return sliding_window_view(padded, self._span), padded_bounds

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (
            self.filters
            @ self.embeddings.take(windows, axis=0).reshape(len(windows), -1).T
        )

    def _strongest(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the top-k windows, indexed by text, rank and filter."""
        windows, bounds = self._windows(rows, bounds)
        k = len(self.weights)
        filters = np.arange(len(self.filters))
        best = np.full((len(bounds) - 1, 2 * k, len(filters)), -np.inf, np.float32)
        indices = np.zeros(best.shape, np.int64)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            responses = self._responses(windows[start : start + WINDOWS_PER_BATCH])
            for text, lo, hi in _iter_overlapping_rows(
                bounds, start, start + responses.shape[1]
            ):
                segment = responses[:, lo - start : hi - start]
                for slot in range(k, 2 * k):
                    argmax = segment.argmax(axis=1)
                    best[text, slot], indices[text, slot] = (
                        segment[filters, argmax],
                        lo + argmax,
                    )
                    segment[filters, argmax] = -np.inf
                order = np.argsort(-best[text], axis=0, kind="stable")
                best[text], indices[text] = (
                    best[text, order, filters],
                    indices[text, order, filters],
                )
        return windows[indices[:, :k]]

    def _forward(
        self, top_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected windows' embeddings, the pooled activations and the scores."""
        vectors = self.embeddings[top_windows].reshape(*top_windows.shape[:3], -1)
        pooled = np.maximum((vectors * self.filters).sum(axis=3) + self.biases, 0)
        logits = (pooled * self.weights).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.intercept
        return vectors, pooled, _sigmoid(logits)

    def gradients(
        self,
        rows: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[float, list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the cross-entropy loss, weighted by ``sample_weights``, and its gradients.

        Returns the loss, the dense gradients (filters, biases, weights and intercept), the pooled
        embedding indices, and the gradients for those embeddings.
        """
        top_windows = self._strongest(rows, bounds)
        vectors, pooled, scores = self._forward(top_windows)
        errors = (scores - labels) * sample_weights
        conv_grads = (errors[:, None, None] * self.weights * (pooled > 0))[..., None]
        dense_grads = [
            (conv_grads * vectors).sum(axis=(0, 1)) * self._taps,
            conv_grads.sum(axis=(0, 1, 3)),
            np.tensordot(errors, pooled, 1),
            errors.sum(keepdims=True),
        ]
        word_grads = (conv_grads * self.filters).reshape(top_windows.size, -1)
        loss = -sample_weights @ np.log(
            np.where(labels, scores, 1 - scores).clip(1e-12)
        )
        return loss, dense_grads, top_windows.ravel(), word_grads

    def _train(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy on balanced batches, using SGD for embeddings and Adam elsewhere."""
        params = [self.filters, self.biases, self.weights, self.intercept]
        decays = [settings.decay, 0, settings.decay, 0]
        moments = [np.zeros((2, *param.shape)) for param in params]
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        lengths = np.array(list(map(len, texts)))
        n_halvings, best_loss = 0, np.inf
        for step in count(1):
            sampled = [
                rng.choice(indices, settings.batch_size // 2)
                for indices in class_indices
            ]
            batch, counts = np.unique(sampled, return_counts=True)
            rows = np.concatenate([texts[index] for index in batch])
            rows[rng.random(len(rows)) < settings.word_dropout] = -1
            loss, gradients, words, word_grads = self.gradients(
                rows,
                lengths_to_bounds(lengths[batch]),
                labels[batch],
                counts / counts.sum(),
            )
            lr_scale = 0.5**n_halvings
            np.subtract.at(
                self.embeddings, words, lr_scale * settings.embedding_rate * word_grads
            )
            self.embeddings[-1] = 0
            for param, (mean, mean_sq), gradient, decay in zip(
                params, moments, gradients, decays
            ):
                gradient = gradient + decay * param
                mean += 0.1 * (gradient - mean)
                mean_sq += 0.001 * (gradient**2 - mean_sq)
                rms = np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8
                param -= (
                    lr_scale * settings.learning_rate * mean / (1 - 0.9**step) / rms
                )

            self.losses.append(loss)
            if step % settings.period_steps == 0:
                recent_loss = np.mean(self.losses[-settings.period_steps :])
                n_halvings += not recent_loss < best_loss - settings.least_gain
                best_loss = min(best_loss, recent_loss)
                if n_halvings == settings.halvings:
                    return

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        rows, scores = self.rows_of(buckets), []
        for start in range(0, len(bounds) - 1, TEXTS_PER_BATCH):
            offsets = bounds[start : start + TEXTS_PER_BATCH + 1]
            scores.append(
                self._forward(
                    self._strongest(
                        rows[offsets[0] : offsets[-1]], offsets - offsets[0]
                    )
                )[2]
            )
        return np.concatenate(scores)


def _iter_overlapping_rows(
    bounds: np.ndarray, start: int, end: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each row that overlaps ``[start, end)``, with its bounds clipped to that range."""
    first = np.searchsorted(bounds, start, "right") - 1
    last = np.searchsorted(bounds, end)
    for row, span in enumerate(
        pairwise(bounds[first : last + 1].clip(start, end).tolist()), first
    ):
        yield row, *span
