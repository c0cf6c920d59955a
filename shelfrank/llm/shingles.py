"""Exact Jaccard similarity over sets of word shingles, computed locally within a task."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfrank.llm.arrays import lengths_to_bounds, changes, pack, rows_of, unpack
from shelfrank.llm.words import Words, window_hashes, window_starts

CELLS_PER_BATCH = 1 << 22

Texts = pa.Array | pa.ChunkedArray


def _count_intersections(
    elements: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection sizes (valid only off the diagonal) and the size of each set."""
    n_sets = len(bounds) - 1
    cells = np.sort(
        np.unique(elements, return_inverse=True)[1] * n_sets + rows_of(bounds)
    )
    columns, rows = np.divmod(cells[changes(cells)], n_sets)
    sizes = np.bincount(rows)
    is_shared = np.bincount(columns)[columns] > 1
    columns = np.cumsum(changes(columns[is_shared])) - 1
    rows = rows[is_shared]
    intersections = np.zeros((n_sets, n_sets), np.int64)
    step = max(CELLS_PER_BATCH // n_sets, 1)
    for start in range(0, columns.max(initial=-1) + 1, step):
        batch = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_sets, columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections, sizes


@dataclass(frozen=True)
class Similarity:
    """Links texts whose ``size``-word shingles have Jaccard similarity >= ``threshold``."""

    size: int
    threshold: Fraction

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes and per-text bounds, padding short texts to one shingle."""
        words = Words(texts)
        padding = np.maximum(self.size - np.diff(words.bounds), 0)
        hashes = np.insert(words.hashes(), words.bounds[1:].repeat(padding), 0)
        starts, bounds = window_starts(
            words.bounds + lengths_to_bounds(padding), self.size
        )
        return window_hashes(hashes, self.size)[starts], bounds

    def _sets(self, texts: Texts) -> list[np.ndarray]:
        elements, bounds = self.shingles(texts)
        sorted_hashes = map(np.sort, np.split(elements, bounds[1:])[:-1])
        return [hashes[changes(hashes)] for hashes in sorted_hashes]

    def as_lists(self, texts: Texts) -> pa.Array:
        """Return each text's distinct shingles as signed hashes."""
        return pa.array(
            [hashes.view(np.int64) for hashes in self._sets(texts)],
            pa.list_(pa.int64()),
        )

    def reached[Counts: (np.ndarray, Column)](
        self, intersection: Counts, union: Counts
    ) -> Counts:
        """Return whether the intersection and union sizes meet the Jaccard threshold."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def links(self, texts: Texts) -> np.ndarray:
        """Return the boolean adjacency matrix of linked texts, without self-links."""
        intersections, sizes = _count_intersections(*self.shingles(texts))
        adjacency = self.reached(intersections, sizes[:, None] + sizes - intersections)
        np.fill_diagonal(adjacency, False)
        return adjacency

    def differences(
        self, texts: Texts, reference_texts: Texts
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's symmetric difference from the consensus set, and its *excess*.

        The consensus set holds the shingles found in a majority of ``reference_texts``. Two texts'
        intersection is at least the consensus minus what either lacks, and their union is at most
        the consensus plus what either adds. Each text may use half of the slack allowed by the
        threshold; its excess is the amount beyond that. Any two texts without excess are linked.
        """
        elements, counts = np.unique(
            np.concatenate(self._sets(reference_texts)), return_counts=True
        )
        consensus = elements[2 * counts > len(reference_texts)]
        sets = self._sets(texts)
        diffs = [np.setxor1d(hashes, consensus, assume_unique=True) for hashes in sets]
        sizes, diff_sizes = (
            np.array(list(map(len, arrays)), np.int64) for arrays in (sets, diffs)
        )
        n_added = (diff_sizes + sizes - len(consensus)) // 2
        intersection = len(consensus) - 2 * (diff_sizes - n_added)
        union = len(consensus) + 2 * n_added
        excess = (
            union * self.threshold.numerator - intersection * self.threshold.denominator
        )
        return (
            pack(
                np.concatenate([consensus[:0], *diffs]), lengths_to_bounds(diff_sizes)
            ),
            excess,
        )

    def links_by_difference(self, differences: Texts, excess: np.ndarray) -> np.ndarray:
        """Compute :meth:`links` from differences; each shared difference offsets some excess."""
        intersections, _ = _count_intersections(*unpack(differences, np.uint64))
        slack_per_match = 2 * (self.threshold.numerator + self.threshold.denominator)
        adjacency = slack_per_match * intersections >= excess[:, None] + excess
        np.fill_diagonal(adjacency, False)
        return adjacency
