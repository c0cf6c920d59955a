"""Subword segmentation lattices with a vectorized forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.llm.arrays import lengths_to_bounds, rows_of, unpack
from shelfrank.llm.vocabulary import Vocabulary

# Number of lattice columns per band, the batch of edges that is built at one time.
BAND_COLUMNS = 1 << 15


class PieceTrie:
    """A trie of reversed pieces. A byte with no matching text piece falls back to its byte id."""

    def __init__(self, vocabulary: Vocabulary):
        self.lengths = vocabulary.lengths
        piece_bytes = vocabulary.spellings.to_pylist()
        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        for piece in np.r_[
            np.flatnonzero(vocabulary.is_byte), np.flatnonzero(vocabulary.is_text)
        ]:
            state = 0
            for byte in reversed(piece_bytes[piece]):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece
        self._moves = pd.Index(list(transitions))
        self.pieces = np.full(len(transitions) + 1, -1, np.int32)
        self.pieces[list(piece_by_state)] = list(piece_by_state.values())

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each state by the preceding byte, returning 0 if no piece has that suffix."""
        return self._moves.get_indexer(states << 8 | data) + 1


class EdgeBatch(NamedTuple):
    """Incoming edges for a range of columns, sorted by target node, then longest piece first.

    ``columns`` holds each column's node offsets and ``edge_bounds`` each node's edge offsets.
    """

    columns: np.ndarray
    edge_bounds: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def steps(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each column's node slice, incoming edge slice and per-node offsets into it."""
        for start, stop in pairwise(self.columns.tolist()):
            bounds = self.edge_bounds[start - self.columns[0] :][: stop - start + 1]
            yield slice(start, stop), slice(bounds[0], bounds[-1]), bounds[
                :-1
            ] - bounds[0]


class Lattice:
    """Lattices for a batch of non-empty strings: one node per byte boundary, one edge per piece.

    A column holds the nodes at the same byte offset in every string that is long enough. Nodes are
    numbered in column-major order, so one array operation advances all strings. Edges of very long
    strings are built in bands of columns. An edge may start in the previous band, so no
    segmentation is lost.
    """

    def __init__(self, trie: PieceTrie, strings: pa.Array):
        self._trie, (self._data, bounds) = trie, unpack(strings)
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        self._starts = bounds[longest_first]
        self._columns = lengths_to_bounds(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        self.last_nodes = self._columns[lengths] + np.argsort(longest_first)
        self._band_starts = range(1, len(self._columns) - 1, BAND_COLUMNS)
        self._first_band = self._make_band(1)

    def _make_band(self, first_column: int) -> EdgeBatch:
        columns = self._columns[first_column : first_column + BAND_COLUMNS + 1]
        column = (first_column + rows_of(columns)).astype(np.int32)
        string_idx = (
            np.arange(columns[0], columns[-1]) - self._columns[column]
        ).astype(np.int32)
        position = self._starts[string_idx] + column

        nodes = np.arange(len(column), dtype=np.int32)
        states = np.zeros(len(nodes), np.int64)
        matches = []
        for length in count(1):
            states = self._trie.step(states, self._data[position[nodes] - length])
            pieces = self._trie.pieces[states]
            ends = nodes[pieces >= 0]
            starts = self._columns[column[ends] - length] + string_idx[ends]
            matches.append((starts.astype(np.int32), ends, pieces[pieces >= 0]))
            is_active = (states > 0) & (column[nodes] > length)
            if not is_active.any():
                break
            nodes = nodes[is_active]
            states = states[is_active]
        sources, targets, pieces = map(np.concatenate, zip(*reversed(matches)))
        order = np.argsort(targets, kind="stable")
        edge_bounds = lengths_to_bounds(np.bincount(targets, minlength=len(column)))
        targets = targets[order] + int(columns[0])
        return EdgeBatch(columns, edge_bounds, sources[order], targets, pieces[order])

    def _band(self, first_column: int) -> EdgeBatch:
        return self._first_band if first_column == 1 else self._make_band(first_column)

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths to each node."""
        log_alpha = np.zeros(self._columns[-1])
        for band in map(self._band, self._band_starts):
            weights = log_weights[band.pieces]
            for nodes, edges, offsets in band.steps():
                path_scores = log_alpha[band.sources[edges]] + weights[edges]
                log_alpha[nodes] = np.logaddexp.reduceat(path_scores, offsets)
        return log_alpha

    def log_totals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each string."""
        return self._forward(log_weights)[self.last_nodes]

    def backward_chances(
        self, log_weights: np.ndarray
    ) -> Iterator[tuple[EdgeBatch, np.ndarray]]:
        """Yield the bands in reverse order, with each edge's probability given its target node."""
        log_alpha = self._forward(log_weights)
        for band in map(self._band, reversed(self._band_starts)):
            path_scores = log_alpha[band.sources] + log_weights[band.pieces]
            yield band, np.exp(path_scores - log_alpha[band.targets])

    def expected_counts(
        self, log_weights: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``occurrences``."""
        counts = np.zeros(len(log_weights))
        node_counts = np.zeros(self._columns[-1])
        node_counts[self.last_nodes] = occurrences
        for band, edge_counts in self.backward_chances(log_weights):
            for _, edges, _ in reversed(list(band.steps())):
                edge_counts[edges] *= node_counts[band.targets[edges]]
                np.add.at(node_counts, band.sources[edges], edge_counts[edges])
            counts += np.bincount(band.pieces, edge_counts, len(counts))
        return counts
