"""Split benchmark items into pieces, accounting for phrases shared by many items.

Any ``k + 1`` disjoint pieces suffice for an item with up to ``k`` errors. Pieces and piece groups
never cross a shared phrase boundary, so a phrase is split the same way in most items containing it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfrank.llm.arrays import lengths_to_bounds, span_mask, ranges

GROUP_PIECES = 4
# Minimum length and number of occurrences across the items for a phrase to count as shared.
PHRASE_CHARS = 24
MIN_PHRASE_OCCURRENCES = 32
# Shorter pieces produce so many false positives that verifying their items directly is cheaper.
MIN_PIECE_CHARS = 4
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

Span = tuple[int, int]
# An item index and the boundary offsets of adjacent pieces in that item.
Group = tuple[int, tuple[int, ...]]


class PieceLayout(NamedTuple):
    """The piece groups for a list of items.

    Attributes:
        telling: Selective groups, where a match makes the item a candidate.
        shared: Groups within shared phrases. Including these, each item has ``k + 1`` pieces.
        short: Another ``k + 1`` pieces per item with shared groups, all outside shared phrases.
    """

    telling: list[Group]
    shared: list[Group]
    short: list[Group]


def _shared_phrase_masks(items: list[str]) -> list[np.ndarray]:
    """Return each item's shared-phrase character mask. Hash collisions only shift split points."""
    code_points = np.frombuffer("".join(items).encode("utf-32-le"), np.uint32)
    bounds = lengths_to_bounds(np.array(list(map(len, items))))
    hashes = np.zeros(max(len(code_points) - PHRASE_CHARS + 1, 0), np.uint64)
    for offset in range(PHRASE_CHARS):
        hashes *= HASH_BASE
        hashes += code_points[offset : offset + len(hashes)]
    starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - PHRASE_CHARS + 1, 0))
    unique_hashes, counts = np.unique(hashes[starts], return_counts=True)
    phrase_starts = starts[
        np.isin(hashes[starts], unique_hashes[counts >= MIN_PHRASE_OCCURRENCES])
    ]
    return np.split(
        span_mask(phrase_starts, phrase_starts + PHRASE_CHARS, len(code_points)),
        bounds[1:-1],
    )


def _groups(spans: list[Span], n_pieces: int) -> Iterator[tuple[int, ...]]:
    """Split spans into pieces, maximizing the minimum length, and group the pieces of each span."""
    sizes = [end - start for start, end in spans]
    total_size = sum(sizes)
    piece_counts = [size * n_pieces // total_size for size in sizes]
    for _ in range(n_pieces - sum(piece_counts)):
        piece_counts[
            max(range(len(spans)), key=lambda i: sizes[i] / (piece_counts[i] + 1))
        ] += 1
    for (start, _), size, count in zip(spans, sizes, piece_counts):
        if count:
            bounds = tuple(start + size * piece // count for piece in range(count + 1))
            n_groups = max(count // GROUP_PIECES, 1)
            for first, last in pairwise(
                count * n // n_groups for n in range(n_groups + 1)
            ):
                yield bounds[first : last + 1]


def build_piece_layout(items: list[str], error_limits: list[int]) -> PieceLayout:
    """Split items into piece groups. Each item must be longer than its error limit.

    An item with too little unshared text for ``short`` pieces gets only ``telling`` groups.
    """
    layout = PieceLayout([], [], [])
    for item_index, (in_phrase, max_errors) in enumerate(
        zip(_shared_phrase_masks(items), error_limits)
    ):
        phrase_bounds = np.flatnonzero(in_phrase[1:] != in_phrase[:-1]) + 1
        spans = list(pairwise([0, *phrase_bounds.tolist(), len(in_phrase)]))
        unshared_spans = [span for span in spans if not in_phrase[span[0]]]
        fits_short_pieces = sum(
            end - start for start, end in unshared_spans
        ) >= MIN_PIECE_CHARS * (max_errors + 1)
        shared = []
        for bounds in _groups(spans, max_errors + 1):
            (
                shared if fits_short_pieces and in_phrase[bounds[0]] else layout.telling
            ).append((item_index, bounds))
        if shared:
            layout.shared.extend(shared)
            layout.short.extend(
                (item_index, bounds)
                for bounds in _groups(unshared_spans, max_errors + 1)
            )
    return layout
