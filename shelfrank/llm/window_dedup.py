"""Cross-document passage deduplication with a count-min sketch prefilter.

1. Each block of documents sketches the document frequency of its word windows (n-grams). A useful
   sketch of a large corpus does not fit on one machine, so it is hash-partitioned into slices, each
   merged in its own task from the blocks' sparse partial sketches. Counts are never underestimated.
2. Only windows with an estimated count of at least two are grouped exactly, by 128-bit fingerprint,
   to find the earliest document containing each.
3. Each block removes the windows that occur in an earlier document.

Most windows are unique and cost four bytes of shuffle. Even a window found in a third of all
documents is sent only once per block. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    lengths_to_bounds,
    changes,
    span_mask,
    pack,
    ranges,
    rows_of,
    runs,
    unpack,
)
from shelfrank.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    process_requests_by_slice,
    slice_hashes,
)
from shelfrank.llm.columns import Arrays
from shelfrank.llm.words import (
    Words,
    mix,
    hash_multipliers,
    window_hashes,
    window_starts,
)

# A reply holds one flag per distinct window of a block, starting at index `first`.
REPLY_SCHEMA = "block int, first long, flags binary"
SKETCH_PART_SCHEMA = "slice int, first long, addresses binary, counts binary"
CANDIDATE_SCHEMA = (
    "slice int, first long, flags binary, high binary, low binary, doc_ids binary"
)


class CountMinSketch:
    """``depth`` rows of ``width`` counters that saturate at 255. Each hash maps to one per row."""

    def __init__(self, depth: int, width: int):
        self._counters = np.zeros((depth, width), np.uint8)

    def _cells(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        depth, width = self._counters.shape
        for row, multiplier in zip(self._counters, hash_multipliers(depth)):
            yield row, ((hashes * multiplier >> 32) * np.uint64(width) >> 32).view(
                np.int64
            )

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Merge sparse sketches, given as 32-bit hashes and their counts."""
        for row, cells in self._cells(hashes):
            sums = row.astype(np.uint32)
            np.add.at(sums, cells, counts.astype(np.uint32))
            row[:] = np.minimum(sums, 255, out=sums)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the count of each hash, capped at 255."""
        return np.min([row[cells] for row, cells in self._cells(hashes)], axis=0)


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group equal fingerprints, numbering the groups in sorted order.

    Returns each fingerprint's group id, and each group's representative index and minimum doc id.
    """
    order = np.argsort(high)
    is_first = changes(high[order])
    if (changes(low[order]) & ~is_first).any():
        order = np.lexsort((low, high))
        is_first |= changes(low[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_first) - 1
    group_starts = np.flatnonzero(is_first)
    return (
        groups,
        order[group_starts],
        np.minimum.reduceat(doc_ids[order], group_starts),
    )


class _Windows:
    """A block's word windows and their distinct fingerprints, sorted by hash."""

    def __init__(self, block: pa.Table, size: int):
        self.words = Words(block["text"])
        starts, bounds = window_starts(self.words.bounds, size)
        rows = rows_of(bounds)
        has_id = block["doc_id"].is_valid().to_numpy()[rows]
        self.starts = starts[has_id]
        doc_ids = block["doc_id"].fill_null(0).to_numpy()[rows[has_id]]
        hashes = self.words.hashes()
        high, low = (
            window_hashes(lane, size)[self.starts] for lane in (hashes, mix(~hashes))
        )
        self.groups, representatives, self.first_ids = _group_fingerprints(
            high, low, doc_ids
        )
        self.high = high[representatives]
        self.low = low[representatives]
        self.follows_in_block = doc_ids > self.first_ids[self.groups]

    def flagged(self, replies: pa.Table) -> np.ndarray:
        """Return a boolean mask of the distinct windows flagged in ``replies``."""
        flags, bounds = unpack(replies["flags"], bool)
        mask = np.zeros(len(self.high), bool)
        mask[ranges(replies["first"].to_numpy(), np.diff(bounds))] = flags
        return mask


def _build_replies(requests: pa.Table, flags: np.ndarray, bounds: np.ndarray) -> Arrays:
    any_flagged = np.logical_or.reduceat(flags, bounds[:-1])
    columns = (requests["block"], requests["first"], pack(flags, bounds))
    return [column.filter(any_flagged) for column in columns]


def _sketch_block(size: int, n_slices: int, block: pa.Table) -> Arrays:
    windows = _Windows(block, size)
    counts = np.ones(len(windows.high), np.uint8)
    counts[windows.groups[windows.follows_in_block]] = 2
    slices, bounds = slice_hashes(windows.high, n_slices)
    return (
        slices,
        bounds[:-1],
        pack(windows.low.astype(np.uint32), bounds),
        pack(counts, bounds),
    )


def _merge_sketches(depth: int, counters_per_window: float, parts: pa.Table) -> Arrays:
    hashes, bounds = unpack(parts["addresses"], np.uint32)
    sketch = CountMinSketch(depth, int(counters_per_window * len(hashes)) + 1)
    sketch.merge(hashes, unpack(parts["counts"])[0])
    return _build_replies(parts, sketch.estimate(hashes) > 1, bounds)


def _emit_candidates(
    size: int, n_slices: int, block: pa.Table, replies: pa.Table
) -> Arrays:
    windows = _Windows(block, size)
    flags = windows.flagged(replies)
    slices, bounds = slice_hashes(windows.high, n_slices)
    offsets = lengths_to_bounds(flags)[bounds]
    payload = [
        pack(arr[flags], offsets)
        for arr in (windows.high, windows.low, windows.first_ids)
    ]
    columns = [pa.array(slices), pa.array(bounds[:-1]), pack(flags, bounds), *payload]
    return [column.filter(np.diff(offsets) > 0) for column in columns]


def _find_duplicate_windows(suspects: pa.Table) -> Arrays:
    high, low, doc_ids = (
        unpack(suspects[name], np.int64)[0] for name in ("high", "low", "doc_ids")
    )
    groups, _, min_doc_ids = _group_fingerprints(high, low, doc_ids)
    is_candidate, bounds = unpack(suspects["flags"], bool)
    is_duplicate = np.zeros(len(is_candidate), bool)
    is_duplicate[is_candidate] = doc_ids > min_doc_ids[groups]
    return _build_replies(suspects, is_duplicate, bounds)


def _remove_block_duplicates(size: int, block: pa.Table, replies: pa.Table) -> Arrays:
    windows = _Windows(block, size)
    words = windows.words
    dup_starts = windows.starts[
        windows.follows_in_block | windows.flagged(replies)[windows.groups]
    ]
    is_removed = span_mask(dup_starts, dup_starts + size, len(words.starts))

    # Also remove each passage's trailing whitespace, or its leading whitespace if it ends the text.
    run_starts, run_ends = runs(is_removed, words.bounds)
    starts = words.starts[run_starts]
    ends = words.ends[run_ends - 1]
    has_next = ~np.isin(run_ends, words.bounds)
    is_suffix = ~has_next & ~np.isin(run_starts, words.bounds)
    ends[has_next], starts[is_suffix] = (
        words.starts[run_ends[has_next]],
        words.ends[run_starts[is_suffix] - 1],
    )

    shifts = lengths_to_bounds(ends - starts)[
        np.searchsorted(starts, words.text_bounds)
    ]
    deduped = pack(
        words.data[~span_mask(starts, ends, len(words.data))],
        words.text_bounds - shifts,
    )
    texts = pc.if_else(block["text"].is_valid(), deduped, None)
    return (
        texts,
        np.diff(words.bounds),
        np.diff(lengths_to_bounds(is_removed)[words.bounds]),
    )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 13,
    sketch_depth: int = 3,
    counters_per_window: float = 4.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove word windows from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``n_words`` and ``n_removed``. Words are split on ASCII whitespace and compared without
    normalization, and duplicates are detected on the original input. Remaining text keeps its
    spacing. Null, empty and short texts are unchanged. Repeats within a text or across rows with
    the same id do not trigger removal, and rows with a null id are excluded from matching. Sketch
    size affects only performance. Texts are never truncated, so each must fit in task memory.
    """
    blocks = Blocks(docs, block_bytes)
    sketches = blocks.ask(
        partial(_sketch_block, window_words, blocks.n_slices), SKETCH_PART_SCHEMA
    )
    merge = partial(_merge_sketches, sketch_depth, counters_per_window)
    estimates = process_requests_by_slice(sketches, merge, REPLY_SCHEMA)
    emit_candidates = partial(_emit_candidates, window_words, blocks.n_slices)
    candidates = blocks.ask(emit_candidates, CANDIDATE_SCHEMA, estimates)
    duplicates = process_requests_by_slice(
        candidates, _find_duplicate_windows, REPLY_SCHEMA
    )
    schema = "text binary, n_words long, n_removed long"
    deduped = blocks.finish(
        partial(_remove_block_duplicates, window_words), schema, duplicates
    )
    return deduped.withColumn("text", F.col("text").cast("string"))
