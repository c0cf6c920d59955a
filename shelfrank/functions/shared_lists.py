"""Weighted sums of neighbor lists shared by many visitors, computed per shuffled block."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from shelfrank.functions.adjacency import get_chunk_entries
from shelfrank.functions.runs import flatten, order_by, order_by_id, places, run_starts

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block id of the long lists. A task reads this block first and caches it for its other blocks.
EXCLUDED_MARKER = -1
# A task's lookup budget for searching long lists, per entry of its visitors' load.
SEARCH_BUDGET = 256

SCORE_SCHEMA = pa.schema(
    {
        "visitorid": pa.int64(),
        "itemid": pa.int64(),
        "score": pa.float64(),
        "rank": pa.int32(),
    }
)


class _LongList:
    """A neighbor list indexed for lookup by item id and for scanning by descending value."""

    def __init__(self, chunks: pa.Table):
        items, values, _ = get_chunk_entries(chunks)
        by_item = np.argsort(items)
        self.items = items[by_item]
        self.values = values[by_item].astype(float, copy=False)
        self.by_strength = np.argsort(-self.values, kind="stable").astype(np.int32)

    def look_up(self, items: np.ndarray) -> np.ndarray:
        idx = self.items.searchsorted(items).clip(max=len(self.items) - 1)
        return np.where(self.items[idx] == items, self.values[idx], 0.0)


WeightedLists = tuple[tuple[_LongList, float], ...]


def _descending_sort_key(score: np.ndarray | float) -> np.ndarray:
    """Return a key that sorts scores in descending order, rounded to 12 decimal places."""
    return -np.rint(score * 1e12)


def _find_top_items(
    weighted_lists: WeightedLists, n: int, budget: int
) -> tuple[np.ndarray | None, int]:
    """Return the top ``n`` items of a weighted sum of lists and the number of lookups used.

    Uses Fagin's threshold algorithm: scan deeper until no unread item can enter the top ``n``. An
    unread item that ties the threshold comes after the next entry of every list, so its id cannot
    be smaller than theirs. Returns None for the items if ``budget`` is exhausted first.
    """
    depth, n_lookups = n, 0
    while True:
        candidates = np.concatenate(
            [lst.items[lst.by_strength[:depth]] for lst, _ in weighted_lists]
        )
        candidates.sort()
        candidates = candidates[run_starts(candidates)]
        sort_keys = _descending_sort_key(
            sum(weight * lst.look_up(candidates) for lst, weight in weighted_lists)
        )
        top_idx = np.argsort(sort_keys, kind="stable")[:n]
        n_lookups += len(candidates) * len(weighted_lists)
        next_entries = [
            (weight * lst.values[idx], lst.items[idx])
            for lst, weight in weighted_lists
            for idx in lst.by_strength[depth : depth + 1]
        ]
        if not next_entries:
            return candidates[top_idx], n_lookups
        next_scores, next_items = zip(*next_entries)
        if (sort_keys[top_idx[-1]], candidates[top_idx[-1]]) < (
            _descending_sort_key(sum(next_scores)),
            max(next_items),
        ):
            return candidates[top_idx], n_lookups
        if n_lookups > budget:
            return None, n_lookups
        depth *= 4


class _Block:
    """A block of visitors and their short lists.

    Each *read* adds a weighted range of list entries to one visitor's scores.
    """

    def __init__(self, rows: pa.Table, long_lists: dict[int, _LongList]):
        visitors = rows.filter(rows["item_id"].is_null())
        chunks = rows.filter(rows["item_id"].is_valid())
        self.ids = visitors["visitorid"].to_numpy()
        self.load = visitors["load"].to_numpy().sum()
        self._entries, self._reads, self._size = [], [], 0

        (seeds, counts), (weights, _) = flatten(visitors["items"]), flatten(
            visitors["values"]
        )
        visitor_indices = np.arange(len(visitors)).repeat(counts)
        is_long = np.isin(seeds, np.fromiter(long_lists, np.int64))
        lists_by_visitor = defaultdict(tuple)
        for visitor_idx, seed, weight in zip(
            visitor_indices[is_long], seeds[is_long], weights[is_long]
        ):
            lists_by_visitor[visitor_idx] += ((long_lists[seed], weight),)
        self._bundles = defaultdict(list)
        for visitor_idx, weighted_lists in lists_by_visitor.items():
            self._bundles[weighted_lists].append(visitor_idx)

        items, values, lengths = get_chunk_entries(chunks)
        offsets = np.append(0, lengths.cumsum())
        source_ids = chunks["item_id"].to_numpy()
        starts, ends = (
            offsets[source_ids.searchsorted(seeds[~is_long], side)]
            for side in ("left", "right")
        )
        self._add(
            items,
            values,
            visitor_indices[~is_long],
            starts,
            ends - starts,
            weights[~is_long],
        )

        excluded_items, self._touched = flatten(visitors["barred"])
        starts = self._touched.cumsum() - self._touched
        self._add(
            excluded_items,
            1.0,
            np.arange(len(visitors)),
            starts,
            self._touched,
            -np.inf,
        )
        self.given_up = np.zeros(len(visitors), bool)

    def _add(self, items, values, visitor_indices, starts, lengths, weights) -> None:
        self._entries.append(np.broadcast_arrays(items, values))
        self._reads.append(
            np.broadcast_arrays(visitor_indices, self._size + starts, lengths, weights)
        )
        self._size += len(items)

    def add_heads(self, n: int, budget: int) -> int:
        """Add each visitor's top long-list items as candidates and return the remaining budget."""
        for weighted_lists, visitor_indices in self._bundles.items():
            depths = n + self._touched[visitor_indices]
            top_items, n_lookups = _find_top_items(weighted_lists, depths.max(), budget)
            budget -= n_lookups
            if top_items is None:
                self.given_up[visitor_indices] = True
            else:
                self._add(
                    top_items,
                    0.0,
                    np.array(visitor_indices),
                    0,
                    depths.clip(max=len(top_items)),
                    1.0,
                )
        return budget

    def _sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the total score of every candidate, sorted by visitor index and then by item."""
        items, values = map(np.concatenate, zip(*self._entries))
        visitor_indices, starts, lengths, weights = map(
            np.concatenate, zip(*self._reads)
        )
        entry_idx = starts.repeat(lengths) + places(lengths)
        visitor_idx = visitor_indices.repeat(lengths)
        item = items[entry_idx]
        order = order_by_id(visitor_idx, item)
        visitor_idx = visitor_idx[order]
        item = item[order]
        pair_starts = run_starts(visitor_idx, item)
        score = np.add.reduceat(
            (values[entry_idx] * weights.repeat(lengths))[order], pair_starts
        )
        visitor_idx = visitor_idx[pair_starts]
        item = item[pair_starts]

        counts = np.bincount(visitor_idx, minlength=len(self.ids))
        offsets = counts.cumsum() - counts
        for weighted_lists, visitor_group in self._bundles.items():
            idx = offsets[visitor_group].repeat(counts[visitor_group]) + places(
                counts[visitor_group]
            )
            codes, unique_items = pd.factorize(item[idx], sort=True)
            score[idx] += sum(
                weight * lst.look_up(unique_items) for lst, weight in weighted_lists
            )[codes]
        return visitor_idx, item, score

    def best(self, n: int) -> pa.RecordBatch:
        """Return the top ``n`` items for each visitor whose search completed."""
        visitor_idx, item, score = self._sums()
        selected = np.flatnonzero((score > 0) & ~self.given_up[visitor_idx])
        selected = selected[
            order_by(
                visitor_idx[selected],
                pd.factorize(_descending_sort_key(score[selected]), sort=True)[0],
            )
        ]
        rank = places(np.bincount(visitor_idx[selected])) + 1
        selected = selected[rank <= n]
        rank = rank[rank <= n].astype(np.int32)
        return pa.record_batch(
            [self.ids[visitor_idx[selected]], item[selected], score[selected], rank],
            SCORE_SCHEMA,
        )


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.Table]]:
    """Group sorted batches into ``(item_id, rows)`` per long list or ``(None, rows)`` per block."""

    def split_batches() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            block = batch["block"].to_numpy()
            source_id = np.where(
                block == EXCLUDED_MARKER, batch["item_id"].fill_null(0).to_numpy(), 0
            )
            for start, end in pairwise([*run_starts(block, source_id), len(batch)]):
                yield (block[start], source_id[start]), batch[start:end]

    for (block, source_id), segments in groupby(
        split_batches(), key=lambda segment: segment[0]
    ):
        yield source_id if block == EXCLUDED_MARKER else None, pa.Table.from_batches(
            [rows for _, rows in segments]
        )


def best_sums(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Yield each visitor's top ``n`` sums, or one null-item row if the search ran out of budget.

    Input must be sorted by ``block`` and ``item_id``. A row with an ``item_id`` is a chunk of that
    item's list. A row with a null ``item_id`` is a visitor, whose ``items`` and ``values`` hold
    seed items and their weights.
    """
    long_lists, budget = {}, 0
    for source_id, rows in _groups(batches):
        if source_id is not None:
            long_lists[source_id] = _LongList(rows)
            continue
        block = _Block(rows, long_lists)
        budget = block.add_heads(n, budget + SEARCH_BUDGET * block.load)
        yield block.best(n)
        if block.given_up.any():
            unscored_rows = [
                {"visitorid": visitor} for visitor in block.ids[block.given_up]
            ]
            yield pa.RecordBatch.from_pylist(unscored_rows, SCORE_SCHEMA)
