"""Sparse vector sums, computed on executors over blocks that Spark has sized and shuffled."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal sorted keys."""
    starts = np.ones(len(keys[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def _argsort_within_groups(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Return indices that stably sort each run of ``group`` by an integer-valued ``key``.

    Both are packed into one integer, which is several times faster than a two-key sort.
    """
    if (int(key.max()) - int(key.min()) + 1) * int(group[-1] + 1) >= 2**63:
        key, _ = pd.factorize(key, sort=True)
    key = (key - key.min()).astype(np.int64)
    return np.argsort(group * (key.max() + 1) + key, kind="stable")


class _Sums(NamedTuple):
    """Parallel arrays with one entry per group and item, sorted by ascending group."""

    group: np.ndarray
    item: np.ndarray
    score: np.ndarray
    may_gain: np.ndarray

    def take(self, indices: np.ndarray) -> _Sums:
        return self._make(column[indices] for column in self)


def _sum_by_group_and_item(block: pa.Table, is_group_start: np.ndarray) -> _Sums:
    """Sum a sorted block's entries per group and item, in item order. Excluded items score 0."""
    weight, slack, total_slack = (
        block[c].to_numpy() for c in ("weight", "slack", "total_slack")
    )
    row_idx = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["items"]).to_numpy()
    )
    group = (np.cumsum(is_group_start) - 1)[row_idx]
    item, value = (
        pc.list_flatten(block[column]).to_numpy() for column in ("items", "values")
    )

    order = _argsort_within_groups(group, item)
    item = item[order]
    value = value[order]
    row_idx = row_idx[order]
    pair_starts = np.flatnonzero(_run_start_mask(group, item))
    score = np.maximum(np.add.reduceat(value * weight[row_idx], pair_starts), 0)
    group_slack = np.maximum.reduceat(total_slack, np.flatnonzero(is_group_start))
    max_gain = group_slack[group[pair_starts]] - np.add.reduceat(
        slack[row_idx], pair_starts
    )
    return _Sums(group[pair_starts], item[pair_starts], score, max_gain)


def _select_top_candidates(sums: _Sums, n: int) -> tuple[_Sums, np.ndarray]:
    """Return each group's top ``n`` sums and any that could still displace them, with ranks."""
    sums = sums.take(_argsort_within_groups(sums.group, -np.rint(sums.score * 1e12)))
    starts = np.flatnonzero(_run_start_mask(sums.group))
    ends = np.append(starts[1:], len(sums.group))
    rank = np.arange(1, len(sums.group) + 1) - starts[sums.group]

    cutoff = (np.minimum(starts + n, ends) - 1)[sums.group]
    gap = sums.score + sums.may_gain - sums.score[cutoff]
    can_qualify = (sums.may_gain > 0) & (
        (gap > 0) | ((gap == 0) & (sums.item < sums.item[cutoff]))
    )
    selected = np.flatnonzero(((rank <= n) | can_qualify) & (sums.score > 0))
    return sums.take(selected), rank[selected]


def _meets_quality_target(
    sums: _Sums, rank: np.ndarray, n: int, quality: float
) -> np.ndarray:
    """Flag sums whose group's top-``n`` total is at least ``quality`` times its upper bound."""
    max_score = sums.score + sums.may_gain
    is_top_n = np.arange(len(rank)) - np.searchsorted(sums.group, sums.group) < n
    upper_bound = np.bincount(
        sums.group, max_score[np.lexsort((-max_score, sums.group))] * is_top_n
    )
    return (np.bincount(sums.group, sums.score * (rank <= n)) >= quality * upper_bound)[
        sums.group
    ]


def compute_top_sums(block: pa.Table, n: int, quality: float = 1.0) -> pa.Table:
    """Sum sparse vectors per visitor and ``lane`` and return the candidates for the top ``n``.

    Each row of ``block`` adds ``weight * values`` to the scores of ``items``; negative infinity
    excludes an item. A sum can still grow by the visitor's ``total_slack`` minus the ``slack`` of
    the rows containing the item, and ``is_open`` is set when that amount is positive. A candidate
    is pruned only if ``n`` others outrank its upper bound.

    ``rank`` is null if an open sum or another lane could change the order. Scores are compared to
    12 decimal places, with ties broken by item id. If ``quality`` is below 1, a visitor who is not
    split across lanes is finalized with the current top ``n`` when they meet that target.
    """
    block = block.sort_by([("visitorid", "ascending"), ("lane", "ascending")])
    visitor = block["visitorid"].to_numpy()
    lane = block["lane"].to_numpy()
    is_group_start = _run_start_mask(visitor, lane)
    sums, rank = _select_top_candidates(
        _sum_by_group_and_item(block, is_group_start), n
    )
    if quality < 1:
        is_final = (
            _meets_quality_target(sums, rank, n, quality)
            & (lane[is_group_start] == 0)[sums.group]
        )
        sums.may_gain[is_final] = 0
        selected = np.flatnonzero(~is_final | (rank <= n))
        sums, rank = sums.take(selected), rank[selected]
    is_open = sums.may_gain > 0
    is_unresolved = lane[is_group_start] > 0
    is_unresolved[sums.group[is_open]] = True
    return pa.table(
        {
            "visitorid": visitor[is_group_start][sums.group],
            "itemid": sums.item,
            "score": sums.score,
            "is_open": is_open,
            "rank": pa.array(rank.astype(np.int32), mask=is_unresolved[sums.group]),
        }
    )
