"""Reranking stays within the relevance budget and achieves near-optimal value."""

from __future__ import annotations

import random
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators.tradeoff import rerank_within_budget
from shelfrank.queries.inputs_sql import POSITIONED_LISTS, build_query
from tests.sql_check import run_sql

LIST_KEYS = ["ranker", "visitorid"]
ROWS_SQL = build_query(
    POSITIONED_LISTS,
    """
    SELECT ranker, visitorid, slot, itemid, coalesce(behavioral_score, 0) AS relevance,
        relevance * coalesce(margin, 0) AS value
    FROM heads LEFT JOIN item_catalog USING (itemid)""",
)


def greatest(rows: pd.DataFrame, gains: pd.Series) -> float:
    """Return the ideal DCG for the given gains, summed over visitors."""
    ranks = gains.groupby(rows.visitorid).rank(method="first", ascending=False)
    return (gains / np.log2(ranks + 1)).sum()


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_reranked_value_is_close_to_upper_bound(result_of, shops, shop):
    reranked = result_of("relevance_budget_rerank", shop)
    top_items = run_sql(ROWS_SQL, shops[shop]).to_pandas()
    merged = reranked.merge(top_items, validate="1:1")
    assert len(merged) == len(reranked) == len(top_items)
    assert (
        merged.decision_rank
        == merged.groupby(LIST_KEYS).decision_rank.rank(method="first")
    ).all()
    for _, rows in merged.groupby("ranker"):
        discounts = 1 / np.log2(rows.decision_rank + 1)
        ideal_dcg = greatest(rows, rows.relevance)
        min_dcg = ideal_dcg - 0.01 * abs(ideal_dcg)
        assert rows.relevance @ discounts >= min_dcg - 1e-9 * abs(ideal_dcg)
        upper_bound = min(
            greatest(rows, rows.value + multiplier * rows.relevance)
            - multiplier * min_dcg
            for multiplier in [0, *np.geomspace(0.1, 10_000, 300)]
        )
        max_list_gap = max(
            greatest(group, group.value) + greatest(group, -group.value)
            for _, group in rows.groupby("visitorid")
        )
        assert (
            rows.value @ discounts
            >= upper_bound - 0.001 * abs(upper_bound) - max_list_gap
        )


def test_reranking_small_lists_is_close_to_brute_force_optimum(table):
    rng = random.Random(0)
    margins = [rng.choice([-3.0, 0.0, 1.0, 2.0, 9.0]) for _ in range(9)]
    scores_by_ranker = {
        f"r{n}": rng.choices([-0.2, 0.3, 0.5, 0.6, 0.9], k=9) for n in range(30)
    }
    lists = table(
        "ranker_lists",
        [
            (ranker, item // 3, item, item, None, score)
            for ranker, scores in scores_by_ranker.items()
            for item, score in enumerate(scores)
        ],
    )
    catalog = table(
        "item_catalog", [(item, 10, margin) for item, margin in enumerate(margins)]
    )
    reranked = (
        rerank_within_budget(lists, catalog, budget=0.04).orderBy("itemid").toPandas()
    )
    all_discounts = 1 / np.log2(
        np.reshape(list(product(permutations([1, 2, 3]), repeat=3)), (-1, 9)) + 1
    )
    for ranker, scores in scores_by_ranker.items():
        discounts = 1 / np.log2(
            reranked[reranked.ranker == ranker].decision_rank.to_numpy() + 1
        )
        ideal_dcg = (all_discounts @ scores).max()
        values = np.multiply(scores, margins)
        min_dcg = ideal_dcg - 0.04 * abs(ideal_dcg) - 1e-12
        max_list_gap = np.ptp(
            (all_discounts * values).reshape(-1, 3, 3).sum(axis=2), axis=0
        ).max()
        assert discounts @ scores >= min_dcg
        assert (
            discounts @ values
            >= (all_discounts @ values)[all_discounts @ scores >= min_dcg].max()
            - max_list_gap
        )


def test_reorders_as_many_identical_lists_as_budget_allows(table):
    rows = [(1, 0, None, 1.0), (2, 1, None, 0.5), (3, 2, None, 9.0)]
    lists = table(
        "ranker_lists",
        [("only", visitor, *row) for visitor in range(100) for row in rows],
    )
    catalog = table("item_catalog", [(0, 10, 1.0), (1, 10, 8.0)])
    reranked = rerank_within_budget(lists, catalog, budget=0.05, k=2).toPandas()
    rank2_discount = 1 / np.log2(3)
    expected_swaps = int(
        0.05 * 100 * (1 + 0.5 * rank2_discount) / (0.5 * (1 - rank2_discount))
    )
    promoted = reranked[(reranked.itemid == 1) & (reranked.decision_rank == 1)]
    assert len(reranked) == 200 and sorted(promoted.visitorid) == list(
        range(expected_swaps)
    )
