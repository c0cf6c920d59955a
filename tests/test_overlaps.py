"""Tests that retrieval is exact and near-linear when each visitor has a different best-seller mix."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators import neighbors
from shelfrank.operators.neighbor_lists import index_edges, plan_reads
from shelfrank.operators.overlaps import OverlapSearch, select_overlap_searches
from shelfrank.queries import evaluation
from shelfrank.sources.scratch import materialize
from tests.test_neighbors import build_profiles_and_index

N = 50
Shop = dict[int, set[int]]


def mixed_shop(mix: int, visitors: int) -> Shop:
    """Generate visitor histories that each contain `mix` of 24 best sellers and one unique item."""
    rng = random.Random(0)
    return {
        visitor: {*rng.sample(range(24), mix), 100 + visitor}
        for visitor in range(visitors)
    }


def uneven_shop() -> Shop:
    """Generate histories with two departments, varied mix sizes, shared tail items and two bots."""
    rng = random.Random(1)
    histories = {}
    for visitor in range(4000):
        department = range(visitor % 2 * 14, visitor % 2 * 14 + 14)
        tail_items = (
            100 + int(9000 * rng.random() ** 1.3) for _ in range(rng.randint(1, 2))
        )
        histories[visitor] = {*rng.sample(department, rng.randint(1, 7)), *tail_items}
    return {**histories, -1: {0, 3, 15, *range(100, 160)}, -2: {*range(0, 9000, 3)}}


SHOPS = {
    "uneven": uneven_shop,
    **{
        case: partial(mixed_shop, *case) for case in product((10, 5, 3), (5000, 10_000))
    },
}


def brute_force(histories: Shop) -> pd.DataFrame:
    """Compute each visitor's top N items by summing all co-occurrence strengths of their seeds."""
    num_items = max(map(max, histories.values())) + 1
    strengths = np.zeros((num_items, num_items), np.int16)
    for items in (
        list(history) for history in histories.values() if len(history) <= 50
    ):
        strengths[np.ix_(items, items)] += 1
    rows = []
    for visitor, items in sorted(histories.items()):
        scores = strengths[sorted(items)[:30]].sum(axis=0)
        scores[list(items)] = 0
        sort_keys = np.arange(num_items) - num_items * scores
        top_items = np.sort(np.partition(sort_keys, N)[:N]) % num_items
        rows += [
            (visitor, item, scores[item], rank)
            for rank, item in enumerate(top_items, 1)
        ]
    top_items = pd.DataFrame(rows, columns=["visitorid", "itemid", "score", "rank"])
    return top_items[top_items.score > 0].reset_index(drop=True)


@pytest.fixture(scope="module")
def searches(spark):
    """Run the searches concurrently and map each shop to a future of its (cost, results)."""

    def run_search(make_shop) -> tuple[int, pd.DataFrame]:
        profiles, index = build_profiles_and_index(spark, make_shop())
        plan = plan_reads(neighbors.select_seeds(profiles), index, N)
        return plan.cost(), plan.top(profiles, N).toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_search, make_shop)
            for name, make_shop in SHOPS.items()
        }


@pytest.mark.parametrize("shop", ["uneven", (3, 5000), (5, 5000), (10, 5000)])
def test_search_matches_brute_force_including_ties(searches, shop):
    actual = (
        searches[shop].result()[1].sort_values(["visitorid", "rank"], ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual, brute_force(SHOPS[shop]()), check_dtype=False)


@pytest.mark.parametrize("mix", [3, 5, 10])
def test_search_cost_scales_near_linearly_with_visitors(searches, mix):
    small_cost, large_cost = (
        searches[mix, size].result()[0] for size in (5000, 10_000)
    )
    assert large_cost <= 2.5 * small_cost


def test_summed_list_heads_give_tighter_lower_bound_than_any_single_list(spark):
    edges = spark.range(20 * 5000).selectExpr(
        "id DIV 5000 AS item_id",
        "100 + id % 5000 AS related_item_id",
        "100000 DIV (1 + id % 5000) AS strength",
    )
    seeds = spark.range(20).selectExpr(
        "1L AS visitorid", "id AS item_id", "20L AS touched"
    )
    plan = plan_reads(seeds, materialize(index_edges(edges), "index"), N)
    assert plan.cost() < 20 * 400
    actual = plan.top(seeds.selectExpr("visitorid", "item_id AS itemid"), N).orderBy(
        "rank"
    )
    assert [row[1:3] for row in actual.collect()] == [
        (99 + rank, 20 * (100000 // rank)) for rank in range(1, N + 1)
    ]


def test_overlap_search_stops_once_top_n_is_filled_and_breaks_ties_by_id(spark):
    seeds_by_item = {
        10: (1, 2, 3),
        9: (2, 3),
        8: (1, 3),
        7: (1, 2),
        6: (1, 2),
        5: (1,),
        4: (2,),
    }
    entries = [
        (seed, item, 1, 1) for item, seeds in seeds_by_item.items() for seed in seeds
    ]
    columns = ["item_id", "itemid", "strength", "tail"]
    entries = spark.createDataFrame([*entries, (3, 99, 7, 1)], columns)
    reads = spark.range(8).selectExpr(
        "id AS visitorid",
        "explode(array(1L, 2L, 3L)) AS item_id",
        "1D AS floor",
        "1L AS tail",
        "100 AS entries",
    )
    search = OverlapSearch(
        materialize(select_overlap_searches(reads), "searches"), entries, 3
    )
    assert search.rest.select("itemid").collect() == [(99,)]
    empty_df = spark.createDataFrame(
        [], "visitorid long, itemid long, score double, rank int"
    )
    actual = search.improve(empty_df).where("visitorid = 0").orderBy("rank").collect()
    assert [row[1:3] for row in actual] == [(10, 3), (6, 2), (7, 2)]
    # The groups have 1 three-list and 6 two-list overlaps. Each search generates 4 and reads 1 + 7.
    assert search.work == 7 + 8 * (4 + 8)
