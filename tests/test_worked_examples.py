"""Test queries against hand-computed results on small synthetic shop datasets.

In the main dataset, all events up to the train/test split have timestamp 0. Items A, B and C have
total event weights of 7, 6 and 1, so their normalized popularity is 1, 5/6 and 0; D has no training
events. Two visitors make purchases in the test period:

- The browsing visitor, who viewed A, is recommended A (0.9), B (1/6) and C (0), and buys C and D.
- The new visitor is recommended A (0.3), B (0.25) and C (0), and buys B. Since B has the highest
  margin in the list, it outranks A once (1 + alpha) * 1.05 exceeds 1.2, i.e. for alpha >= 0.143.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import log2

import pytest

from shelfrank.cli import available_queries
from shelfrank.functions.events import DAY_MS
from tests.shops import write_shop

A, B, C, D = 1, 2, 3, 4
BROWSER, NEWCOMER = 1, 9
VIEW = "view"
CART = "addtocart"
BUY = "transaction"
RANK_2_DISCOUNT = 1 / log2(3)

# Hit rate, precision, NDCG, MRR, margin yield and position-weighted yield.
BEHAVIORAL_METRICS = (
    1,
    0.05,
    (0.5 + RANK_2_DISCOUNT) / 2,
    (1 / 3 + 1 / 2) / 2,
    17,
    3 + 11 * RANK_2_DISCOUNT,
)
DECISION_METRICS = (1, 0.05, (0.5 + 1) / 2, (1 / 3 + 1) / 2, 17, 3 + 11)

CATALOG = [(A, 10, 1.0, 1), (B, 20, 11.0, 1), (C, 30, 6.0, 2), (D, 40, 21.0, 1)]
ANONYMOUS_PURCHASES = [(None, None, BUY, 0)] * 11
LISTS = {
    "incumbent": {BROWSER: [A, C, C, D], NEWCOMER: [A], 5: [A, B], 6: [99]},
    "challenger": {BROWSER: [D, C, A], NEWCOMER: [B], 5: [A, B]},
}
SHOPS = {
    "main": {
        "item_catalog": CATALOG,
        "shop_events": [
            (BROWSER, A, VIEW, 0),
            (2, A, VIEW, 0),
            (2, B, VIEW, 0),
            (3, A, BUY, 0),
            (3, C, VIEW, 0),
            (None, B, BUY, 0),
            *ANONYMOUS_PURCHASES,
            (NEWCOMER, B, BUY, 10),
            (BROWSER, C, BUY, 20),
            (BROWSER, D, BUY, 20),
        ],
        "ranker_lists": [
            (ranker, visitor, 3 * position, item, None, 1 - position / 20)
            for ranker, lists in LISTS.items()
            for visitor, items in lists.items()
            for position, item in enumerate(items)
        ],
        "run_settings": [
            ("popular two", None, 1.0, None, None, 7.0, 0.15, 2, 50, 25),
            ("varied", 0.4, 0.2, 0.3, 0.1, 7.0, 0.15, 20, 50, 1),
        ],
    },
    # Items 1 to 21 have popularity 1.00 down to 0.80. Only the last three items have a margin.
    "long pool": {
        "item_catalog": [
            (n, 9, {20: 5.0, 21: 10.0, 22: 5.0}.get(n, 0.0), n % 2)
            for n in range(1, 23)
        ],
        "shop_events": [
            *((None, n, VIEW, 0) for n in range(1, 22) for _ in range(102 - n)),
            (None, 22, VIEW, 0),
            *ANONYMOUS_PURCHASES,
            (NEWCOMER, 20, BUY, 10),
            (NEWCOMER, 21, BUY, 10),
        ],
    },
    "timed": {
        "item_catalog": CATALOG,
        "shop_events": [
            (1, A, VIEW, 0),
            (1, A, CART, 0),
            (1, A, BUY, 7 * DAY_MS),
            (2, A, CART, 0),
            (2, A, VIEW, 7 * DAY_MS),
            (2, A, BUY, 7 * DAY_MS),
            (1, B, VIEW, 0),
            (1, B, BUY, 7 * DAY_MS),
            (1, B, CART, 14 * DAY_MS),
            (None, B, CART, 14 * DAY_MS),
            (None, C, VIEW, 0),
            (1, 99, VIEW, 0),
        ],
    },
    "crowded feed": {
        "item_catalog": [(n, 9, 1.0, 1) for n in range(27)]
        + [(30, 9, 1.0, 2), (31, 9, 1.0, None)],
        "candidate_feed": [(1, n, "global", float(n)) for n in [*range(27), 30, 31, 99]]
        + [(1, 0, "history", -5.0)],
    },
    # A is in five orders: three with C and two with B. Visitor 7 adds A to the cart after buying it.
    "orders": {
        "item_catalog": CATALOG,
        "shop_events": [
            *(
                (None, item, BUY, 0, order_id)
                for order_id, paired_item in enumerate([C, C, C, B, B])
                for item in (A, paired_item)
            ),
            (7, A, BUY, 1),
            (7, A, CART, 2),
            (8, A, CART, 2),
            (8, A, BUY, 2),
            (9, A, CART, 1),
            (9, C, CART, 1),
        ],
    },
}
SHOPS["late look"] = {
    "item_catalog": CATALOG,
    "shop_events": [
        *SHOPS["main"]["shop_events"],
        (NEWCOMER, C, VIEW, 5),
        (NEWCOMER, B, VIEW, 8),
    ],
}


def two_hit_metrics(item_20_rank: int, item_21_rank: int) -> tuple:
    gains = 1 / log2(item_20_rank + 1), 1 / log2(item_21_rank + 1)
    return (
        1,
        0.1,
        sum(gains) / (1 + RANK_2_DISCOUNT),
        1 / item_21_rank,
        15,
        5 * gains[0] + 10 * gains[1],
    )


ZERO_METRICS = (0,) * 7
LIFT = 100 * (DECISION_METRICS[5] / BEHAVIORAL_METRICS[5] - 1)

# Query name -> (shop dataset, row filter, expected rows).
EXPECTED_RESULTS = {
    "alpha_sweep": (
        "main",
        "true",
        [
            *(
                (alpha, *BEHAVIORAL_METRICS[2:4], BEHAVIORAL_METRICS[5], 0, False)
                for alpha in (0, 0.05)
            ),
            *(
                (alpha, *DECISION_METRICS[2:4], 14, LIFT, True)
                for alpha in (0.15, 0.25, 0.3, 0.5, 1)
            ),
        ],
    ),
    "settings_grid_evaluation": (
        "main",
        "true",
        [
            (
                "popular two",
                "baseline",
                2,
                0.5,
                0.25,
                RANK_2_DISCOUNT / 2,
                0.25,
                11,
                11 * RANK_2_DISCOUNT,
            ),
            ("popular two", "decision", 2, 0.5, 0.25, 0.5, 0.5, 11, 11),
            (
                "varied",
                "baseline",
                2,
                0.5,
                0.025,
                RANK_2_DISCOUNT / 2,
                0.25,
                6,
                6 * RANK_2_DISCOUNT,
            ),
            (
                "varied",
                "decision",
                2,
                0.5,
                0.025,
                RANK_2_DISCOUNT / 2,
                0.25,
                6,
                6 * RANK_2_DISCOUNT,
            ),
        ],
    ),
    # Item 20 scores 0.81 * 1.15 when only the top 20 are reranked. In the variants that score all
    # candidates, items 20 and 21 score 0.689 and 0.8 (others at most 0.7); 0.914 and 0.966; and
    # 1.316 and 2.08.
    "scoring_variant_comparison": (
        "long pool",
        "true",
        [
            ("baseline", 0, 1, 0.05, 1 / log2(21), 1 / 20, 5, 5 / log2(21)),
            ("defensive", 1, *two_hit_metrics(4, 1)),
            ("full_pool", 1, *two_hit_metrics(11, 5)),
            ("reorder_only", 0, 1, 0.05, 1 / log2(9), 1 / 8, 5, 5 / log2(9)),
            ("squared", 1, *two_hit_metrics(2, 1)),
        ],
    ),
    "source_ablation": (
        "main",
        "true",
        [
            ("cooccurrence", 2, *DECISION_METRICS),
            ("global", 1, 0.5, 0.025, 0.25, 1 / 6, 6, 3),
            ("history", 2, *DECISION_METRICS),
            ("none", 2, *DECISION_METRICS),
        ],
    ),
    "candidate_recall": (
        "main",
        "true",
        [
            ("cooccurrence", 2, 1, 1 / 3),
            ("global", 6, 2, 2 / 3),
            ("history", 1, 0, 0),
            ("pool", 6, 2, 2 / 3),
            ("top20", 6, 2, 2 / 3),
        ],
    ),
    "segment_evaluation": (
        "main",
        "true",
        [
            ("browser", "baseline", 1, 1, 0.05, 0.5, 1 / 3, 6, 3),
            ("browser", "decision", 1, 1, 0.05, 0.5, 1 / 3, 6, 3),
            (
                "new",
                "baseline",
                1,
                1,
                0.05,
                RANK_2_DISCOUNT,
                0.5,
                11,
                11 * RANK_2_DISCOUNT,
            ),
            ("new", "decision", 1, 1, 0.05, 1, 1, 11, 11),
        ],
    ),
    # Fold cutoffs: of 16 purchases, numbers 9, 11 and 12 are at time 0, and number 14 is at time 20.
    "rolling_backtest": (
        "main",
        "true",
        [
            (1, "baseline", 0, *ZERO_METRICS),
            (1, "decision", 0, *ZERO_METRICS),
            (2, "baseline", 0, *ZERO_METRICS),
            (2, "decision", 0, *ZERO_METRICS),
            (3, "baseline", 0, 2, *BEHAVIORAL_METRICS),
            (3, "decision", 0, 2, *DECISION_METRICS),
            (4, "baseline", 20, *ZERO_METRICS),
            (4, "decision", 20, *ZERO_METRICS),
        ],
    ),
    # The new visitor views C after the frozen list is built, so the live list ranks B below C and A.
    "live_list_replay": (
        "late look",
        "true",
        [
            (BROWSER, C, 20, 3, 3, 3),
            (BROWSER, D, 20, None, None, None),
            (NEWCOMER, B, 8, 1, 3, 3),
        ],
    ),
    # The challenger gives A, B, C and D exposures of 1.5, 1 + RANK_2_DISCOUNT, RANK_2_DISCOUNT and 1.
    "exposure_concentration": (
        "main",
        "ranker = 'challenger'",
        [
            ("challenger", 4, 1, 7 / (2 * 4 * (3.5 + 2 * RANK_2_DISCOUNT))),
        ],
    ),
    "map_and_recall": (
        "main",
        "true",
        [("challenger", 2, 1, 1), ("incumbent", 2, 0.25, 0.5)],
    ),
    "same_items_audit": (
        "main",
        "true",
        [
            (BROWSER, 3, 0, 0, "reordered"),
            (5, 2, 0, 0, "identical"),
            (6, 0, 1, 0, "missing_list"),
            (NEWCOMER, 0, 1, 1, "different_items"),
        ],
    ),
    "category_aware_rerank": (
        "main",
        "ranker = 'incumbent' AND visitorid IN (5, 6)",
        [
            ("incumbent", 5, 0, A, 0, 1, 2),
            ("incumbent", 5, 3, B, 0.5, 0.95 * 1.075, 1),
            ("incumbent", 6, 0, 99, 0, 1, 1),
        ],
    ),
    "conversion_funnel": (
        "timed",
        "true",
        [(None, 1, 0, 0, 0, 0), (1, 3, 2, 1, 2 / 3, 1 / 3)],
    ),
    "trending_items": (
        "timed",
        "true",
        [
            (1, A, 7 / 4 + 11 / 2, 2),
            (1, B, 1 / 4 + 5 / 2 + 6, 1),
            (2, C, 1 / 4, 1),
        ],
    ),
    "category_cap": (
        "crowded feed",
        "true",
        [
            (1, 0, "history", -5, 1),
            *((1, n, "global", n, 1) for n in range(3, 27)),
            (1, 30, "global", 30, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: write_shop(tmp_path_factory.mktemp("shop"), tables)
        for name, tables in SHOPS.items()
    }


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_query(name: str) -> list:
        shop, row_filter, _ = EXPECTED_RESULTS[name]
        rows = (
            available_queries()[name](spark, folders[shop]).filter(row_filter).collect()
        )
        return sorted(rows, key=lambda row: (row[0] is not None, row))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert list(map(tuple, results[name].result())) == list(
        map(pytest.approx, EXPECTED_RESULTS[name][2])
    )


def test_margin_source_recommends_unseen_item_to_browsing_visitor(spark, folders):
    """D shares A's category and has the highest candidate score, so it scores 0.1 and outranks C."""
    trial_df = available_queries()["margin_source_trial"](spark, folders["main"])
    browser_weighted_yield = 21 / 2 + 6 / log2(5)
    expected = [
        BEHAVIORAL_METRICS[4:],
        DECISION_METRICS[4:],
        (38, browser_weighted_yield + 11 * RANK_2_DISCOUNT),
        (38, browser_weighted_yield + 11),
    ]
    yields = sorted(
        map(tuple, trial_df.select("margin_yield", "position_weighted_yield").collect())
    )
    assert yields == list(map(pytest.approx, expected))
