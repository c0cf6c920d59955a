"""Replay reuses the data computed for the frozen lists and rescans the log only for the rest."""

from __future__ import annotations

from shelfrank import Settings
from shelfrank.plans.replay import replay_purchases
from shelfrank.queries import evaluation_sql, inputs
from tests.passes import track_scans
from tests.shops import write_shop
from tests.sql_check import assert_matches_sql

# Synthetic data with ties at the split time (100), duplicates, nulls and a cold-start buyer.
CATALOG = [(item, 20, float(item), item % 2) for item in range(6)]
PURCHASES = [
    *((time % 4, time % 5, "transaction", time) for time in range(23)),
    *[(1, 2, "transaction", 100)] * 2,
    *[(1, 3, "transaction", 120)] * 2,
    (2, 5, "transaction", 101),
    (9, 1, "transaction", 130),
    (None, 1, "transaction", 140),
    (3, None, "transaction", 150),
]
EARLIER_VIEWS = [*[(1, 3, "view", 100)] * 3, (1, 3, "view", 40), (1, None, "view", 100)]
LATER_VIEWS = [*[(1, 3, "view", 110)] * 2, (1, 0, "view", 105), (None, 3, "view", 102)]
NON_SIGNAL_EVENTS = [(1, 3, "view", None), (1, 3, None, 103), (1, 3, "wishlist", 104)]


def test_replay_of_edge_case_log_matches_sql_in_three_scans(spark, tmp_path):
    log = PURCHASES + EARLIER_VIEWS + LATER_VIEWS + NON_SIGNAL_EVENTS
    shop = write_shop(tmp_path, {"shop_events": log, "item_catalog": CATALOG})
    events, scan_count = track_scans(inputs.events(spark, shop))
    ranks = replay_purchases(events, inputs.catalog(spark, shop))
    assert_matches_sql(ranks, evaluation_sql.LIVE_LIST_REPLAY, shop)
    assert scan_count() == 3


def test_replay_uses_later_signals_when_none_precede_split(table):
    events = table("shop_events", PURCHASES + LATER_VIEWS)
    catalog = table("item_catalog", CATALOG)
    ranks = replay_purchases(events, catalog, Settings(event_weights={"view": 1.0}))
    assert ranks.collect() == [(1, 3, 110, None, None, None)]
