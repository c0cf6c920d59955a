"""Replay is exact and scales linearly for a synthetic robot whose top items change every order."""

from __future__ import annotations

import random
from functools import partial

from shelfrank.plans import replay
from shelfrank.queries import evaluation, evaluation_sql
from shelfrank.session import run_concurrently
from tests.scratch_tables import counting_tables
from tests.shops import START_MS, write_shop
from tests.sql_check import assert_matches_sql

ROBOT = -1


def make_active_robot_shop(n_items: int, view_ratio: float) -> dict[str, list[tuple]]:
    """Build tables where a robot views part of the catalog before the split, then keeps buying."""
    rng, items = random.Random(0), range(n_items)
    events = [
        (visitor, item, "view" if position else "transaction")
        for visitor in range(n_items)
        for position, item in enumerate(rng.sample(items, 5))
    ]
    events[:0] = [
        (ROBOT, item, "view") for item in rng.sample(items, int(view_ratio * n_items))
    ]
    events += [(ROBOT, item, "transaction") for item in rng.sample(items, n_items // 4)]
    return {
        "shop_events": [
            (*event, START_MS + 1000 * second) for second, event in enumerate(events)
        ],
        "item_catalog": [(item, 20, float(item % 9), item % 7) for item in items],
    }


def test_search_depth_is_limited_to_what_history_requires(spark, tmp_path, monkeypatch):
    search, results = replay._search_past_history, []
    monkeypatch.setattr(
        replay,
        "_search_past_history",
        lambda *args: results.append(df := search(*args)) or df,
    )
    cases = [(400, 0.8), (800, 0.1), (1600, 0.1)]
    shops = []
    for n_items, view_ratio in cases:
        (shop_dir := tmp_path / str(n_items)).mkdir()
        shops.append(write_shop(shop_dir, make_active_robot_shop(n_items, view_ratio)))
    replays = (partial(evaluation.live_list_replay, spark, shop) for shop in shops)
    assert_matches_sql(
        run_concurrently(spark, *replays)[0], evaluation_sql.LIVE_LIST_REPLAY, shops[0]
    )

    mostly_viewed, smaller, larger = sorted(
        (result.toPandas() for result in results), key=lambda pdf: pdf.search.nunique()
    )
    assert mostly_viewed.groupby("search").size().min() > 200
    assert not mostly_viewed.duplicated(["search", "itemid"]).any()
    assert larger.groupby("search").is_fresh.sum().min() >= 50
    assert len(larger) <= 2.5 * len(smaller)


def test_replay_builds_one_model_and_summarizes_only_robot_changes(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    summarize = replay.summarize_prefixes
    captured_inputs = []

    def summarize_spy(df, prefixes, key, how):
        if df.sparkSession is session and key == "visitorid":
            captured_inputs.append(df.toPandas())
        return summarize(df, prefixes, key, how)

    monkeypatch.setattr(replay, "summarize_prefixes", summarize_spy)
    tables = make_active_robot_shop(400, 0.8)
    end_ms = tables["shop_events"][-1][-1]
    tables["shop_events"] += [
        (n % 9, 7 * n % 50, "transaction", end_ms + n) for n in range(27)
    ]
    shop = write_shop(tmp_path, tables)
    with counting_tables(spark) as write_counts:
        ranks = evaluation.live_list_replay(session, shop)
        assert_matches_sql(ranks, evaluation_sql.LIVE_LIST_REPLAY, shop)

    [changes] = captured_inputs
    assert set(changes.visitorid) == {ROBOT}
    assert changes.groupby("position").size().max() <= 50 + 50 + 1
    assert write_counts["item-model"] + write_counts["neighbors"] == 1
