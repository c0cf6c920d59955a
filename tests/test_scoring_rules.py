"""Tests for ranking, decision and metric rules, using cases small enough to verify by hand."""

from __future__ import annotations

import hashlib
from math import log2

import pytest
from pytest import approx

from shelfrank import Settings, Weights
from shelfrank.functions.events import DAY_MS
from shelfrank.operators import decision, signals
from shelfrank.operators.candidates import merge_candidate_feed
from shelfrank.operators.ranking import assemble_features, rank_candidates
from shelfrank.plans.holdout import hold_out
from shelfrank.plans.rankers import compare_lists, score_rankers
from shelfrank.plans.recommend import LIST_COLUMNS, recommend


def make_ranker_list(table, scores, ranker="a", visitor=1):
    rows = [
        (ranker, visitor, item, item, None, score)
        for item, score in enumerate(scores, 1)
    ]
    return table("ranker_lists", rows)


def make_catalog_with_margins(table, *margins):
    return table(
        "item_catalog",
        [(item, 10, margin, 0) for item, margin in enumerate(margins, 1)],
    )


def test_equally_popular_items_all_score_one(table):
    events = table(
        "shop_events", [(1, 1, "view", 0), (None, 2, "view", 0), (1, 3, "View", 0)]
    )
    scores = signals.popularity(signals.to_signals(events))
    assert sorted(scores.collect()) == [(1, 1, 1), (2, 1, 1)]


def test_recency_decays_relative_to_latest_signal_including_anonymous(table):
    events = table(
        "shop_events",
        [
            (1, 1, "view", 0),
            (1, 2, "view", 0),
            (1, 2, "view", 7 * DAY_MS),
            (None, None, "view", 14 * DAY_MS),
            (1, 1, "scroll", 99 * DAY_MS),
        ],
    )
    scores = signals.with_recency(signals.pair_totals(signals.to_signals(events)))
    assert dict(scores.select("itemid", "recency_score").collect()) == {1: 0.25, 2: 0.5}


def test_event_weights_are_configurable(table):
    events = table(
        "shop_events", [(1, 1, "view", 0), (1, 1, "wishlist", 0), (1, 1, "wishlist", 0)]
    )
    matrix = signals.preferences(signals.to_signals(events, {"wishlist": 2.5}))
    assert matrix.collect() == [(1, 1, 5.0)]


def test_fallback_attributes_are_derived_from_item_id_hash(spark):
    items = spark.range(-3, 200).toDF("itemid")
    for row in signals.with_attributes(
        items, None, "price", "margin", "category_id"
    ).collect():
        digest = hashlib.md5(str(row.itemid).encode()).digest()
        a, b, c = (int.from_bytes(digest[start : start + 4]) for start in (0, 4, 8))
        assert row[1:] == (10 + a % 491, row.price * (10 + b % 31) / 100, c % 50)


def test_omitted_weights_default_to_zero_and_source_priority_breaks_ties(table):
    feed = table(
        "candidate_feed",
        [
            (1, 10, "global", 9.0),
            (1, 11, "history", 1.0),
            (1, 12, "cooccurrence", 5.0),
            (1, 11, "global", 99.0),
            (2, 10, None, 3.0),
        ],
    )
    totals = signals.pair_totals(
        signals.to_signals(table("shop_events", [(1, 10, "view", 0)]))
    )
    ranked = rank_candidates(
        assemble_features(merge_candidate_feed(feed), totals), Weights(preference=0.5)
    )
    assert sorted(ranked.collect()) == [
        (1, 10, "global", 0.5, 1),
        (1, 11, "history", 0.0, 2),
        (1, 12, "cooccurrence", 0.0, 3),
        (2, 10, None, 0.0, 1),
    ]


def test_margin_boost_promotes_item_only_when_score_gap_is_small(table):
    lists = make_ranker_list(table, [1.0, 0.9, 0.1, 0.2, None])
    catalog = make_catalog_with_margins(table, 1.0, 9.0, 9.0, 1.0)
    reranked = decision.rerank_lists(lists, catalog).orderBy("decision_rank").collect()
    assert [(row.itemid, row.explanation) for row in reranked] == [
        (2, decision.RELEVANT_AND_PROFITABLE),
        (1, decision.RELEVANT),
        (4, decision.STANDARD),
        (3, decision.PROFITABLE),
        (5, decision.UNSCORED),
    ]
    assert reranked[0].decision_score == approx(0.9 * 1.15 * 1.05)


def test_equal_margins_count_as_high_and_preserve_order(table):
    lists = make_ranker_list(table, [0.5, 0.5, 0.2])
    catalog = make_catalog_with_margins(table, 4.0, 4.0, 4.0)
    reranked = decision.rerank_lists(lists, catalog, Settings(alpha=3.0, top_k=2))
    actual = reranked.select(
        "decision_rank", "itemid", "normalized_margin", "decision_score"
    )
    assert sorted(actual.collect()) == [
        (1, 1, 0.0, approx(0.525)),
        (2, 2, 0.0, approx(0.525)),
    ]


def test_metrics_for_short_list_with_two_hits(table):
    purchases = table(
        "shop_events", [(1, item, "transaction", 0) for item in (1, 3, 3, 77)]
    )
    lists = make_ranker_list(table, [0.3, 0.2, 0.1])
    catalog = make_catalog_with_margins(table, 10.0, 99.0, 4.0)
    scores = score_rankers(lists, purchases, catalog)
    assert scores.collect() == [
        ("a", 1, 2, 0.1, approx(1.5 / (1 + 1 / log2(3))), 1.0, 14.0, 12.0)
    ]


def test_compare_lists_counts_buyers_separately_per_ranker(table):
    purchases = table(
        "shop_events", [(1, 2, "transaction", 0), (2, 9, "transaction", 0)]
    )
    baseline = make_ranker_list(table, [0.2, 0.1]).union(
        make_ranker_list(table, [0.2], visitor=2)
    )
    tables = compare_lists(
        baseline, make_ranker_list(table, [0.1], visitor=3), purchases, None, k=2
    )
    assert dict(tables["visitors"].collect()) == {"baseline": 2, "decision": 0}
    report = {row.metric: row[1:] for row in tables["report"].collect()}
    assert (report["Hit Rate @2"], report["MRR @2"]) == ((0.5, 0.0), (0.25, 0.0))


def test_recommendations_for_visitor_subset_match_full_run(spark, shops):
    events = spark.read.parquet(f"{shops['small']}/shop_events.parquet")
    all_rows = recommend(events).lists().select(*LIST_COLUMNS).collect()
    visitors = spark.createDataFrame(
        [(all_rows[0].visitorid,), (-404,)], "visitorid long"
    )
    subset = (
        recommend(events, visitors=visitors).lists().select(*LIST_COLUMNS).collect()
    )
    cold_start = [row for row in subset if row.visitorid == -404]
    assert len(cold_start) == 20 and {row.source for row in cold_start} == {"global"}
    assert set(subset) - set(cold_start) == {
        r for r in all_rows if r[0] == all_rows[0].visitorid
    }


def test_events_after_split_do_not_leak_into_recommendations(table):
    past = [(1, 1, "transaction", 1), (2, 1, "view", 2), (2, 2, "transaction", 3)]
    future = [(1, 50, "view", 9), (1, 51, "transaction", 9), (3, 1, "transaction", 10)]
    run = hold_out(
        table("shop_events", past + future), None, Settings(test_ratio=0.75), 1
    )
    lists = (
        run.recommendations.lists().select("visitorid", "itemid", "source").collect()
    )
    assert sorted(lists) == [(1, 1, "history"), (1, 2, "cooccurrence")]


@pytest.mark.parametrize(
    "invalid", [{"top_k": 0}, {"half_life_days": -1}, {"test_ratio": 0}]
)
def test_invalid_settings_are_rejected(invalid):
    with pytest.raises(ValueError, match=next(iter(invalid))):
        Settings(**invalid)
