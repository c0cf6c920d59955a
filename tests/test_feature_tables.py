"""Tests for recommending and ranking from stored or supplied tables instead of the event log."""

from __future__ import annotations

from shelfrank import Settings
from shelfrank.config import Weights
from shelfrank.operators.ranking import attach_features, rank_candidates
from shelfrank.plans.recommend import Recommendations
from shelfrank.plans.retrieval import FeatureTables
from shelfrank.queries import log, supplied, supplied_sql
from tests.sql_check import assert_matches_sql


def test_ranking_from_feature_tables_matches_ranking_from_event_log(spark, shops):
    shop = shops["small"]
    queries = (log.user_item_preferences, log.user_item_recency, log.item_popularity)
    candidates = supplied.merge_candidate_sources(spark, shop)
    features = attach_features(candidates, *(query(spark, shop) for query in queries))
    assert_matches_sql(
        rank_candidates(features), supplied_sql.RANK_SUPPLIED_CANDIDATES, shop
    )


def test_supplied_edge_strengths_are_used_unchanged(spark):
    pairs = spark.sql("VALUES (1L, 10L, 2D, 0L), (1L, 11L, 1D, 0L)")
    pairs = pairs.toDF("visitorid", "itemid", "user_preference_score", "age_ms")
    edges = spark.sql(
        "VALUES (10L, 20L, 0.25D), (11, 20, 0.5), (10, 21, 0.6), (22, 10, 9), (10, 11, 9)"
    )
    items = spark.range(10, 23).selectExpr(
        "id AS itemid",
        "double(NULL) AS weight_sum",
        "0D AS popularity_score",
        "1D AS margin",
        "id AS category_id",
    )
    tables = FeatureTables(
        pairs.select("visitorid").distinct(),
        pairs,
        pairs,
        items,
        edges.toDF("item_id", "related_item_id", "strength"),
    )
    candidates = (
        Recommendations(tables.offers()).pools().filter("source = 'cooccurrence'")
    )
    assert dict(candidates.select("itemid", "candidate_score").collect()) == {
        20: 0.75,
        21: 0.6,
    }


def test_settings_json_round_trip():
    settings = Settings(
        top_k=5, weights=Weights(recency=1.0), event_weights={"click": 2.0}
    )
    assert Settings.from_json(settings.to_json()) == settings
