"""Queries that run individual pipeline stages on externally supplied candidates and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import DEFAULTS
from shelfrank.operators import candidates, decision, ranking, signals, tradeoff
from shelfrank.operators.candidates import CANDIDATE_COLUMNS
from shelfrank.operators.groups import transform_by_group_size
from shelfrank.queries import inputs
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table

SLOT_COLUMNS = [*decision.LIST_KEYS, "slot", "itemid"]


def _load_features_and_pool_sizes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed = read_table(spark, data_dir, "candidate_feed")
    pair_totals = signals.pair_totals(
        signals.to_signals(inputs.events(spark, data_dir))
    )
    features = ranking.assemble_features(
        candidates.merge_candidate_feed(feed), materialize(pair_totals, "pairs")
    )
    return features, feed.dropna(subset="visitorid").groupBy("visitorid").count()


def merge_candidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate supplied candidates, keeping the highest-priority source for each."""
    return candidates.merge_candidate_feed(
        read_table(spark, data_dir, "candidate_feed")
    )


def category_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the number of merged candidates per category in each visitor's pool."""
    merged = merge_candidate_sources(spark, data_dir)
    categorized = signals.with_attributes(
        merged, inputs.catalog(spark, data_dir), "category_id"
    )
    capped = candidates.cap_categories(categorized, DEFAULTS.category_limit)
    return capped.select(*CANDIDATE_COLUMNS, "category_id")


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged candidates with their ranking features, both raw and scaled per pool."""
    features, pool_sizes = _load_features_and_pool_sizes(spark, data_dir)
    scaled = transform_by_group_size(
        features, ["visitorid"], ranking.scale_features, pool_sizes
    )
    event_feature_columns = [
        "user_preference_score",
        "popularity_score",
        "recency_score",
    ]
    return scaled.select(
        *CANDIDATE_COLUMNS, *event_feature_columns, *ranking.SCALED_FEATURES
    )


def rank_supplied_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each supplied candidate pool by behavioral score, without truncating it."""
    features, pool_sizes = _load_features_and_pool_sizes(spark, data_dir)
    return ranking.rank_candidates(features, pool_sizes=pool_sizes)


def rank_with_global_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank supplied pools with globally scaled features, so scores are comparable across visitors."""
    features, pool_sizes = _load_features_and_pool_sizes(spark, data_dir)
    return ranking.rank_candidates(
        features, across_visitors=True, pool_sizes=pool_sizes
    )


def rerank_supplied_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank supplied lists by margin-adjusted score and return the top k with explanations."""
    reranked = decision.rerank_lists(
        inputs.lists(spark, data_dir), inputs.catalog(spark, data_dir)
    )
    return reranked.select(
        *SLOT_COLUMNS,
        "source",
        "behavioral_score",
        "normalized_margin",
        "decision_score",
        "explanation",
        "decision_rank",
    )


def rerank_with_global_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank supplied lists with margin and relevance thresholds shared across a ranker's lists."""
    reranked = decision.rerank_lists(
        inputs.lists(spark, data_dir), inputs.catalog(spark, data_dir), scope=["ranker"]
    )
    return reranked.select(
        *SLOT_COLUMNS,
        "normalized_margin",
        "is_high_margin",
        "decision_score",
        "explanation",
        "decision_rank",
    )


def category_aware_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank supplied lists using margins normalized within each category."""
    reranked = decision.rerank_within_categories(
        inputs.lists(spark, data_dir), inputs.catalog(spark, data_dir)
    )
    return reranked.select(
        *SLOT_COLUMNS, "category_margin", "decision_score", "decision_rank"
    )


def relevance_budget_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank supplied lists to maximize yield, losing at most 1% of each ranker's total relevance."""
    lists = inputs.lists(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return tradeoff.rerank_within_budget(lists, catalog)
