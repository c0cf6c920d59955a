"""Business rules: boost relevant items by margin, rerank them and add explanations.

A boost only multiplies a score by 1 or more, so no item is penalized for its margin alone and
margin alone can't lift an irrelevant item to the top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.scores import score_sort_key, min_max_scale
from shelfrank.operators.groups import (
    Groups,
    LargeGroups,
    transform_by_group_size,
    top_n,
)
from shelfrank.operators.signals import with_margin

# A supplied list is one ranker's rows for one visitor, ordered by slot.
LIST_KEYS = ["ranker", "visitorid"]

# The explanations shown with a recommendation.
RELEVANT_AND_PROFITABLE = "High relevance + High margin dollar"
PROFITABLE = "Margin-boosted tiebreaker"
RELEVANT = "Pure high behavioral relevance"
STANDARD = "Standard relevance retained"
UNSCORED = "Baseline display item"

# Minimum score quantiles to label a row relevant, for high-margin and other rows respectively.
RELEVANT_IF_PROFITABLE_QUANTILE = 0.5
RELEVANT_QUANTILE = 0.75


def _reaches(value_col: str, threshold_col: str) -> Column:
    return score_sort_key(F.col(value_col)) >= score_sort_key(F.col(threshold_col))


def with_margin_features(
    df: DataFrame, scope: Groups, high_margin_quantile: float
) -> DataFrame:
    """Add ``normalized_margin``, ``is_high_margin`` and ``explanation``, relative to ``scope``."""
    quantiles = {
        "least": ("margin", 0.0),
        "greatest": ("margin", 1.0),
        "high_margin": ("margin", high_margin_quantile),
        "fair_score": ("behavioral_score", RELEVANT_IF_PROFITABLE_QUANTILE),
        "high_score": ("behavioral_score", RELEVANT_QUANTILE),
    }
    is_high_margin = _reaches("margin", "high_margin")
    features = {
        "normalized_margin": min_max_scale(
            F.col("margin"), F.col("least"), F.col("greatest")
        ),
        "is_high_margin": is_high_margin,
        "explanation": F.when(F.col("behavioral_score").isNull(), UNSCORED)
        .when(
            is_high_margin & _reaches("behavioral_score", "fair_score"),
            RELEVANT_AND_PROFITABLE,
        )
        .when(is_high_margin, PROFITABLE)
        .when(_reaches("behavioral_score", "high_score"), RELEVANT)
        .otherwise(STANDARD),
    }
    return scope.with_quantiles(df, quantiles).withColumns(features).drop(*quantiles)


def boosted_score(multiplier: Column, high_margin_bonus: float) -> Column:
    """Multiply the behavioral score by ``multiplier``, and by the bonus for high-margin rows."""
    bonus = F.when(F.col("is_high_margin"), high_margin_bonus).otherwise(1.0)
    return F.col("behavioral_score") * multiplier * bonus


def decision_score(alpha: float | Column, high_margin_bonus: float) -> Column:
    """Apply the standard boost, from 0 at the scope's lowest margin to ``alpha`` at its highest."""
    return boosted_score(1.0 + alpha * F.col("normalized_margin"), high_margin_bonus)


def with_decision_rank(
    df: DataFrame, lists: Groups, score: Column, tie_break: str
) -> DataFrame:
    """Add ``score`` as ``decision_score``, and rank each list by it in ``decision_rank``."""
    order = [score_sort_key(F.col("decision_score")).desc_nulls_last(), tie_break]
    return lists.with_rank(
        df.withColumn("decision_score", score), order, "decision_rank"
    )


def rerank_lists(
    lists: DataFrame,
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Rerank supplied lists of any length by margin-boosted score and keep the ``top_k`` of each.

    Margins and scores are compared within each list. With ``scope``, they are compared over all
    rows that share those columns instead, such as ``["ranker"]``, or the whole table for ``[]``.
    """
    enriched = with_margin(lists, catalog)
    if scope is not None:
        enriched = with_margin_features(
            enriched, LargeGroups(*scope), settings.high_margin_quantile
        )
    score = decision_score(settings.alpha, settings.high_margin_bonus)

    def rerank(df: DataFrame, groups: Groups) -> DataFrame:
        if scope is None:
            df = with_margin_features(df, groups, settings.high_margin_quantile)
        return with_decision_rank(df, groups, score, "slot").filter(
            F.col("decision_rank") <= settings.top_k
        )

    return transform_by_group_size(
        enriched, LIST_KEYS, rerank, lists.groupBy(*LIST_KEYS).count()
    )


def truncate_lists(lists: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` rows of each supplied list, with a consecutive ``position``."""
    return top_n(lists, LIST_KEYS, ["slot"], k, "position")


def rerank_within_categories(
    lists: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rerank each list's first ``top_k`` rows, boosting scores by ``category_margin``.

    Margins are min-max scaled within each category, so a cheap item with a high margin for its
    category gets the same boost as an expensive one.
    """
    bounds = {"least": F.min("margin"), "greatest": F.max("margin")}
    valid_items = catalog.dropna(subset=["margin", "category_id"])
    category_margins = (
        LargeGroups("category_id")
        .with_aggregates(valid_items, bounds)
        .select(
            "itemid",
            min_max_scale(F.col("margin"), *map(F.col, bounds)).alias(
                "category_margin"
            ),
        )
    )
    enriched = lists.join(category_margins, "itemid", "left").fillna(
        0.0, "category_margin"
    )
    score = F.col("behavioral_score") * (
        1.0 + settings.alpha * F.col("category_margin")
    )
    return with_decision_rank(
        truncate_lists(enriched, settings.top_k), Groups(*LIST_KEYS), score, "slot"
    )
