"""Candidate ranking by behavioral intent only, independent of price and margin."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Weights
from shelfrank.functions.scores import score_sort_key, min_max_scale
from shelfrank.operators.candidates import pool_order
from shelfrank.operators.groups import Groups, LargeGroups, transform_by_group_size
from shelfrank.operators.signals import PAIR_KEYS, popularity, with_recency
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

# Maps each ranking feature to its raw column. The scaled column is ``scaled_<feature>``.
FEATURES = {
    "preference": "user_preference_score",
    "popularity": "popularity_score",
    "recency": "recency_score",
    "candidate": "candidate_score",
}
SCALED_FEATURES = [f"scaled_{feature}" for feature in FEATURES]


def attach_features(
    candidates: DataFrame, preferences: DataFrame, recency: DataFrame, items: DataFrame
) -> DataFrame:
    """Attach ``user_preference_score``, ``recency_score`` and ``popularity_score`` from tables.

    The tables have one row per pair or item. A candidate without a row gets 0.
    """
    pairs = preferences.select(*PAIR_KEYS, "user_preference_score")
    pairs = pairs.join(recency.select(*PAIR_KEYS, "recency_score"), PAIR_KEYS, "full")
    return _attach(candidates, pairs, items)


def assemble_features(
    candidates: DataFrame,
    totals: DataFrame,
    half_life_days: float = DEFAULTS.half_life_days,
    items: DataFrame | None = None,
    now_ms: Column | None = None,
) -> DataFrame:
    """Add preference, recency and popularity features computed from a log's pair totals.

    If both item popularity (``items``) and the log's latest timestamp (``now_ms``) are provided,
    ``totals`` only needs to cover the visitors in ``candidates``.
    """
    pairs = with_recency(totals, half_life_days, now_ms).drop("last_ms")
    return _attach(
        candidates, pairs, items or popularity(totals, "user_preference_score")
    )


def _attach(candidates: DataFrame, pairs: DataFrame, items: DataFrame) -> DataFrame:
    items = items.select("itemid", "popularity_score")
    features = join_skewed(
        candidates.join(pairs, PAIR_KEYS, "left"), items, "itemid", "left"
    )
    return features.fillna(
        0.0, ["user_preference_score", "recency_score", "popularity_score"]
    )


def scale_features(candidates: DataFrame, scope: Groups) -> DataFrame:
    """Min-max scale each feature to [0, 1] within ``scope``. A constant feature becomes 0."""
    bounds = {}
    for feature, column in FEATURES.items():
        bounds |= {
            f"least_{feature}": F.min(column),
            f"greatest_{feature}": F.max(column),
        }
    scaled = {
        f"scaled_{name}": min_max_scale(
            F.col(column), F.col(f"least_{name}"), F.col(f"greatest_{name}")
        )
        for name, column in FEATURES.items()
    }
    return scope.with_aggregates(candidates, bounds).withColumns(scaled).drop(*bounds)


def behavioral_score(weights: Weights | Mapping[str, Column]) -> Column:
    """Return the weighted sum of the scaled features. Column weights may vary by row."""
    feature_weights = asdict(weights) if isinstance(weights, Weights) else weights
    first, *rest = (
        F.col(f"scaled_{name}") * feature_weights[name] for name in FEATURES
    )
    return sum(rest, first)


def rank_scaled(
    scaled: DataFrame, pools: Groups, weights: Weights | Mapping[str, Column]
) -> DataFrame:
    """Add ``behavioral_score`` and ``behavioral_rank``, breaking ties by :func:`pool_order`."""
    scored = scaled.withColumn("behavioral_score", behavioral_score(weights))
    sort_keys = [score_sort_key(F.col("behavioral_score")).desc(), *pool_order()]
    return pools.with_rank(scored, sort_keys, "behavioral_rank")


def rank_candidates(
    features: DataFrame,
    weights: Weights = DEFAULTS.weights,
    across_visitors: bool = False,
    pool_sizes: DataFrame | None = None,
) -> DataFrame:
    """Scale, score and rank candidate pools of any size without truncating them.

    Features are scaled within each visitor's pool, or globally with ``across_visitors`` so that
    scores are comparable between visitors. ``pool_sizes`` is a cheap upper bound; see
    :func:`transform_by_group_size`.
    """
    if across_visitors:
        features = scale_features(materialize(features, "features"), LargeGroups())

    def rank_pools(df: DataFrame, pools: Groups) -> DataFrame:
        return rank_scaled(
            df if across_visitors else scale_features(df, pools), pools, weights
        )

    ranked = transform_by_group_size(features, ["visitorid"], rank_pools, pool_sizes)
    return ranked.select(*PAIR_KEYS, "source", "behavioral_score", "behavioral_rank")
