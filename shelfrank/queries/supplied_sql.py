"""DuckDB SQL equivalents of the queries over externally supplied candidates and lists."""

from shelfrank.queries.inputs_sql import (
    HAS_IDS,
    POSITIONED_LISTS,
    PRIORITY,
    SIGNALS,
    STANDARD_RUN,
    ranking_cte,
    reranked_lists_cte,
    min_max_scale_sql,
    build_query,
)

_MERGED_CTE = f"""
    merged AS (
        SELECT visitorid, itemid, source, candidate_score, {PRIORITY} AS priority
        FROM candidate_feed WHERE {HAS_IDS} AND candidate_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY visitorid, itemid
            ORDER BY priority, candidate_score DESC, source NULLS LAST) = 1)"""

_FEATURES_CTES = f"""{_MERGED_CTE}, {SIGNALS},
    features AS (
        SELECT merged.*, weights.*, coalesce(preference, 0) AS user_preference_score,
            coalesce(popularity_score, 0) AS popularity_score,
            coalesce(pow(0.5, age_days / 7), 0) AS recency_score
        FROM merged LEFT JOIN pairs USING (visitorid, itemid) LEFT JOIN popularity USING (itemid),
            ({STANDARD_RUN}) weights)"""

_RANKED_PER_VISITOR_CTES = ranking_cte(
    "features", "visitorid", "PARTITION BY visitorid"
)
_SELECT_RANKS = (
    "SELECT visitorid, itemid, source, behavioral_score, behavioral_rank FROM ranked"
)

MERGE_CANDIDATE_SOURCES = build_query(_MERGED_CTE, "SELECT * FROM merged")

CATEGORY_CAP = build_query(
    _MERGED_CTE,
    """
    SELECT visitorid, itemid, source, candidate_score, category_id
    FROM merged JOIN item_catalog USING (itemid) WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitorid, category_id
        ORDER BY priority, candidate_score DESC, itemid) <= 25""",
)

CANDIDATE_FEATURES = build_query(
    _FEATURES_CTES,
    _RANKED_PER_VISITOR_CTES,
    """
    SELECT visitorid, itemid, source, candidate_score, user_preference_score, popularity_score,
        recency_score, scaled_preference, scaled_popularity, scaled_recency, scaled_candidate
    FROM ranked""",
)

RANK_SUPPLIED_CANDIDATES = build_query(
    _FEATURES_CTES, _RANKED_PER_VISITOR_CTES, _SELECT_RANKS
)

RANK_WITH_GLOBAL_SCALING = build_query(
    _FEATURES_CTES, ranking_cte("features", "visitorid", ""), _SELECT_RANKS
)

RERANK_SUPPLIED_LISTS = build_query(
    reranked_lists_cte("decided"),
    """
    SELECT ranker, visitorid, slot, itemid, source, behavioral_score, normalized_margin,
        decision_score, explanation, decision_rank
    FROM decided WHERE decision_rank <= 20""",
)

RERANK_WITH_GLOBAL_THRESHOLDS = build_query(
    reranked_lists_cte("decided", scope="ranker"),
    """
    SELECT ranker, visitorid, slot, itemid, normalized_margin, is_high_margin, decision_score,
        explanation, decision_rank
    FROM decided WHERE decision_rank <= 20""",
)

CATEGORY_AWARE_RERANK = build_query(
    POSITIONED_LISTS,
    f"""
    relative AS (
        SELECT itemid, {min_max_scale_sql("margin", "(PARTITION BY category_id)")} AS standing
        FROM item_catalog WHERE margin IS NOT NULL AND category_id IS NOT NULL)""",
    """
    SELECT ranker, visitorid, slot, itemid, coalesce(standing, 0) AS category_margin,
        behavioral_score * (1 + 0.15 * category_margin) AS decision_score,
        row_number() OVER (PARTITION BY ranker, visitorid
            ORDER BY round(decision_score, 12) DESC NULLS LAST, slot)::INT AS decision_rank
    FROM heads LEFT JOIN relative USING (itemid)""",
)
