"""DuckDB SQL equivalents of the candidate retrieval and recommendation queries."""

from shelfrank.queries.inputs_sql import (
    EDGES,
    LIST_COLUMNS,
    SIGNALS,
    recommendation_ctes,
    margin_candidates_sql,
    related_items_cte,
    build_query,
)

_LISTS_CTES = f"{SIGNALS}, {recommendation_ctes('shop_events')}"

HISTORY_CANDIDATES = build_query(
    SIGNALS,
    """
    SELECT visitorid, itemid, 'history' AS source, preference AS candidate_score
    FROM pairs WHERE place <= 50""",
)

GLOBAL_POPULAR_ITEMS = build_query(
    SIGNALS,
    """
    SELECT itemid, 'global' AS source, popularity_score AS candidate_score,
        place::INT AS popularity_rank
    FROM popularity WHERE place <= 50""",
)

# Exact scores of all neighbors a visitor hasn't seen, used to evaluate approximate retrieval.
ALL_COOCCURRENCE_SCORES = build_query(
    SIGNALS, EDGES, related_items_cte("pairs"), "SELECT * FROM related"
)

COOCCURRENCE_CANDIDATES = f"""
    SELECT visitorid, itemid, 'cooccurrence' AS source, score AS candidate_score
    FROM ({ALL_COOCCURRENCE_SCORES}) WHERE place <= 50"""

MARGIN_CANDIDATES = build_query(
    SIGNALS, f"SELECT * EXCLUDE (place) FROM ({margin_candidates_sql('pairs')})"
)

CANDIDATE_POOL = build_query(
    _LISTS_CTES, "SELECT visitorid, itemid, source, candidate_score FROM pools"
)

BEHAVIORAL_RANKING = build_query(
    _LISTS_CTES,
    "SELECT visitorid, itemid, source, behavioral_score, behavioral_rank FROM lists",
)

BATCH_RECOMMENDATIONS = build_query(_LISTS_CTES, f"SELECT {LIST_COLUMNS} FROM lists")

ITEM_EXPOSURE_SHIFT = build_query(
    _LISTS_CTES,
    """
    SELECT itemid, count(*) AS list_count,
        count(*) FILTER (decision_rank < behavioral_rank) AS promoted_count,
        count(*) FILTER (decision_rank > behavioral_rank) AS demoted_count,
        sum(1 / log2(behavioral_rank + 1)) AS baseline_exposure,
        sum(1 / log2(decision_rank + 1)) AS decision_exposure
    FROM lists GROUP BY itemid""",
)
