"""DuckDB SQL batch queries for the final state of each incrementally maintained table."""

from shelfrank.queries.inputs_sql import (
    EDGES,
    EVENT_DATE,
    HAS_IDS,
    LIST_COLUMNS,
    RECEIVED_DATE,
    SIGNALS,
    VALID_TIME,
    recommendation_ctes,
    reranked_lists_cte,
    build_query,
)

EVENT_STORE_BY_DAY = f"""
    SELECT {EVENT_DATE} AS event_date, count(*) AS event_count,
        count(DISTINCT visitorid) AS visitor_count,
        count(*) FILTER ({RECEIVED_DATE} > {EVENT_DATE}) AS late_count
    FROM shop_events WHERE {VALID_TIME} GROUP BY event_date"""

INCREMENTAL_PREFERENCE_UPSERT = build_query(
    SIGNALS,
    f"""
    SELECT visitorid, itemid, sum(weight) AS user_preference_score, count(*) AS signal_count,
        max(timestamp_ms) AS last_ms
    FROM signals WHERE {HAS_IDS} GROUP BY ALL""",
)

INCREMENTAL_COOCCURRENCE_UPDATE = build_query(SIGNALS, EDGES, "SELECT * FROM edges")

CATALOG_UPSERT = """
    SELECT itemid, price, margin, category_id, change_id AS last_change_id FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_removed
    UNION ALL
    SELECT itemid, price, margin, category_id, NULL
    FROM item_catalog ANTI JOIN catalog_changes USING (itemid)"""

REFRESH_LISTS_AFTER_MARGIN_CHANGES = build_query(
    reranked_lists_cte("earlier"),
    reranked_lists_cte("later", catalog=f"({CATALOG_UPSERT})"),
    """SELECT ranker, visitorid, slot, later.itemid, later.decision_score, later.explanation,
        later.decision_rank,
        if(earlier.decision_rank <= 20, earlier.decision_rank, NULL) AS previous_rank
    FROM later JOIN earlier USING (ranker, visitorid, slot) WHERE later.decision_rank <= 20""",
)

RECOMMEND_FROM_STORED_TABLES = build_query(
    SIGNALS,
    recommendation_ctes("shop_events", catalog=f"({CATALOG_UPSERT})"),
    f"SELECT {LIST_COLUMNS} FROM lists",
)
