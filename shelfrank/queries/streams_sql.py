"""DuckDB SQL batch queries for the final result of each streaming job."""

from shelfrank.queries.inputs_sql import (
    ATTRIBUTED_PURCHASES,
    EVENT_DATE,
    HAS_IDS,
    POSITIONED_LISTS,
    KNOWN_EVENT,
    LIST_COLUMNS,
    RECEIVED_DATE,
    SIGNALS,
    SPLIT,
    VALID_TIME,
    WEIGHT,
    recommendation_ctes,
    signal_ctes,
    build_query,
)

STREAM_INGEST_EVENTS = f"""
    SELECT {RECEIVED_DATE} AS received_date,
        if({VALID_TIME}, if({KNOWN_EVENT}, 'signal', 'unknown_event'), 'bad_time') AS outcome,
        count(*) AS row_count, sum(if({VALID_TIME} AND {KNOWN_EVENT}, {WEIGHT}, 0)) AS weight_sum
    FROM shop_events GROUP BY ALL"""

STREAM_DROP_REPEATS = f"""
    SELECT DISTINCT visitorid, itemid, event, timestamp_ms, transactionid
    FROM shop_events WHERE {VALID_TIME}"""

STREAM_PREFERENCES = build_query(
    SIGNALS,
    f"""
    SELECT visitorid, itemid, sum(weight) AS user_preference_score, max(timestamp_ms) AS last_ms,
        first(event ORDER BY timestamp_ms DESC, weight DESC) AS last_event
    FROM signals WHERE {HAS_IDS} GROUP BY visitorid, itemid""",
)

_LIVE_PREFERENCES = build_query(
    SIGNALS,
    """
    SELECT * REPLACE ((max(last_ms) OVER (PARTITION BY visitorid) - last_ms) / 86400000 AS age_days)
    FROM pairs""",
)

STREAM_REFRESH_RECOMMENDATIONS = build_query(
    f"live AS ({_LIVE_PREFERENCES})",
    SPLIT,
    signal_ctes("train"),
    recommendation_ctes("live", pairs="live"),
    f"SELECT {LIST_COLUMNS} FROM lists",
)

STREAM_WINDOW_POPULARITY = build_query(
    SIGNALS,
    f"""
    SELECT *, row_number() OVER (
        PARTITION BY window_start ORDER BY weight_sum DESC, itemid)::INT AS popularity_rank
    FROM (
        SELECT {EVENT_DATE} - days::INT AS window_start, itemid, sum(weight) AS weight_sum
        FROM signals, range(7) earlier(days) WHERE itemid IS NOT NULL GROUP BY ALL)
    QUALIFY popularity_rank <= 50""",
)

STREAM_VISITOR_SESSIONS = build_query(
    SIGNALS,
    f"""
    paused AS (
        SELECT *, timestamp_ms - lag(timestamp_ms, 1, timestamp_ms) OVER (
            PARTITION BY visitorid ORDER BY timestamp_ms) > 1800000 AS opens
        FROM signals WHERE {HAS_IDS}),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY visitorid ORDER BY timestamp_ms) AS visit
        FROM paused)""",
    """
    SELECT visitorid, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
        count(*) AS signal_count, count(DISTINCT itemid) AS item_count, sum(weight) AS weight_sum,
        bool_or(event = 'transaction') AS has_purchase
    FROM numbered GROUP BY visitorid, visit""",
)

STREAM_GUARD_ALERTS = build_query(
    SIGNALS,
    f"""
    SELECT visitorid, min(received_at) AS flagged_at
    FROM signals WHERE {HAS_IDS} GROUP BY visitorid, itemid
    QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY min(received_at)) = 51""",
)

STREAM_LIST_YIELD = build_query(
    SIGNALS,
    POSITIONED_LISTS,
    ATTRIBUTED_PURCHASES,
    """
    SELECT ranker, purchase_date, count(*) AS purchase_count,
        count(position) AS hit_count, coalesce(sum(margin), 0) AS margin_yield,
        coalesce(sum(margin / log2(position + 1)), 0) AS position_weighted_yield
    FROM credited GROUP BY ALL""",
)

STREAM_CART_CONVERSION = build_query(
    SIGNALS,
    """
    SELECT c.visitorid, c.itemid, c.timestamp_ms AS cart_ms, min(p.timestamp_ms) AS purchase_ms
    FROM signals c LEFT JOIN (FROM signals WHERE event = 'transaction') p
        ON p.visitorid = c.visitorid AND p.itemid = c.itemid
        AND p.timestamp_ms - c.timestamp_ms BETWEEN 0 AND 86400000
    WHERE c.event = 'addtocart' AND c.visitorid IS NOT NULL AND c.itemid IS NOT NULL
    GROUP BY ALL""",
)
