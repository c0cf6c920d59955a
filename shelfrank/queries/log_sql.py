"""DuckDB SQL equivalents of the queries that analyze and split the event log."""

from shelfrank.queries.inputs_sql import (
    HAS_IDS,
    HASHED_CATALOG,
    KNOWN_EVENT,
    SIGNALS,
    SPLIT,
    VALID_TIME,
    build_query,
)

INTERACTION_SIGNALS = build_query(
    SIGNALS,
    """
    SELECT visitorid, itemid, event, epoch_ms(timestamp_ms) AS event_time,
        weight AS interaction_weight
    FROM signals""",
)

USER_ITEM_PREFERENCES = build_query(
    SIGNALS, "SELECT visitorid, itemid, preference AS user_preference_score FROM pairs"
)

USER_ITEM_RECENCY = build_query(
    SIGNALS,
    "SELECT visitorid, itemid, pow(0.5, age_days / 7) AS recency_score FROM pairs",
)

ITEM_POPULARITY = build_query(
    SIGNALS, "SELECT itemid, weight_sum, popularity_score FROM popularity"
)

ITEM_HASH_ATTRIBUTES = build_query(SIGNALS, HASHED_CATALOG, "SELECT * FROM hashed")

ITEM_FEATURE_TABLE = build_query(
    SIGNALS,
    """
    SELECT itemid, price, margin, category_id, coalesce(popularity_score, 0) AS popularity_score
    FROM item_catalog LEFT JOIN popularity USING (itemid)""",
)

EVENT_LOG_PROFILE = f"""
    SELECT coalesce(judged, 'all') AS kind, count(*) AS event_count,
        count(DISTINCT visitorid) AS visitor_count, count(DISTINCT itemid) AS item_count,
        count(*) FILTER (NOT ({HAS_IDS})) AS null_id_count,
        min(timestamp_ms) FILTER ({VALID_TIME}) AS first_ms,
        max(timestamp_ms) FILTER ({VALID_TIME}) AS last_ms
    FROM (
        SELECT *, if({VALID_TIME}, if({KNOWN_EVENT}, event, 'unknown_event'), 'bad_time') AS judged
        FROM shop_events)
    GROUP BY ROLLUP (judged)"""

HEAVY_VISITOR_REPORT = build_query(
    SIGNALS,
    f"""
    SELECT visitorid, count(DISTINCT itemid) AS item_count, count(*) AS signal_count,
        count(*) FILTER (event = 'transaction') AS purchase_count,
        sum(weight) / sum(sum(weight)) OVER () AS weight_share
    FROM signals WHERE {HAS_IDS} GROUP BY visitorid QUALIFY item_count > 50""",
)

TRENDING_ITEMS = build_query(
    SIGNALS,
    """
    SELECT *, row_number() OVER (
        PARTITION BY category_id ORDER BY round(trend_score, 6) DESC, itemid)::INT AS trend_rank
    FROM (
        SELECT category_id, itemid,
            sum(weight * pow(0.5, (latest - timestamp_ms) / 86400000 / 7)) AS trend_score
        FROM signals JOIN item_catalog USING (itemid),
            (SELECT max(timestamp_ms) AS latest FROM signals)
        WHERE category_id IS NOT NULL GROUP BY ALL)
    QUALIFY trend_rank <= 10""",
)

CONVERSION_FUNNEL = build_query(
    SIGNALS,
    f"""
    viewed AS (
        SELECT visitorid, itemid, min(timestamp_ms) AS view_ms
        FROM signals WHERE event = 'view' AND {HAS_IDS} GROUP BY ALL),
    carted AS (
        SELECT visitorid, itemid, min(timestamp_ms) AS cart_ms
        FROM signals JOIN viewed USING (visitorid, itemid)
        WHERE event = 'addtocart' AND timestamp_ms >= view_ms GROUP BY ALL),
    bought AS (
        SELECT visitorid, itemid, min(timestamp_ms) AS buy_ms
        FROM signals JOIN carted USING (visitorid, itemid)
        WHERE event = 'transaction' AND timestamp_ms >= cart_ms GROUP BY ALL)""",
    """
    SELECT category_id, count(*) AS viewed_pairs, count(cart_ms) AS carted_pairs,
        count(buy_ms) AS bought_pairs, carted_pairs / viewed_pairs AS cart_rate,
        bought_pairs / viewed_pairs AS purchase_rate
    FROM viewed LEFT JOIN carted USING (visitorid, itemid)
        LEFT JOIN bought USING (visitorid, itemid) LEFT JOIN item_catalog USING (itemid)
    GROUP BY category_id""",
)

CHRONOLOGICAL_SPLIT = build_query(SPLIT, "SELECT * FROM split")

POSITIONAL_SPLIT = build_query(SPLIT, "SELECT * FROM by_position")

GROUND_TRUTH = build_query(SPLIT, "SELECT * FROM truth")

FIRST_TEST_VISITORS = build_query(
    SPLIT,
    """
    SELECT visitorid, min(timestamp_ms) AS first_test_ms,
        row_number() OVER (ORDER BY min(timestamp_ms), visitorid)::INT AS visitor_rank
    FROM test WHERE visitorid IS NOT NULL GROUP BY visitorid QUALIFY visitor_rank <= 50""",
)

FEATURE_BACKFILL = build_query(
    SIGNALS,
    f"""
    totals AS (
        SELECT itemid, timestamp_ms AS since, sum(sum(weight)) OVER item AS total,
            lead(timestamp_ms, 1, 9223372036854) OVER item AS until
        FROM signals WHERE itemid IS NOT NULL GROUP BY itemid, timestamp_ms
        WINDOW item AS (PARTITION BY itemid ORDER BY timestamp_ms)),
    times AS (
        SELECT timestamp_ms, lag(timestamp_ms) OVER (ORDER BY timestamp_ms) AS now_ms
        FROM signals GROUP BY timestamp_ms),
    states AS (
        SELECT timestamp_ms, now_ms, min(total) AS low, max(total) AS high
        FROM times JOIN totals ON since < timestamp_ms AND timestamp_ms <= until GROUP BY ALL),
    contacts AS (
        SELECT visitorid, itemid, timestamp_ms, sum(weight) AS interaction_weight,
            sum(sum(weight)) OVER pair - sum(weight) AS user_preference_score,
            lag(timestamp_ms) OVER pair AS last_ms
        FROM signals WHERE {HAS_IDS} GROUP BY visitorid, itemid, timestamp_ms
        WINDOW pair AS (PARTITION BY visitorid, itemid ORDER BY timestamp_ms))""",
    """
    SELECT visitorid, contacts.itemid, timestamp_ms, interaction_weight, user_preference_score,
        if(total IS NULL, 0, coalesce((total - low) / nullif(high - low, 0), 1))
            AS popularity_score,
        coalesce(pow(0.5, (now_ms - last_ms) / 86400000 / 7), 0) AS recency_score
    FROM contacts LEFT JOIN states USING (timestamp_ms) LEFT JOIN totals
        ON totals.itemid = contacts.itemid AND until = timestamp_ms AND since < timestamp_ms""",
)
