"""DuckDB SQL equivalents of the item graph queries."""

from shelfrank.queries.inputs_sql import (
    EDGES,
    HAS_IDS,
    SIGNALS,
    decision_cte,
    build_query,
)

_TOP_NEIGHBORS = """
    shelves AS (
        SELECT *, row_number() OVER (
            PARTITION BY item_id ORDER BY strength DESC, related_item_id)::INT AS related_rank
        FROM edges QUALIFY related_rank <= 10)"""

COOCCURRENCE_EDGES = build_query(SIGNALS, EDGES, "SELECT * FROM edges")

RELATED_ITEMS = build_query(SIGNALS, EDGES, _TOP_NEIGHBORS, "SELECT * FROM shelves")

BOUGHT_TOGETHER = build_query(
    SIGNALS,
    """
    lines AS (
        SELECT transactionid, itemid, count(*) OVER (PARTITION BY itemid) AS baskets
        FROM signals
        WHERE event = 'transaction' AND transactionid IS NOT NULL AND itemid IS NOT NULL
        GROUP BY transactionid, itemid)""",
    """
    SELECT a.itemid AS item_id, b.itemid AS related_item_id, count(*) AS basket_count,
        count(*) / a.baskets AS confidence,
        confidence * (SELECT count(DISTINCT transactionid) FROM lines) / b.baskets AS lift
    FROM lines a JOIN lines b ON a.transactionid = b.transactionid AND a.itemid <> b.itemid
    GROUP BY a.itemid, b.itemid, a.baskets, b.baskets HAVING count(*) >= 2""",
)

CART_CROSS_SELL = build_query(
    f"rules AS ({BOUGHT_TOGETHER})",
    SIGNALS,
    f"""
    carts AS (
        SELECT DISTINCT visitorid, itemid FROM signals added
        WHERE event = 'addtocart' AND {HAS_IDS} AND NOT EXISTS (
            FROM signals WHERE event = 'transaction' AND visitorid = added.visitorid
                AND itemid = added.itemid AND timestamp_ms >= added.timestamp_ms)),
    offers AS (
        SELECT visitorid, related_item_id AS itemid, item_id AS cart_item_id, confidence
        FROM carts JOIN rules ON carts.itemid = item_id
        QUALIFY row_number() OVER (
            PARTITION BY visitorid, related_item_id
            ORDER BY round(confidence, 12) DESC, item_id) = 1),
    chosen AS (
        SELECT offers.*, confidence AS behavioral_score, coalesce(margin, 0) AS margin,
            0.15::DOUBLE AS alpha, row_number() OVER (
                PARTITION BY visitorid ORDER BY round(confidence, 12) DESC, itemid)::INT AS place
        FROM offers JOIN item_catalog USING (itemid) ANTI JOIN carts USING (visitorid, itemid)
        QUALIFY place <= 20)""",
    decision_cte("lists", "chosen", "visitorid", "visitorid", "place"),
    """
    SELECT visitorid, itemid, cart_item_id, confidence, place AS confidence_rank, decision_score,
        decision_rank
    FROM lists""",
)

ITEM_COMPONENTS = build_query(
    SIGNALS,
    EDGES,
    """
    strong AS (FROM edges WHERE strength >= 5),
    reachable AS (
        SELECT item_id AS itemid, item_id AS origin FROM strong
        GROUP BY item_id HAVING item_id < min(related_item_id)
        UNION
        SELECT related_item_id, origin FROM reachable JOIN strong ON itemid = item_id
        WHERE origin < related_item_id)""",
    """
    SELECT itemid, min(origin) AS component_id,
        count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reachable GROUP BY itemid""",
)


def _step(step_number: int) -> str:
    return f"""
    step{step_number} AS (
        SELECT visitorid, related_item_id AS itemid, sum(mass * share) AS mass
        FROM step{step_number - 1} earlier JOIN flows ON earlier.itemid = item_id GROUP BY ALL)"""


WALK_CANDIDATES = build_query(
    SIGNALS,
    EDGES,
    _TOP_NEIGHBORS,
    """
    flows AS (SELECT *, strength / sum(strength) OVER (PARTITION BY item_id) AS share FROM shelves),
    step0 AS (
        SELECT visitorid, itemid, preference / sum(preference) OVER (PARTITION BY visitorid) AS mass
        FROM pairs WHERE place <= 30)""",
    _step(1),
    _step(2),
    _step(3),
    """
    SELECT visitorid, itemid, sum(mass) AS walk_score, row_number() OVER (
        PARTITION BY visitorid ORDER BY round(sum(mass), 12) DESC, itemid)::INT AS walk_rank
    FROM (FROM step1 UNION ALL FROM step2 UNION ALL FROM step3)
        ANTI JOIN pairs USING (visitorid, itemid)
    GROUP BY visitorid, itemid QUALIFY walk_rank <= 20""",
)

APPROX_SIMILAR_ITEMS = build_query(
    SIGNALS,
    """
    audiences AS (
        SELECT visitorid, itemid, count(*) OVER (PARTITION BY itemid) AS size
        FROM pairs QUALIFY size >= 5)""",
    """
    SELECT a.itemid AS item_id, b.itemid AS related_item_id, count(*) AS shared_visitors,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.visitorid = b.visitorid AND a.itemid < b.itemid
    GROUP BY a.itemid, b.itemid, a.size, b.size
    HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))""",
)
