"""DuckDB SQL for model training data and baselines."""

from shelfrank.queries.inputs_sql import (
    EVENT_DATE,
    HAS_IDS,
    SIGNALS,
    SPLIT,
    signal_ctes,
    build_query,
)

TRAIN_PREFERENCES = build_query(SPLIT, signal_ctes("train"), "SELECT * FROM pairs")

POPULAR_UNTOUCHED_ITEMS = build_query(
    SPLIT,
    signal_ctes("train"),
    """
    SELECT visitorid, itemid
    FROM (
        FROM (SELECT DISTINCT visitorid FROM truth SEMI JOIN pairs USING (visitorid)),
            (SELECT itemid, sum(preference) AS total FROM pairs GROUP BY itemid)
    ) ANTI JOIN pairs USING (visitorid, itemid)
    QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY total DESC, itemid) <= 20""",
)

ITEM_AUDIENCES = build_query(
    SIGNALS, "SELECT itemid, count(*) AS visitors FROM pairs GROUP BY ALL"
)

VISITOR_ACTIVITY = build_query(
    SIGNALS,
    f"""
    SELECT visitorid, count(*) FILTER (event = 'view') AS view_count,
        count(*) FILTER (event = 'addtocart') AS cart_count,
        count(*) FILTER (event = 'transaction') AS purchase_count,
        count(DISTINCT itemid) AS item_count, count(DISTINCT {EVENT_DATE}) AS active_days
    FROM signals WHERE {HAS_IDS} GROUP BY visitorid""",
)
