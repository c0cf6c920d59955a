"""DuckDB SQL for the exact reference values of the approximate queries."""

from shelfrank.queries.inputs_sql import EVENT_DATE, SIGNALS, SPLIT, build_query

EXACT_CATEGORY_REACH = build_query(
    SIGNALS,
    f"""
    SELECT category_id, period, count(*) AS signals, count(DISTINCT visitorid) AS visitors
    FROM signals JOIN item_catalog USING (itemid),
        unnest(['all', date_trunc('week', {EVENT_DATE})::DATE::VARCHAR]) periods(period)
    WHERE category_id IS NOT NULL AND visitorid IS NOT NULL GROUP BY ALL""",
)

TIMED_EVENTS = build_query(SPLIT, "SELECT * FROM timed")

LISTED_MARGINS_AND_SCORES = """
    SELECT ranker, coalesce(margin, 0) AS margin, behavioral_score AS score
    FROM ranker_lists LEFT JOIN item_catalog USING (itemid)"""
