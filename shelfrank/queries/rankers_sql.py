"""DuckDB SQL equivalents of the queries that evaluate external rankers."""

from shelfrank.queries.inputs_sql import (
    ATTRIBUTED_PURCHASES,
    POSITIONED_LISTS,
    SIGNALS,
    SIX_METRICS,
    SPLIT,
    comparison_report_sql,
    list_scores_cte,
    build_query,
)

_SCORES = f"{SPLIT}, {POSITIONED_LISTS}, {list_scores_cte('heads', 'ranker')}"

VISITOR_LIST_METRICS = build_query(_SCORES, "SELECT * FROM scores")

COMPARE_TWO_RANKERS = build_query(
    _SCORES, comparison_report_sql("ranker", "incumbent", "challenger")
)

METRICS_BY_CUTOFF = build_query(
    SPLIT,
    POSITIONED_LISTS,
    "cutoffs AS (SELECT unnest([1, 3, 5, 10, 20]) AS k)",
    list_scores_cte("(FROM heads, cutoffs)", "ranker, k", "k"),
    f"""SELECT ranker, k, count(visitorid) AS visitor_count, {SIX_METRICS}
    FROM (FROM rankers, cutoffs) LEFT JOIN scores USING (ranker, k) GROUP BY ranker, k""",
)

MAP_AND_RECALL = build_query(
    SPLIT,
    POSITIONED_LISTS,
    """
    hits AS (
        SELECT ranker, visitorid,
            row_number() OVER (PARTITION BY ranker, visitorid ORDER BY min(position))
                / min(position) AS precision_here
        FROM heads JOIN truth USING (visitorid, itemid) GROUP BY ranker, visitorid, itemid),
    scores AS (
        SELECT ranker, visitorid, coalesce(sum(precision_here), 0) / least(t, 20) AS average,
            count(precision_here) / t AS recall
        FROM (SELECT DISTINCT ranker, visitorid FROM heads)
            JOIN (SELECT visitorid, count(*) AS t FROM truth GROUP BY ALL) USING (visitorid)
            LEFT JOIN hits USING (ranker, visitorid)
        GROUP BY ranker, visitorid, t)""",
    """
    SELECT ranker, count(visitorid) AS visitor_count, coalesce(avg(average), 0) AS map_at_k,
        coalesce(avg(recall), 0) AS recall_at_k
    FROM rankers LEFT JOIN scores USING (ranker) GROUP BY ranker""",
)

YIELD_AT_PURCHASE_MARGIN = build_query(
    SPLIT,
    POSITIONED_LISTS,
    """
    valued AS (
        SELECT visitorid, itemid, coalesce((
            SELECT if(is_removed, 0, coalesce(c.margin, 0)) FROM catalog_changes c
            WHERE c.itemid = bought.itemid AND epoch_us(changed_at) <= bought_ms * 1000
            ORDER BY changed_at DESC, change_id DESC LIMIT 1), margin, 0) AS earned
        FROM (SELECT visitorid, itemid, min(timestamp_ms) AS bought_ms FROM test GROUP BY ALL)
            bought LEFT JOIN item_catalog USING (itemid))""",
    """
    SELECT ranker, count(earned) AS hits, coalesce(sum(earned), 0) AS margin_yield,
        coalesce(sum(earned / log2(position + 1)), 0) AS position_weighted_yield
    FROM heads LEFT JOIN valued USING (visitorid, itemid) GROUP BY ranker""",
)

SAME_ITEMS_AUDIT = build_query(
    POSITIONED_LISTS,
    """
    SELECT visitorid, len(list_intersect(a, b)) AS shared_items,
        list_unique(a)::BIGINT - shared_items AS dropped_items,
        list_unique(b)::BIGINT - shared_items AS added_items,
        CASE WHEN len(a) = 0 OR len(b) = 0 THEN 'missing_list'
            WHEN dropped_items + added_items > 0 THEN 'different_items'
            WHEN a = b THEN 'identical' ELSE 'reordered' END AS verdict
    FROM (
        SELECT visitorid,
            coalesce(list(itemid ORDER BY slot) FILTER (ranker = 'incumbent'), []) AS a,
            coalesce(list(itemid ORDER BY slot) FILTER (ranker = 'challenger'), []) AS b
        FROM heads WHERE ranker IN ('incumbent', 'challenger') GROUP BY visitorid)""",
)

EXPOSURE_CONCENTRATION = build_query(
    POSITIONED_LISTS,
    """
    exposures AS (
        SELECT ranker, itemid, coalesce(sum(1 / log2(position + 1)), 0) AS exposure
        FROM (FROM rankers, item_catalog) LEFT JOIN heads USING (ranker, itemid)
        GROUP BY ranker, itemid),
    levels AS (SELECT ranker, exposure, count(*) AS items FROM exposures GROUP BY ALL),
    gaps AS (
        SELECT ranker, sum(a.items * b.items * abs(a.exposure - b.exposure)) AS gap
        FROM levels a JOIN levels b USING (ranker) GROUP BY ranker)""",
    """
    SELECT ranker, count(*) FILTER (exposure > 0) AS covered_items,
        coalesce(covered_items / nullif(count(itemid), 0), 0) AS coverage,
        any_value(gap) / nullif(2 * count(itemid) * sum(exposure), 0) AS gini
    FROM rankers LEFT JOIN exposures USING (ranker) LEFT JOIN gaps USING (ranker)
    GROUP BY ranker""",
)

AB_TEST_READOUT = build_query(
    SIGNALS,
    POSITIONED_LISTS,
    ATTRIBUTED_PURCHASES,
    """
    arms AS (
        SELECT visitorid, md5(visitorid::VARCHAR)[1] <= '7' AS in_control FROM ranker_lists
        GROUP BY visitorid HAVING bool_or(ranker = 'incumbent') AND bool_or(ranker = 'challenger')),
    served AS (
        FROM credited JOIN arms USING (visitorid)
        WHERE ranker = if(in_control, 'incumbent', 'challenger')),
    outcomes AS (
        SELECT readout_date, in_control, (
            SELECT coalesce(sum(margin / log2(position + 1)), 0) FROM served
            WHERE served.visitorid = arms.visitorid AND purchase_date <= readout_date) AS outcome
        FROM arms, (SELECT DISTINCT purchase_date AS readout_date FROM served))""",
    """
    SELECT readout_date, count(*) FILTER (in_control) AS control_visitors,
        count(*) FILTER (NOT in_control) AS treatment_visitors,
        avg(outcome) FILTER (in_control) AS control_mean,
        avg(outcome) FILTER (NOT in_control) AS treatment_mean,
        treatment_mean - control_mean AS mean_difference,
        sqrt(var_samp(outcome) FILTER (in_control) / control_visitors
            + var_samp(outcome) FILTER (NOT in_control) / treatment_visitors) AS std_error
    FROM outcomes GROUP BY readout_date""",
)
