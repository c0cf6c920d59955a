"""Common table expressions (CTEs) shared by the DuckDB SQL queries.

Each step is written for readability and is not optimized for scale.
"""

VALID_TIME = "timestamp_ms BETWEEN -9223372036854 AND 9223372036854"
HAS_IDS = "visitorid IS NOT NULL AND itemid IS NOT NULL"
KNOWN_EVENT = "event IN ('view', 'addtocart', 'transaction')"
WEIGHT = "(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 3 ELSE 5 END)::DOUBLE"
PRIORITY = "CASE source WHEN 'history' THEN 1 WHEN 'cooccurrence' THEN 2 WHEN 'global' THEN 3 ELSE 4 END"
EVENT_DATE = "epoch_ms(timestamp_ms)::DATE"
RECEIVED_DATE = "make_timestamp(epoch_us(received_at))::DATE"

LIST_COLUMNS = """visitorid, itemid, source, behavioral_rank, decision_rank, behavioral_score,
    normalized_margin, decision_score, explanation"""

SIX_METRICS = """
    coalesce(avg((hits > 0)::INT), 0) AS hit_rate,
    coalesce(avg(precision_at_k), 0) AS precision_at_k,
    coalesce(avg(ndcg), 0) AS ndcg,
    coalesce(avg(reciprocal_rank), 0) AS mrr,
    coalesce(sum(margin_yield), 0) AS margin_yield,
    coalesce(sum(position_weighted_yield), 0) AS position_weighted_yield"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def min_max_scale_sql(column: str, window: str = "scope", if_constant: int = 0) -> str:
    """Build an expression that min-max scales a column over a window."""
    min_sql = f"min({column}) OVER {window}"
    max_sql = f"max({column}) OVER {window}"
    return f"coalesce(({column} - {min_sql}) / nullif({max_sql} - {min_sql}, 0), {if_constant})"


def signal_ctes(events: str) -> str:
    """Build the ``signals``, ``pairs`` and ``popularity`` CTEs from an event log."""
    return f"""
    signals AS (SELECT *, {WEIGHT} AS weight FROM {events} WHERE {VALID_TIME} AND {KNOWN_EVENT}),
    pairs AS (
        SELECT visitorid, itemid, sum(weight) AS preference, max(timestamp_ms) AS last_ms,
            ((SELECT max(timestamp_ms) FROM signals) - max(timestamp_ms)) / 86400000 AS age_days,
            row_number() OVER (PARTITION BY visitorid ORDER BY sum(weight) DESC, itemid) AS place,
            count(*) OVER (PARTITION BY visitorid) AS touched
        FROM signals WHERE {HAS_IDS} GROUP BY visitorid, itemid),
    popularity AS (
        SELECT itemid, sum(weight) AS weight_sum,
            {min_max_scale_sql("sum(weight)", "()", 1)} AS popularity_score,
            row_number() OVER (ORDER BY sum(weight) DESC, itemid) AS place
        FROM signals WHERE itemid IS NOT NULL GROUP BY itemid)"""


SIGNALS = signal_ctes("shop_events")

EDGES = """
    edges AS (
        SELECT a.itemid AS item_id, b.itemid AS related_item_id, count(*) AS strength
        FROM pairs a JOIN pairs b ON a.visitorid = b.visitorid AND a.itemid <> b.itemid
        WHERE a.touched <= 50 AND b.touched <= 50 GROUP BY ALL)"""


def related_items_cte(visitors: str, pairs: str = "pairs") -> str:
    """Build the ``related`` CTE with all co-occurrence scores and ranks per visitor."""
    return f"""
    seeds AS MATERIALIZED (
        FROM {pairs} WHERE place <= 30 AND visitorid IN (SELECT visitorid FROM {visitors})),
    related AS (
        SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS place
        FROM (
            SELECT visitorid, related_item_id AS itemid, sum(strength)::DOUBLE AS score
            FROM seeds JOIN edges ON seeds.itemid = item_id GROUP BY ALL
        ) ANTI JOIN {pairs} USING (visitorid, itemid))"""


def margin_candidates_sql(visitors: str) -> str:
    """Build a SELECT for the highest-margin items in categories each visitor interacted with."""
    return f"""
    SELECT visitorid, itemid, 'margin' AS source, margin AS candidate_score,
        row_number() OVER (PARTITION BY visitorid ORDER BY margin DESC, itemid) AS place
    FROM (SELECT DISTINCT visitorid, category_id FROM pairs JOIN item_catalog USING (itemid))
        JOIN item_catalog USING (category_id)
    WHERE margin IS NOT NULL AND visitorid IN (SELECT visitorid FROM {visitors})
    QUALIFY place <= 50"""


def split_ctes(events: str) -> str:
    """Build the ``by_position``, ``split``, ``train``, ``test`` and ``truth`` CTEs from events."""
    return f"""
    timed AS (SELECT visitorid, itemid, event, timestamp_ms FROM {events} WHERE {VALID_TIME}),
    purchases AS (
        SELECT *, row_number() OVER (ORDER BY timestamp_ms) - 1 AS number, count(*) OVER () AS n
        FROM timed WHERE event = 'transaction'),
    by_position AS (
        SELECT *, if(
            row_number() OVER (ORDER BY timestamp_ms, visitorid, itemid, event)
                <= 4 * count(*) OVER () // 5, 'train', 'test') AS split_name
        FROM timed),
    split AS (
        SELECT timed.*, if(timestamp_ms <= cut, 'train', 'test') AS split_name
        FROM timed, (SELECT timestamp_ms AS cut FROM purchases WHERE number = 4 * n // 5)
        WHERE timestamp_ms <= cut OR event = 'transaction'
        UNION ALL SELECT * FROM by_position WHERE NOT EXISTS (FROM purchases)),
    train AS (FROM split WHERE split_name = 'train'),
    test AS (FROM split WHERE split_name = 'test'),
    truth AS (SELECT DISTINCT visitorid, itemid FROM test WHERE {HAS_IDS})"""


SPLIT = split_ctes("shop_events")

STANDARD_RUN = """
    SELECT 'standard' AS run, 'none' AS left_out, 0.4::DOUBLE AS w_preference,
        0.2::DOUBLE AS w_popularity, 0.3::DOUBLE AS w_recency, 0.1::DOUBLE AS w_candidate,
        7 AS half_life_days, 0.15::DOUBLE AS alpha, 20 AS top_k, 50 AS n_per_source,
        25 AS max_cat_limit"""


def ranking_cte(features: str, pool_keys: str, scope: str) -> str:
    """Build the ``ranked`` CTE from raw features and weights.

    Features are scaled over the ``scope`` window and rows are ranked within ``pool_keys``.
    """
    return f"""
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {pool_keys} ORDER BY round(behavioral_score, 12) DESC,
            priority, candidate_score DESC, itemid)::INT AS behavioral_rank
        FROM (
            SELECT *, {min_max_scale_sql("user_preference_score")} AS scaled_preference,
                {min_max_scale_sql("popularity_score")} AS scaled_popularity,
                {min_max_scale_sql("recency_score")} AS scaled_recency,
                {min_max_scale_sql("candidate_score")} AS scaled_candidate,
                w_preference * scaled_preference + w_popularity * scaled_popularity
                    + w_recency * scaled_recency + w_candidate * scaled_candidate
                    AS behavioral_score
            FROM {features} WINDOW scope AS ({scope})))"""


def decision_cte(
    cte_name: str, candidates: str, list_keys: str, scope: str, tiebreaker: str
) -> str:
    """Build a CTE that applies the margin boost and reranks within ``list_keys``.

    ``candidates`` must have ``margin`` and ``alpha`` columns. Margin scaling and quantile
    thresholds are computed per ``scope`` partition.
    """

    def meets_quantile_sql(column: str, quantile: float) -> str:
        return f"round({column}, 12) >= round(quantile_cont({column}, {quantile}) OVER scope, 12)"

    return f"""
    {cte_name} AS (
        SELECT *, row_number() OVER (PARTITION BY {list_keys}
            ORDER BY round(decision_score, 12) DESC NULLS LAST, {tiebreaker})::INT AS decision_rank
        FROM (
            SELECT *, {min_max_scale_sql("margin")} AS normalized_margin,
                {meets_quantile_sql("margin", 0.9)} AS is_high_margin,
                behavioral_score * (1 + alpha * normalized_margin)
                    * if(is_high_margin, 1.05::DOUBLE, 1) AS decision_score,
                CASE WHEN behavioral_score IS NULL THEN 'Baseline display item'
                    WHEN is_high_margin AND {meets_quantile_sql("behavioral_score", 0.5)}
                        THEN 'High relevance + High margin dollar'
                    WHEN is_high_margin THEN 'Margin-boosted tiebreaker'
                    WHEN {meets_quantile_sql("behavioral_score", 0.75)} THEN 'Pure high behavioral relevance'
                    ELSE 'Standard relevance retained' END AS explanation
            FROM {candidates} WINDOW scope AS (PARTITION BY {scope})))"""


def reranked_lists_cte(
    cte_name: str, catalog: str = "item_catalog", scope: str = "ranker, visitorid"
) -> str:
    """Build a CTE that reranks the untruncated external lists using margins from ``catalog``."""
    candidates = f"""(
        SELECT ranker_lists.*, coalesce(margin, 0) AS margin, 0.15::DOUBLE AS alpha
        FROM ranker_lists LEFT JOIN {catalog} USING (itemid))"""
    return decision_cte(cte_name, candidates, "ranker, visitorid", scope, "slot")


def recommendation_ctes(
    visitors: str,
    runs: str = STANDARD_RUN,
    catalog: str = "item_catalog",
    pairs: str = "pairs",
    further_source: str = "",
) -> str:
    """Build the ``offers``, ``pools``, ``ranked`` and ``lists`` CTEs per visitor and run."""
    top_k_candidates = "(FROM ranked WHERE behavioral_rank <= top_k)"
    return f"""{EDGES}, {related_items_cte(visitors, pairs)},
    runs AS ({runs}),
    served AS (SELECT DISTINCT visitorid FROM {visitors} WHERE visitorid IS NOT NULL),
    offers AS (
        SELECT *, {PRIORITY} AS priority FROM runs JOIN (
            SELECT visitorid, itemid, 'history' AS source, preference AS candidate_score, place
            FROM {pairs} SEMI JOIN served USING (visitorid)
            UNION ALL SELECT visitorid, itemid, 'cooccurrence', score, place FROM related
            UNION ALL SELECT visitorid, itemid, 'global', popularity_score, place
            FROM served, (FROM popularity WHERE place <= (SELECT max(n_per_source) FROM runs))
            {further_source and f"UNION ALL ({further_source})"}
        ) ON place <= n_per_source AND source <> left_out),
    pools AS (
        SELECT merged.*, coalesce(margin, 0) AS margin
        FROM (
            FROM offers
            QUALIFY row_number() OVER (PARTITION BY run, visitorid, itemid ORDER BY priority) = 1
        ) merged JOIN {catalog} USING (itemid)
        WHERE category_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run, visitorid, category_id
            ORDER BY priority, candidate_score DESC, itemid) <= max_cat_limit),
    features AS (
        SELECT pools.*, coalesce(preference, 0) AS user_preference_score,
            coalesce(popularity_score, 0) AS popularity_score,
            coalesce(pow(0.5, age_days / half_life_days), 0) AS recency_score
        FROM pools LEFT JOIN {pairs} USING (visitorid, itemid) LEFT JOIN popularity USING (itemid)),
    {ranking_cte("features", "run, visitorid", "PARTITION BY run, visitorid")},
    {decision_cte("lists", top_k_candidates, "run, visitorid", "run, visitorid", "behavioral_rank")}"""


def list_scores_cte(
    ranked_lists: str, group_keys: str, k: str = "20", catalog: str = "item_catalog"
) -> str:
    """Build the ``scores`` CTE, evaluating each buyer's list against the ground truth.

    ``ranked_lists`` must have a ``position`` column with each item's rank.
    """
    return f"""
    scores AS (
        SELECT {group_keys}, visitorid, count(*) FILTER (hit) AS hits, hits / max({k}) AS precision_at_k,
            coalesce(sum(1 / log2(position + 1)) FILTER (hit) / list_sum(
                [1 / log2(i + 2) FOR i IN range(count(*) FILTER (hit))]), 0) AS ndcg,
            coalesce(1 / min(position) FILTER (hit), 0) AS reciprocal_rank,
            coalesce(sum(earned) FILTER (hit), 0) AS margin_yield,
            coalesce(sum(earned / log2(position + 1)) FILTER (hit), 0) AS position_weighted_yield
        FROM (
            SELECT listed.*, truth.itemid IS NOT NULL AND position <= {k} AS hit, c.margin AS earned
            FROM {ranked_lists} listed LEFT JOIN truth USING (visitorid, itemid)
                LEFT JOIN {catalog} c USING (itemid)
            WHERE visitorid IN (SELECT visitorid FROM truth))
        GROUP BY {group_keys}, visitorid)"""


BOTH_ORDERS = """(
    SELECT *, 'baseline' AS list_order, behavioral_rank AS position FROM lists
    UNION ALL SELECT *, 'decision', decision_rank FROM lists)"""

POSITIONED_LISTS = """
    heads AS (
        SELECT *, row_number() OVER (PARTITION BY ranker, visitorid ORDER BY slot) AS position
        FROM ranker_lists QUALIFY position <= 20),
    rankers AS (SELECT DISTINCT ranker FROM ranker_lists)"""

ATTRIBUTED_PURCHASES = f"""
    completed AS (SELECT ranker, visitorid, max(made_at) AS made_at FROM ranker_lists GROUP BY ALL),
    places AS (
        SELECT ranker, visitorid, itemid, margin, min(position) AS position
        FROM heads LEFT JOIN item_catalog USING (itemid) GROUP BY ALL),
    credited AS (
        SELECT ranker, visitorid, {EVENT_DATE} AS purchase_date, position, margin
        FROM signals JOIN completed USING (visitorid)
            LEFT JOIN places USING (ranker, visitorid, itemid)
        WHERE event = 'transaction' AND {HAS_IDS}
            AND epoch_us(made_at) < 1000::HUGEINT * timestamp_ms)"""


def comparison_report_sql(key: str, baseline: str, decision: str) -> str:
    """Build a SELECT that compares two systems' rounded metrics from ``scores``."""

    def unpivot_metrics_sql(system: str) -> str:
        return f"""
        (UNPIVOT (SELECT {SIX_METRICS} FROM scores WHERE {key} = '{system}') ON COLUMNS(*))"""

    return f"""
    SELECT metric, round_even(round(a.value, 10), decimals) AS baseline,
        round_even(round(b.value, 10), decimals) AS decision
    FROM (VALUES ('hit_rate', 'Hit Rate @20', 4), ('precision_at_k', 'Precision @20', 4),
            ('ndcg', 'NDCG @20', 4), ('mrr', 'MRR @20', 4), ('margin_yield', 'Margin Yield ($)', 2),
            ('position_weighted_yield', 'Position-Weighted Yield ($)', 2)
        ) labels(name, metric, decimals)
        JOIN {unpivot_metrics_sql(baseline)} a USING (name) JOIN {unpivot_metrics_sql(decision)} b USING (name)"""


HASHED_CATALOG = """
    hashed AS (
        SELECT itemid, 10 + ('0x' || digest[1:8])::BIGINT % 491 AS price,
            price * (10 + ('0x' || digest[9:16])::BIGINT % 31) / 100 AS margin,
            ('0x' || digest[17:24])::BIGINT % 50 AS category_id
        FROM (SELECT itemid, md5(itemid::VARCHAR) AS digest FROM popularity))"""
