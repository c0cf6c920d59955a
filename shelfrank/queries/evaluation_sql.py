"""DuckDB SQL equivalents of the evaluation queries."""

from shelfrank.queries.inputs_sql import (
    BOTH_ORDERS,
    HAS_IDS,
    LIST_COLUMNS,
    SIGNALS,
    SIX_METRICS,
    SPLIT,
    STANDARD_RUN,
    decision_cte,
    recommendation_ctes,
    margin_candidates_sql,
    comparison_report_sql,
    list_scores_cte,
    signal_ctes,
    build_query,
)


def _holdout_ctes(runs: str = STANDARD_RUN) -> str:
    return f"{SPLIT}, {signal_ctes('train')}, {recommendation_ctes('truth', runs)}"


_SCORES = list_scores_cte(BOTH_ORDERS, "run, list_order", "top_k")
_ORDERS = "(SELECT unnest(['baseline', 'decision']) AS list_order)"

HOLDOUT_RECOMMENDATIONS = build_query(
    _holdout_ctes(), f"SELECT {LIST_COLUMNS} FROM lists"
)

# Candidate pools with scaled features and purchase labels, used as model training data.
LABELED_POOLS = build_query(
    _holdout_ctes(),
    """
    SELECT visitorid, itemid, COLUMNS('^scaled_'), truth.itemid IS NOT NULL AS bought
    FROM ranked LEFT JOIN truth USING (visitorid, itemid)""",
)

OFFLINE_EVALUATION_REPORT = build_query(
    _holdout_ctes(),
    _SCORES,
    comparison_report_sql("list_order", "baseline", "decision")
    + " WHERE EXISTS (FROM scores)",
)

RUN_TELEMETRY = build_query(
    _holdout_ctes(),
    """
    SELECT count(DISTINCT visitorid) AS visitors_evaluated,
        (SELECT count(*) FROM served) - count(DISTINCT visitorid) AS visitors_skipped,
        count(*) AS total_candidates,
        coalesce(round_even(count(*) / nullif(count(DISTINCT visitorid), 0), 1), 0)
            AS avg_candidates
    FROM pools""",
)

SOURCE_MIX = build_query(
    _holdout_ctes(),
    """
    SELECT source, count(*) AS item_count, count(*) / sum(count(*)) OVER () AS item_share
    FROM lists GROUP BY source""",
)

ORDER_CHANGES = build_query(
    _holdout_ctes(),
    """
    SELECT visitorid, array_to_string(a[:5], ',') AS behavioral_top5,
        array_to_string(b[:5], ',') AS decision_top5, a[:10] <> b[:10] AS order_changed
    FROM (
        SELECT visitorid, list(itemid ORDER BY behavioral_rank) AS a,
            list(itemid ORDER BY decision_rank) AS b
        FROM lists GROUP BY visitorid)""",
)

TOP_FIVE_SCORES = build_query(
    _holdout_ctes(),
    """
    SELECT a.visitorid, a.behavioral_rank AS list_position, a.itemid AS behavioral_itemid,
        a.behavioral_score, b.itemid AS decision_itemid, b.decision_score
    FROM lists a JOIN lists b ON a.visitorid = b.visitorid AND a.behavioral_rank = b.decision_rank
    WHERE a.behavioral_rank <= 5""",
)

PAIRED_YIELDS = build_query(
    _holdout_ctes(),
    _SCORES,
    """
    SELECT visitorid, sum(position_weighted_yield) FILTER (list_order = 'baseline') AS baseline,
        sum(position_weighted_yield) FILTER (list_order = 'decision') AS decision
    FROM scores GROUP BY visitorid""",
)

YIELD_LIFT = f"""
    SELECT count(*) AS visitor_count, round_even(sum(baseline), 2) AS baseline_yield,
        round_even(sum(decision), 2) AS decision_yield,
        if(baseline_yield > 0, 100 * (decision_yield - baseline_yield) / baseline_yield, 0)
            AS lift_pct,
        avg(decision - baseline) AS mean_gain,
        stddev_samp(decision - baseline) / sqrt(count(*)) AS std_error,
        mean_gain / nullif(std_error, 0) AS t_statistic
    FROM ({PAIRED_YIELDS}) HAVING count(*) > 0"""

ALPHA_SWEEP = build_query(
    _holdout_ctes(f"""
        SELECT standard.* REPLACE (value AS run, value AS alpha) FROM ({STANDARD_RUN}) standard,
            (SELECT unnest([0, 0.05, 0.15, 0.25, 0.3, 0.5, 1])::DOUBLE AS value)"""),
    _SCORES,
    f"""summary AS (SELECT run AS alpha, list_order, {SIX_METRICS} FROM scores GROUP BY ALL),
    swept AS (
        SELECT *, round(ndcg, 4) AS quality, round(position_weighted_yield, 2) AS earned
        FROM summary WHERE list_order = 'decision')""",
    """SELECT alpha, ndcg, mrr, position_weighted_yield,
        if(base > 0, 100 * (position_weighted_yield - base) / base, 0) AS lift_pct,
        NOT EXISTS (
            FROM swept b WHERE b.quality >= a.quality AND b.earned >= a.earned
                AND (b.quality > a.quality OR b.earned > a.earned)) AS is_efficient
    FROM swept a,
        (SELECT max(position_weighted_yield) AS base FROM summary WHERE list_order = 'baseline')""",
)

SETTINGS_GRID_EVALUATION = build_query(
    _holdout_ctes("""
        SELECT setting_name AS run, 'none' AS left_out, coalesce(COLUMNS('^w_'), 0),
            half_life_days, alpha, top_k, n_per_source, max_cat_limit
        FROM run_settings"""),
    _SCORES,
    f"""SELECT run AS setting_name, list_order, count(visitorid) AS visitor_count, {SIX_METRICS}
    FROM (FROM runs, {_ORDERS}) LEFT JOIN scores USING (run, list_order) GROUP BY ALL""",
)

SCORING_VARIANT_COMPARISON = build_query(
    _holdout_ctes(),
    decision_cte("whole", "ranked", "visitorid", "visitorid", "behavioral_rank"),
    """bold AS (
        SELECT *, 'full_pool' AS variant, decision_score AS score FROM whole
        UNION ALL SELECT *, 'squared', behavioral_score
            * (1 + normalized_margin * normalized_margin) * if(is_high_margin, 1.3, 1) FROM whole
        UNION ALL SELECT *, 'defensive', behavioral_score * (0.7 + 0.3 * normalized_margin)
        FROM whole),
    placed AS (
        SELECT variant, visitorid, itemid, behavioral_rank, row_number() OVER (
            PARTITION BY variant, visitorid ORDER BY round(score, 12) DESC, behavioral_rank
        ) AS position FROM bold QUALIFY position <= 20
        UNION ALL SELECT 'baseline', visitorid, itemid, behavioral_rank, behavioral_rank FROM lists
        UNION ALL SELECT 'reorder_only', visitorid, itemid, behavioral_rank, decision_rank
        FROM lists)""",
    list_scores_cte("placed", "variant"),
    f"""SELECT variant,
        (SELECT count(*) FROM placed p WHERE p.variant = v.variant AND behavioral_rank > 20)
            AS swapped_in, {SIX_METRICS}
    FROM unnest(['baseline', 'reorder_only', 'full_pool', 'squared', 'defensive']) v(variant)
        LEFT JOIN scores USING (variant)
    GROUP BY variant""",
)

SOURCE_ABLATION = build_query(
    _holdout_ctes(f"""
        SELECT standard.* REPLACE (name AS run, name AS left_out) FROM ({STANDARD_RUN}) standard,
            (SELECT unnest(['none', 'history', 'cooccurrence', 'global']) AS name)"""),
    _SCORES,
    """everyone AS (
        SELECT run, hits IS NOT NULL AS has_list,
            coalesce(COLUMNS('hits|precision_at_k|ndcg|reciprocal_rank|yield'), 0)
        FROM (FROM runs, served)
            LEFT JOIN (FROM scores WHERE list_order = 'decision') USING (run, visitorid))""",
    f"""SELECT left_out, count(*) FILTER (has_list) AS visitors_served, {SIX_METRICS}
    FROM runs LEFT JOIN everyone USING (run) GROUP BY left_out""",
)

MARGIN_SOURCE_TRIAL = build_query(
    SPLIT,
    signal_ctes("train"),
    recommendation_ctes(
        "truth",
        further_source=margin_candidates_sql("truth"),
        runs=f"""
        SELECT standard.* REPLACE (name AS run, lacking AS left_out) FROM ({STANDARD_RUN}) standard,
            (VALUES ('three', 'margin'), ('with_margin', 'none')) trials(name, lacking)""",
    ),
    _SCORES,
    f"""SELECT run AS sources, list_order, count(visitorid) AS visitor_count, {SIX_METRICS}
    FROM (FROM runs, {_ORDERS}) LEFT JOIN scores USING (run, list_order) GROUP BY ALL""",
)

CANDIDATE_RECALL = build_query(
    _holdout_ctes(),
    """
    staged AS (
        SELECT source AS stage, visitorid, itemid FROM offers
        UNION ALL SELECT 'pool', visitorid, itemid FROM pools
        UNION ALL SELECT 'top20', visitorid, itemid FROM lists)""",
    """
    SELECT stage, count(staged.itemid) AS candidate_count, count(truth.itemid) AS found_count,
        coalesce(count(truth.itemid) / nullif((SELECT count(*) FROM truth), 0), 0) AS recall
    FROM unnest(['history', 'cooccurrence', 'global', 'pool', 'top20']) stages(stage)
        LEFT JOIN staged USING (stage) LEFT JOIN truth USING (visitorid, itemid)
    GROUP BY stage""",
)

SEGMENT_EVALUATION = build_query(
    _holdout_ctes(),
    _SCORES,
    """
    buyers AS (
        SELECT visitorid,
            if(spend >= quantile_cont(spend, 0.9) OVER (), 'high_value', 'casual') AS kind
        FROM (
            SELECT visitorid, sum(coalesce(price, 0))::DOUBLE AS spend
            FROM train LEFT JOIN item_catalog USING (itemid)
            WHERE event = 'transaction' AND visitorid IS NOT NULL GROUP BY visitorid)),
    seen AS (SELECT DISTINCT visitorid, 'browser' AS kind FROM signals)""",
    f"""
    SELECT coalesce(buyers.kind, seen.kind, 'new') AS segment, list_order,
        count(*) AS visitor_count, {SIX_METRICS}
    FROM scores LEFT JOIN buyers USING (visitorid) LEFT JOIN seen USING (visitorid)
    GROUP BY ALL""",
)


def _fold(fold_number: int) -> str:
    start_ms = f"(SELECT timestamp_ms FROM purchases WHERE number = n * {5 + fold_number} // 10)"
    end_ms = f"(SELECT max(timestamp_ms) FROM purchases WHERE number <= n * {6 + fold_number} // 10)"
    return build_query(
        f"""truth AS (
            SELECT DISTINCT visitorid, itemid FROM purchases
            WHERE timestamp_ms > {start_ms} AND timestamp_ms <= {end_ms} AND {HAS_IDS})""",
        signal_ctes(f"(FROM timed WHERE timestamp_ms <= {start_ms})"),
        recommendation_ctes("truth"),
        _SCORES,
        f"""SELECT {fold_number} AS fold, list_order, {start_ms} AS split_ms,
            count(visitorid) AS visitor_count, {SIX_METRICS}
        FROM {_ORDERS} LEFT JOIN scores USING (list_order)
        WHERE EXISTS (FROM purchases) GROUP BY list_order""",
    )


ROLLING_BACKTEST = build_query(
    SPLIT, " UNION ALL ".join(f"({_fold(n)})" for n in (1, 2, 3, 4))
)

LIVE_LIST_REPLAY = build_query(
    f"frozen AS ({HOLDOUT_RECOMMENDATIONS})",
    f"all_signals AS ({build_query(SIGNALS, f'FROM signals WHERE {HAS_IDS}')})",
    SPLIT,
    """
    contacts AS (
        SELECT visitorid, itemid, min(timestamp_ms) AS contact_ms,
            dense_rank() OVER (ORDER BY visitorid, min(timestamp_ms)) AS moment
        FROM all_signals SEMI JOIN truth USING (visitorid, itemid)
        WHERE timestamp_ms > (SELECT timestamp_ms FROM purchases WHERE number = 4 * n // 5)
        GROUP BY visitorid, itemid),
    live AS (
        SELECT moment AS visitorid, itemid, sum(weight) AS preference,
            (max(max(timestamp_ms)) OVER (PARTITION BY moment) - max(timestamp_ms)) / 86400000
                AS age_days,
            row_number() OVER (PARTITION BY moment ORDER BY sum(weight) DESC, itemid) AS place
        FROM (SELECT DISTINCT visitorid, contact_ms, moment FROM contacts)
            JOIN all_signals USING (visitorid)
        WHERE timestamp_ms < contact_ms GROUP BY moment, itemid)""",
    signal_ctes("train"),
    recommendation_ctes("(SELECT moment AS visitorid FROM contacts)", pairs="live"),
    """
    SELECT c.visitorid, c.itemid, contact_ms, frozen.decision_rank AS frozen_decision_rank,
        lists.behavioral_rank AS live_behavioral_rank, lists.decision_rank AS live_decision_rank
    FROM contacts c LEFT JOIN frozen USING (visitorid, itemid)
        LEFT JOIN lists ON lists.visitorid = moment AND lists.itemid = c.itemid""",
)
