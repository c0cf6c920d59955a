"""Offline experiments that measure the impact of each design choice."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings, Weights
from shelfrank.functions.scores import score_sort_key, lift_percent, round_for_report
from shelfrank.operators import metrics
from shelfrank.operators.candidates import MARGIN, SOURCES, top_margin_candidates
from shelfrank.operators.decision import (
    boosted_score,
    decision_score,
    with_decision_rank,
    with_margin_features,
)
from shelfrank.operators.groups import Groups, with_global_aggregates
from shelfrank.operators.metrics import BASELINE, DECISION, METRICS
from shelfrank.operators.ranking import FEATURES, assemble_features
from shelfrank.plans.holdout import Holdout, hold_out
from shelfrank.plans.recommend import VISITOR_GROUPS, Recommendations
from shelfrank.plans.scenarios import Scenario, evaluate_scenarios
from shelfrank.shuffles import repartition_for_fanout

ALPHAS = (0.0, 0.05, 0.15, 0.25, 0.3, 0.5, 1.0)

# Parameter sets are configuration embedded in the query plan, so their number is capped.
MAX_PARAMETER_SETS = 10_000


def sweep_alpha(run: Holdout, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Evaluate ranking quality and yield for each margin boost strength in ``alphas``.

    ``is_efficient`` marks Pareto-efficient alphas: no other alpha is at least as good in both NDCG
    and yield and better in one. Values are compared at report precision.
    """
    settings = run.settings
    labeled = metrics.mark_hits(
        run.recommendations.behavioral_lists(), run.truth, by_visitor=True
    )
    labeled = VISITOR_GROUPS.with_aggregates(labeled, {"list_hits": F.count("earned")})
    # A list with no hits scores 0 in any order, so only its first row is needed.
    labeled = labeled.filter("list_hits > 0 OR behavioral_rank = 1")
    features = with_margin_features(
        labeled, VISITOR_GROUPS, settings.high_margin_quantile
    )
    # A null alpha gives null scores, which preserves the behavioral order as the lift baseline.
    per_alpha = features.withColumn(
        "alpha", F.explode(F.lit([None, *map(float, alphas)]))
    )
    score = decision_score(F.col("alpha"), settings.high_margin_bonus)
    lists = with_decision_rank(
        per_alpha, Groups("visitorid", "alpha"), score, "behavioral_rank"
    )
    scores = metrics.score_lists(
        lists.withColumnRenamed("decision_rank", "position"), ["alpha"], settings.top_k
    )

    has_alpha = F.col("alpha").isNotNull()
    yield_col = F.col("position_weighted_yield")
    point = F.struct(
        round_for_report(F.col("ndcg"), 4).alias("ndcg"),
        round_for_report(yield_col, 2).alias("earned"),
    )
    summary = with_global_aggregates(
        metrics.summarize(scores, ["alpha"]),
        {
            "base": F.max(F.when(~has_alpha, yield_col)),
            "rivals": F.collect_list(F.when(has_alpha, point)),
        },
    )

    def dominates(other: Column) -> Column:
        return (
            (other["ndcg"] >= point["ndcg"])
            & (other["earned"] >= point["earned"])
            & (other != point)
        )

    return summary.filter(has_alpha).select(
        "alpha",
        "ndcg",
        "mrr",
        yield_col,
        lift_percent(F.col("base"), yield_col).alias("lift_pct"),
        (~F.exists("rivals", dominates)).alias("is_efficient"),
    )


def _scenario_from_row(row: Row, base: Settings) -> Scenario:
    settings = replace(
        base,
        weights=Weights(**{name: row[f"w_{name}"] or 0.0 for name in FEATURES}),
        half_life_days=row.half_life_days,
        alpha=row.alpha,
        top_k=row.top_k,
        n_per_source=row.n_per_source,
        category_limit=row.max_cat_limit,
    )
    return Scenario(row.setting_name, settings)


def evaluate_parameter_sets(
    events: DataFrame,
    catalog: DataFrame | None,
    parameter_sets: DataFrame,
    base: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate both list orders for every stored parameter set, sharing a single retrieval."""
    rows = parameter_sets.take(MAX_PARAMETER_SETS + 1)
    if len(rows) > MAX_PARAMETER_SETS:
        raise ValueError(
            f"At most {MAX_PARAMETER_SETS} parameter sets can be evaluated at once"
        )
    scenarios = [_scenario_from_row(row, base) for row in rows] or [Scenario("", base)]
    retrieval_settings = replace(
        base, n_per_source=max(s.settings.n_per_source for s in scenarios)
    )
    run = hold_out(events, catalog, retrieval_settings)
    summary = evaluate_scenarios(run.recommendations, run.truth, scenarios)
    return summary.withColumnRenamed("name", "setting_name").filter(F.lit(bool(rows)))


def ablate_sources(run: Holdout) -> DataFrame:
    """Score the final lists with each source ``left_out`` in turn. A missing list counts as a miss."""
    scenarios = [Scenario("none", run.settings)]
    scenarios += [Scenario(source, run.settings, left_out=source) for source in SOURCES]
    visitor_count = run.visitors.agg(F.count("*")).scalar()
    summary = evaluate_scenarios(
        run.recommendations, run.truth, scenarios, visitor_count
    )
    return summary.filter(F.col("list_order") == DECISION).select(
        F.col("name").alias("left_out"),
        F.col("visitor_count").alias("visitors_served"),
        *METRICS,
    )


def evaluate_margin_source(run: Holdout, catalog: DataFrame) -> DataFrame:
    """Score both orders with and without a fourth, lowest-priority source of high-margin items.

    This shows whether margin should be used in retrieval, or only to rerank relevant items.
    """
    settings = run.settings
    retrieval = run.recommendations.retrieval
    high_margin = top_margin_candidates(
        retrieval.profiles, catalog, settings.n_per_source
    )
    high_margin = assemble_features(
        high_margin,
        retrieval.profiles,
        items=retrieval.model.items,
        now_ms=retrieval.now_ms,
    )
    candidates = run.recommendations.offers
    candidates = candidates.union(high_margin.select(*candidates.columns))
    scenarios = [
        Scenario("three", settings, left_out=MARGIN),
        Scenario("with_margin", settings),
    ]
    recommendations = Recommendations(
        repartition_for_fanout(candidates, "visitorid"), settings
    )
    return evaluate_scenarios(recommendations, run.truth, scenarios).withColumnRenamed(
        "name", "sources"
    )


def _prune_candidates(
    pools: DataFrame, scores: Iterable[Column], in_top_k: Column
) -> DataFrame:
    """Keep the top-k rows and those that beat one on any score; no other row can enter a list."""
    sort_keys = {
        f"_floor{index}": score_sort_key(score) for index, score in enumerate(scores)
    }
    thresholds = {name: F.min(F.when(in_top_k, key)) for name, key in sort_keys.items()}
    is_eligible = reduce(
        or_, (key > F.col(name) for name, key in sort_keys.items()), in_top_k
    )
    return (
        VISITOR_GROUPS.with_aggregates(pools, thresholds)
        .filter(is_eligible)
        .drop(*thresholds)
    )


def compare_scoring_variants(run: Holdout) -> DataFrame:
    """Compare reorder-only scoring with variants that select their lists from the full pool.

    ``swapped_in`` counts the recommended rows that fall outside the top k by relevance alone.
    """
    settings = run.settings
    in_top_k = F.col("behavioral_rank") <= settings.top_k
    margin = F.col("normalized_margin")
    standard_score = decision_score(settings.alpha, settings.high_margin_bonus)
    pools = metrics.mark_hits(
        run.recommendations.ranked_pools(), run.truth, by_visitor=True
    )

    # Quantiles ignore nulls, so masking margins outside the top k limits them to the list itself.
    masked = pools.withColumns(
        {"pool_margin": F.col("margin"), "margin": F.when(in_top_k, F.col("margin"))}
    )
    pools = with_margin_features(
        masked, VISITOR_GROUPS, settings.high_margin_quantile
    ).withColumns({"list_score": standard_score, "margin": F.col("pool_margin")})
    features = with_margin_features(
        pools, VISITOR_GROUPS, settings.high_margin_quantile
    )

    # Null scores preserve the behavioral order.
    top_k_variants = {
        BASELINE: F.lit(None),
        "reorder_only": F.when(in_top_k, F.col("list_score")),
    }
    pool_variants = {
        "full_pool": standard_score,
        "squared": boosted_score(1.0 + margin * margin, high_margin_bonus=1.3),
        "defensive": boosted_score(0.7 + 0.3 * margin, high_margin_bonus=1.0),
    }
    candidates = _prune_candidates(features, pool_variants.values(), in_top_k)
    scored = metrics.stack(
        candidates, "variant", "score", top_k_variants | pool_variants
    )
    scored = scored.filter(in_top_k | F.col("variant").isin(*pool_variants))
    lists = with_decision_rank(
        scored, Groups("visitorid", "variant"), F.col("score"), "behavioral_rank"
    )
    lists = lists.withColumnRenamed("decision_rank", "position")

    swap_count = F.count_if(~in_top_k & (F.col("position") <= settings.top_k)).alias(
        "swapped_in"
    )
    scores = metrics.score_lists(lists, ["variant"], settings.top_k, [swap_count])
    all_variants = metrics.label_combinations(
        lists.sparkSession, variant=[*top_k_variants, *pool_variants]
    )
    total_swaps = F.coalesce(F.sum("swapped_in"), F.lit(0)).alias("swapped_in")
    summary = metrics.summarize(scores, ["variant"], all_variants, extra=[total_swaps])
    return summary.select("variant", "swapped_in", *METRICS)
