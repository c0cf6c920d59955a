"""Build recommendation lists for many parameter sets in one pass over shared candidates.

Retrieval is the expensive part of a run and doesn't depend on the parameters varied here.
Candidates are replicated within their visitor's partition, but only from the step where scenarios
diverge, and the partition count is sized for the replicated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import Settings
from shelfrank.operators import metrics
from shelfrank.operators.candidates import SOURCES
from shelfrank.operators.groups import Groups
from shelfrank.operators.ranking import FEATURES, rank_scaled
from shelfrank.plans.recommend import (
    Recommendations,
    build_pools,
    rerank_by_margin,
    scale_pools,
)


@dataclass(frozen=True)
class Scenario:
    """A named variant of a run.

    Only the weights, half-life, alpha, list length, category limit and candidates per source are
    read from ``settings``; the run fixes the rest. ``left_out`` names a source to exclude.
    """

    name: str
    settings: Settings
    left_out: str = ""


def _scenario_parameter(
    scenarios: Sequence[Scenario], getter: Callable[[Scenario], Any]
) -> Column:
    """Return a column with the parameter's value for each row's scenario."""
    values = [getter(scenario) for scenario in scenarios]
    return (
        F.lit(values[0]) if len(set(values)) == 1 else F.lit(values)[F.col("scenario")]
    )


def _representative_indices(scenarios: Sequence[Scenario], *names: str) -> list[int]:
    """Map each scenario to the index of the first one with the same sources and named settings."""
    first_index_by_key: dict[tuple, int] = {}
    keys = (
        (s.left_out, *(getattr(s.settings, name) for name in names)) for s in scenarios
    )
    return [first_index_by_key.setdefault(key, index) for index, key in enumerate(keys)]


def _expand_scenarios(
    df: DataFrame, old_indices: Sequence[int], new_indices: Sequence[int]
) -> DataFrame:
    """Replicate each representative ``scenario``'s rows for the representatives that branch off."""
    if old_indices == new_indices:
        return df
    children: list[set[int]] = [set() for _ in old_indices]
    for old, new in zip(old_indices, new_indices):
        children[old].add(new)
    child_lookup = F.lit([sorted(indices) for indices in children])
    return df.withColumn("scenario", F.explode(child_lookup[F.col("scenario")]))


def _scenario_lists(
    run: Recommendations, scenarios: Sequence[Scenario], visitor_count: int
) -> DataFrame:
    """Build the final lists for every scenario, with its index in the ``scenario`` column."""
    if any(s.settings.n_per_source > run.settings.n_per_source for s in scenarios):
        raise ValueError(
            "A scenario asks for more candidates per source than were retrieved"
        )

    def get_setting(name: str) -> Column:
        return _scenario_parameter(
            scenarios, lambda scenario: getattr(scenario.settings, name)
        )

    def get_weight(name: str) -> Column:
        return _scenario_parameter(
            scenarios, lambda scenario: getattr(scenario.settings.weights, name)
        )

    setting_names = ("n_per_source", "category_limit", "half_life_days", "weights")
    pool_indices, scale_indices, rank_indices = (
        _representative_indices(scenarios, *setting_names[:count])
        for count in (1, 3, 4)
    )
    groups = Groups("visitorid", "scenario")
    expected_rows = (
        visitor_count * len(SOURCES) * run.settings.n_per_source * len(scenarios)
    )
    candidates = (
        run.spread_offers(expected_rows)
        .withColumn("scenario", F.explode(F.lit(sorted(set(pool_indices)))))
        .filter(F.col("source_rank") <= get_setting("n_per_source"))
        .filter(
            F.col("source")
            != _scenario_parameter(scenarios, lambda scenario: scenario.left_out)
        )
    )
    max_category_limit = max(scenario.settings.category_limit for scenario in scenarios)
    pools = _expand_scenarios(
        build_pools(candidates, max_category_limit, groups.keys),
        pool_indices,
        scale_indices,
    )
    pools = pools.filter(F.col("category_rank") <= get_setting("category_limit"))
    scaled = _expand_scenarios(
        scale_pools(pools, groups, get_setting("half_life_days")),
        scale_indices,
        rank_indices,
    )
    ranked = rank_scaled(scaled, groups, {name: get_weight(name) for name in FEATURES})
    top_items = ranked.filter(
        F.col("behavioral_rank") <= max(s.settings.top_k for s in scenarios)
    )
    top_items = _expand_scenarios(top_items, rank_indices, list(range(len(scenarios))))
    top_items = top_items.filter(F.col("behavioral_rank") <= get_setting("top_k"))
    return rerank_by_margin(top_items, groups, get_setting("alpha"), run.settings)


def evaluate_scenarios(
    run: Recommendations,
    truth: DataFrame,
    scenarios: Sequence[Scenario],
    audience_size: Column | None = None,
) -> DataFrame:
    """Compute the six metrics per scenario ``name`` and ``list_order``, or zeros if it has no lists."""
    keys = ["scenario", "list_order"]
    visitor_count = truth.select("visitorid").distinct().count()
    labeled = metrics.mark_hits(_scenario_lists(run, scenarios, visitor_count), truth)
    cutoff = _scenario_parameter(scenarios, lambda scenario: scenario.settings.top_k)
    scores = metrics.score_lists(metrics.unpivot_list_orders(labeled), keys, cutoff)
    all_combinations = metrics.label_combinations(
        truth.sparkSession,
        scenario=range(len(scenarios)),
        list_order=metrics.RANK_COLUMNS,
    )
    return metrics.summarize(scores, keys, all_combinations, audience_size).select(
        _scenario_parameter(scenarios, lambda scenario: scenario.name).alias("name"),
        "list_order",
        "visitor_count",
        *metrics.METRICS,
    )
