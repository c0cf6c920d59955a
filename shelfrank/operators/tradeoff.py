"""Rerank each ranker's lists to maximize expected margin under a global relevance-loss budget.

Relevance is the sum of position-discounted scores; value is the same sum weighted by margin. Given
a shared trade-off *rate* between the two, each list can be optimized independently by sorting, so
only the rate has to be searched (Lagrangian relaxation). The search brackets it between a feasible
rate within the budget (``safe``) and an infeasible rate that exceeds it (``bold``). Each iteration
evaluates the slope between their outcomes and replaces one endpoint, until the remaining gain is
negligible. Lists then switch greedily to the ``bold`` order, by highest gain per unit of relevance
lost, until the budget is exhausted. Each iteration scans the lists once and shuffles only totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.functions.scores import position_discount, share
from shelfrank.operators.decision import LIST_KEYS, truncate_lists
from shelfrank.operators.groups import Groups, LargeGroups, transform_by_group_size
from shelfrank.operators.signals import with_margin
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

DEFAULT_BUDGET = 0.01
MEASURES = ("relevance", "value")
# Decimal sums don't depend on summation order, which keeps the search deterministic across runs.
EXACT_DECIMAL_TYPE = "decimal(28, 20)"


def _collect_scaled_lists(
    lists: DataFrame, catalog: DataFrame | None, k: int
) -> DataFrame:
    """Collect each list into a ``rows`` array, with measures scaled to at most 1 per ranker."""
    top_items = with_margin(truncate_lists(lists, k), catalog).fillna(
        0.0, "behavioral_score"
    )
    factors = ("behavioral_score", "margin")
    top_items = materialize(
        top_items.select(*LIST_KEYS, "slot", "itemid", *factors), "heads"
    )
    scales = {f"{name}_unit": F.max(F.abs(name)) for name in factors}
    score, margin = (
        share(F.col(name), F.col(scale)) for name, scale in zip(factors, scales)
    )
    row = F.struct(
        score.alias("relevance"), (score * margin).alias("value"), "slot", "itemid"
    )
    scaled = LargeGroups("ranker").with_aggregates(top_items, scales)
    return materialize(
        scaled.groupBy(*LIST_KEYS).agg(F.collect_list(row).alias("rows")), "lists"
    )


def _measures_struct(relevance: Column | float, value: Column | float) -> Column:
    return F.struct(F.lit(relevance).alias("relevance"), F.lit(value).alias("value"))


def _weighted_objective(measures: Column, rate: Column) -> Column:
    return measures["relevance"] * rate["relevance"] + measures["value"] * rate["value"]


def _sort_by_objective(rate: Column) -> Column:
    """Sort a list's rows by descending objective, breaking ties by relevance, value and slot."""

    def with_sort_key(row: Column) -> Column:
        criteria = (_weighted_objective(row, rate), row["relevance"], row["value"])
        return F.struct(
            F.array(*(0.0 - criterion for criterion in criteria)).alias("key"),
            row.alias("row"),
        )

    return F.sort_array(F.transform("rows", with_sort_key))["row"]


def _sum_measure(rows_col: str, measure: str) -> Column:
    terms = F.transform(
        F.col(rows_col)[measure],
        lambda term, index: term * position_discount(index + 1),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _evaluate_rate(
    lists: DataFrame, rankers: DataFrame, rate: Column, output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with ``rate`` and each ranker's total measures at that rate."""
    ranker_rates = rankers.withColumn("rate", rate)
    sorted_lists = join_skewed(
        lists, ranker_rates.select("ranker", "rate"), "ranker"
    ).select("ranker", _sort_by_objective(F.col("rate")).alias("ordered"))
    list_totals = sorted_lists.select(
        "ranker", *(_sum_measure("ordered", name).alias(name) for name in MEASURES)
    )
    sums = (
        F.sum(F.col(name).cast(EXACT_DECIMAL_TYPE)).cast("double").alias(name)
        for name in MEASURES
    )
    totals = ranker_rates.join(list_totals.groupBy("ranker").agg(*sums), "ranker")
    outcome = F.struct("rate", *MEASURES).alias(output_col)
    return materialize(totals.select(*rankers.columns, outcome), output_col)


def _bracket_rate(lists: DataFrame, budget: float, tolerance: float) -> DataFrame:
    """Find each ranker's minimum relevance (``needed``) and closest ``safe`` and ``bold`` outcomes."""
    rankers = materialize(lists.select("ranker").distinct(), "rankers")
    for name, rate in (
        ("safe", _measures_struct(1.0, 0.0)),
        ("bold", _measures_struct(0.0, 1.0)),
    ):
        rankers = _evaluate_rate(lists, rankers, rate, name)
    feasible, infeasible, trial, min_relevance = map(
        F.col, ("safe", "bold", "tried", "needed")
    )
    rankers = rankers.withColumn(
        "needed", feasible["relevance"] - budget * F.abs(feasible["relevance"])
    )
    rankers = rankers.withColumn("is_open", infeasible["relevance"] < min_relevance)

    slope = _measures_struct(
        infeasible["value"] - feasible["value"],
        feasible["relevance"] - infeasible["relevance"],
    )
    # The trial order maximizes the objective at its own rate, which bounds the remaining gain.
    optimality_gap = _weighted_objective(trial, slope) - _weighted_objective(
        feasible, slope
    )
    attainable_value = (
        _weighted_objective(feasible, slope) - min_relevance * slope["relevance"]
    )
    in_bracket = (infeasible["relevance"] < trial["relevance"]) & (
        trial["relevance"] < feasible["relevance"]
    )
    within_budget = trial["relevance"] >= min_relevance
    while not (unconverged := rankers.filter("is_open")).isEmpty():
        narrowed = _evaluate_rate(lists, unconverged, slope, "tried").withColumns(
            {
                "safe": F.when(in_bracket & within_budget, trial).otherwise(feasible),
                "bold": F.when(in_bracket & ~within_budget, trial).otherwise(
                    infeasible
                ),
                "is_open": in_bracket
                & (optimality_gap > tolerance * F.abs(attainable_value)),
            }
        )
        rankers = rankers.filter("NOT is_open").unionByName(narrowed.drop("tried"))
    return materialize(rankers, "brackets")


def rerank_within_budget(
    lists: DataFrame,
    catalog: DataFrame | None,
    budget: float = DEFAULT_BUDGET,
    k: int = DEFAULTS.top_k,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Assign a ``decision_rank`` to the first ``k`` slots of each list to maximize expected margin.

    Each ranker loses at most the fraction ``budget`` of its maximum total relevance; individual
    lists may lose more. Its value is within ``tolerance`` of the constrained optimum, minus the
    gain from at most one list. Null scores and unknown margins are treated as 0.
    """
    if budget < 0 or k < 1:
        raise ValueError(
            "The budget must not be negative, and lists must have a positive length"
        )
    scaled_lists = _collect_scaled_lists(lists, catalog, k)
    orderings = join_skewed(
        scaled_lists, _bracket_rate(scaled_lists, budget, tolerance), "ranker"
    ).select(
        *LIST_KEYS,
        (F.col("safe.relevance") - F.col("needed")).alias("spare"),
        *(
            _sort_by_objective(F.col(f"{name}.rate")).alias(name)
            for name in ("safe", "bold")
        ),
    )
    deltas = orderings.select(
        *LIST_KEYS,
        "spare",
        (_sum_measure("safe", "relevance") - _sum_measure("bold", "relevance")).alias(
            "loss"
        ),
        (_sum_measure("bold", "value") - _sum_measure("safe", "value")).alias("gain"),
    )

    def with_cumulative_loss(df: DataFrame, groups: Groups) -> DataFrame:
        order = [F.col("loss") / F.col("gain"), "visitorid"]
        return groups.with_running(
            df, order, F.col("loss").cast(EXACT_DECIMAL_TYPE), "spent"
        )

    losses = transform_by_group_size(
        materialize(deltas, "moves").filter("gain > 0"),
        ["ranker"],
        with_cumulative_loss,
    )
    selected_order = F.when(F.col("spent") <= F.col("spare"), F.col("bold")).otherwise(
        F.col("safe")
    )
    ranked = orderings.join(
        losses.select(*LIST_KEYS, "spent"), LIST_KEYS, "left"
    ).select(*LIST_KEYS, F.posexplode(selected_order).alias("index", "row"))
    return ranked.selectExpr(
        *LIST_KEYS, "row.slot", "row.itemid", "index + 1 AS decision_rank"
    )
