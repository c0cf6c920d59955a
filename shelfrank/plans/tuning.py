"""Hyperparameter tuning: maximize yield while keeping NDCG at or above the baseline."""

from __future__ import annotations

from dataclasses import asdict, astuple, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings, Weights
from shelfrank.operators.metrics import BASELINE, DECISION
from shelfrank.operators.ranking import FEATURES
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.plans.holdout import Holdout, hold_out_twice
from shelfrank.plans.recommend import Recommendations
from shelfrank.plans.scenarios import Scenario, evaluate_scenarios
from shelfrank.session import run_concurrently
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize

# Initial step sizes. The half-life step is multiplicative.
WEIGHT_STEP = 0.2
ALPHA_STEP = 0.3
HALF_LIFE_FACTOR = 4.0
# The search has converged when no step at this fraction of the initial size improves the objective.
MIN_SCALE = 0.25

SCHEMA = (
    "step int, w_preference double, w_popularity double, w_recency double, w_candidate double, "
    "half_life_days double, alpha double, validation_ndcg double, validation_yield double, "
    "keeps_quality boolean, test_ndcg double, test_yield double, move_scale double, "
    "is_chosen boolean"
)


def neighboring_settings(settings: Settings, scale: float) -> list[Settings]:
    """Return the settings one step up and down in each parameter, with weights summing to 1."""
    neighbors = []
    for step in (scale, -scale):
        for feature in FEATURES:
            raw_weights = asdict(settings.weights)
            raw_weights[feature] = max(0.0, raw_weights[feature] + step * WEIGHT_STEP)
            if total := sum(raw_weights.values()):
                weights = Weights(
                    *(round(weight / total, 4) for weight in raw_weights.values())
                )
                neighbors.append(replace(settings, weights=weights))
        half_life_days = round(settings.half_life_days * HALF_LIFE_FACTOR**step, 4)
        alpha = round(max(0.0, settings.alpha + step * ALPHA_STEP), 4)
        neighbors += [
            replace(settings, half_life_days=half_life_days),
            replace(settings, alpha=alpha),
        ]
    return neighbors


class _Scorer:
    """Evaluates batches of settings on one holdout run.

    A visitor whose pool contains none of their purchases scores 0 under any settings, so only
    pools with at least one hit are kept and reranked.
    """

    def __init__(self, run: Holdout):
        pools = materialize(run.recommendations.pools(), "pools")
        hits = pools.select(*PAIR_KEYS).join(run.truth, PAIR_KEYS)
        self._truth = materialize(hits, "found")
        pools_with_hits = materialize(
            pools.join(self._truth, "visitorid", "left_semi"), "winnable"
        )
        self._run = Recommendations(
            repartition_for_fanout(pools_with_hits, "visitorid"), run.settings
        )
        self._audience = F.lit(pools.select("visitorid").distinct().count())

    def score(self, trials: list[Settings]) -> dict[tuple[Settings, str], Row]:
        """Return the metrics keyed by trial settings and list order."""
        scenarios = [
            Scenario(str(index), settings) for index, settings in enumerate(trials)
        ]
        summary = evaluate_scenarios(self._run, self._truth, scenarios, self._audience)
        return {
            (trials[int(row.name)], row.list_order): row for row in summary.collect()
        }


def tune(
    events: DataFrame,
    catalog: DataFrame | None,
    initial_settings: Settings = DEFAULTS,
    min_scale: float = MIN_SCALE,
) -> DataFrame:
    """Hill-climb from ``initial_settings`` to maximize position-weighted yield, one row per step.

    Each step evaluates all neighbors of the current best settings in a single Spark job, and halves
    the step scale if none is better. The search stops when the scale drops below ``min_scale``: the
    last row, flagged ``is_chosen``, has no better neighbor at its ``move_scale``.

    Settings are feasible if their NDCG is at least that of the initial behavioral ranking. The
    search uses only a validation split of the training data; the visited settings are then scored
    on the held-out purchases to check whether the gains generalize.
    """
    spark = events.sparkSession
    runs = hold_out_twice(events, catalog, initial_settings)
    validation_scorer, test_scorer = run_concurrently(
        spark, *(partial(_Scorer, run) for run in runs)
    )
    validation_scores = {}

    def compute_objective(settings: Settings) -> tuple[float, float]:
        """Return (negated NDCG shortfall, yield), rounded to remove floating-point noise."""
        scores = validation_scores[settings, DECISION]
        shortfall = min(
            0.0, scores.ndcg - validation_scores[initial_settings, BASELINE].ndcg
        )
        return round(shortfall, 9), round(scores.position_weighted_yield, 6)

    history = [initial_settings]
    scales = [1.0]
    scale = 1.0
    while scale >= min(min_scale, 1.0):
        trials = list(
            dict.fromkeys([history[-1], *neighboring_settings(history[-1], scale)])
        )
        if new_trials := [
            trial for trial in trials if (trial, DECISION) not in validation_scores
        ]:
            validation_scores |= validation_scorer.score(new_trials)
        history.append(max(trials, key=compute_objective))
        scales.append(scale)
        if history[-1] == history[-2]:
            scale /= 2

    test_scores = test_scorer.score(list(dict.fromkeys(history)))

    def build_row(step: int, settings: Settings) -> tuple:
        validation = validation_scores[settings, DECISION]
        test = test_scores[settings, DECISION]
        parameters = (
            *astuple(settings.weights),
            settings.half_life_days,
            settings.alpha,
        )
        return (
            step,
            *map(float, parameters),
            validation.ndcg,
            validation.position_weighted_yield,
            compute_objective(settings)[0] == 0,
            test.ndcg,
            test.position_weighted_yield,
            scales[step],
            step == len(history) - 1,
        )

    return spark.createDataFrame(
        [build_row(*entry) for entry in enumerate(history)], SCHEMA
    )
