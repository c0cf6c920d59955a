"""Backtest at successive split times to check that results are stable over time.

The folds share one pass over the event log and its item sets. Each fold trains on the events up to
its own cutoff and is tested on the purchases up to the next cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.events import is_purchase
from shelfrank.operators import metrics
from shelfrank.operators.split import find_split_points, select_valid_time_events
from shelfrank.plans.holdout import Holdout, hold_out_periods
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize

# Fold cutoffs, as cumulative fractions of the purchases.
FOLD_CUTS = tuple(Fraction(tenths, 10) for tenths in (6, 7, 8, 9))

SCHEMA = (
    "fold int, list_order string, split_ms bigint, visitor_count bigint, "
    + ", ".join(f"{name} double" for name in metrics.METRICS)
)


def backtest(
    events: DataFrame,
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
    split_fractions: Sequence[Fraction] = FOLD_CUTS,
) -> DataFrame:
    """Return the six metrics per ``fold`` and ``list_order``; empty if there are no purchases."""
    spark = events.sparkSession
    valid_events = select_valid_time_events(events)
    purchases = materialize(valid_events.filter(is_purchase()), "purchases")
    cutoffs_ms = [
        point.time_ms for point in find_split_points(purchases, sorted(split_fractions))
    ]
    if not cutoffs_ms:
        return spark.createDataFrame([], SCHEMA)

    def evaluate_fold(fold: int, cutoff_ms: int, run: Holdout) -> DataFrame:
        scores = run.evaluation().scores
        list_orders = metrics.label_combinations(spark, list_order=metrics.RANK_COLUMNS)
        return materialize(
            metrics.summarize(scores, ["list_order"], list_orders), "fold"
        ).select(
            F.lit(fold).alias("fold"),
            "list_order",
            F.lit(cutoff_ms).cast("long").alias("split_ms"),
            "visitor_count",
            *metrics.METRICS,
        )

    runs = zip(
        cutoffs_ms,
        hold_out_periods(valid_events, purchases, cutoffs_ms, catalog, settings),
    )
    fold_jobs = (
        partial(evaluate_fold, fold, cutoff_ms, run)
        for fold, (cutoff_ms, run) in enumerate(runs, start=1)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *fold_jobs))
