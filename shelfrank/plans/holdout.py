"""Offline evaluation: recommend from past events, then score against subsequent purchases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.events import MAX_ABS_MS, is_purchase
from shelfrank.operators import list_reports, metrics, significance
from shelfrank.operators.metrics import BASELINE, DECISION
from shelfrank.operators.signals import (
    merge_pair_totals,
    pair_totals,
    to_signals,
    with_margin,
)
from shelfrank.operators.split import (
    Split,
    first_visitors,
    split_by_time,
    split_time,
    select_valid_time_events,
    truth_pairs,
)
from shelfrank.plans.recommend import LIST_COLUMNS, Recommendations
from shelfrank.plans.retrieval import ItemModel, retrieve, retrieve_periods
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize, materialize_partitions


@dataclass(frozen=True)
class Holdout:
    """Recommendations built from a split's training set for the visitors in its test set.

    Attributes:
        split: The events on either side of the split time.
        totals: The visitor-item totals of the training set.
        truth: The evaluated visitors' held-out pairs, each with its item's ``margin``.
        visitors: The evaluated visitors.
        recommendations: Their candidates, pools and lists.
    """

    split: Split
    totals: DataFrame
    truth: DataFrame
    visitors: DataFrame
    recommendations: Recommendations

    @property
    def settings(self) -> Settings:
        """The settings used to generate the recommendations."""
        return self.recommendations.settings

    def evaluation(self) -> Evaluation:
        """Return an evaluation of the run's lists, with hits labeled from the ground truth."""
        labeled = metrics.mark_hits(
            self.recommendations.lists(), self.truth, by_visitor=True
        )
        return Evaluation(labeled, self.settings.top_k)

    def telemetry(self) -> DataFrame:
        """Return one row of health metrics: visitors served and skipped, and their pool sizes."""
        return list_reports.pool_sizes(
            self.recommendations.scaled_pools(), self.visitors
        )

    def all_reports(self) -> dict[str, DataFrame]:
        """Return all of the run's reports, keyed by table name, computing the lists only once."""
        lists = materialize(self.evaluation().lists, "lists")
        evaluation = Evaluation(lists, self.settings.top_k)
        return {
            "report": evaluation.report(),
            "lift": evaluation.lift(),
            "telemetry": list_reports.pool_sizes(lists, self.visitors),
            "source_mix": list_reports.source_shares(lists),
            "order_changes": list_reports.compare_list_orders(lists),
            "top_scores": list_reports.compare_top_scores(lists),
            "lists": lists.select(*LIST_COLUMNS),
        }


@dataclass(frozen=True)
class Evaluation:
    """Metrics comparing the baseline and decision orders of lists labeled with ``earned``."""

    lists: DataFrame
    k: int

    @cached_property
    def scores(self) -> DataFrame:
        """The scores of each visitor's list in each ``list_order``."""
        return metrics.score_lists(
            metrics.unpivot_list_orders(self.lists), ["list_order"], self.k
        )

    def report(self) -> DataFrame:
        """Return the six metrics for both orders; empty if no visitor received a list."""
        summary = metrics.summarize(self.scores, ["list_order"])
        return metrics.comparison_report(
            summary, "list_order", BASELINE, DECISION, self.k, keep_empty=False
        )

    def paired_yields(self) -> DataFrame:
        """Return each visitor's position-weighted yield in ``baseline`` and ``decision`` columns."""
        yields = (
            F.max(
                F.when(F.col("list_order") == order, F.col("position_weighted_yield"))
            ).alias(order)
            for order in metrics.RANK_COLUMNS
        )
        return self.scores.groupBy("visitorid").agg(*yields)

    def lift(self) -> DataFrame:
        """Return the overall lift in position-weighted yield, with a paired t-statistic."""
        return significance.paired_lift(self.paired_yields())


def hold_out(
    events: DataFrame,
    catalog: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    max_visitors: int | None = None,
) -> Holdout:
    """Split ``events`` by time and generate recommendations for every buyer in the test period.

    ``max_visitors`` limits the run to the earliest buyers, for a quick evaluation.
    """
    split = split_by_time(events, settings.test_ratio, write_purchases=True)
    if max_visitors is not None:
        earliest_buyers = first_visitors(split.test, max_visitors)
        split = Split(
            split.train, split.test.join(earliest_buyers, "visitorid", "left_semi")
        )
    return hold_out_split(split, catalog, settings)


def hold_out_split(
    split: Split,
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
    totals: DataFrame | None = None,
    model: ItemModel | None = None,
) -> Holdout:
    """Build a holdout run like :func:`hold_out`, from an existing split.

    Pass the training set's pair ``totals`` if they are already computed. If they are materialized
    and a ``model`` has been trained on them, pass that too.
    """
    if totals is None:
        totals = pair_totals(to_signals(split.train, settings.event_weights))
    if model is not None:
        truth, visitors = _collect_truth(split, catalog)
        retrieval = model.search_log(visitors, totals)
        return Holdout(split, totals, truth, visitors, Recommendations.of(retrieval))
    totals, (truth, visitors) = run_concurrently(
        totals.sparkSession,
        partial(materialize, totals, "pairs"),
        partial(_collect_truth, split, catalog),
    )
    retrieval = retrieve(totals, catalog, visitors, settings)
    return Holdout(split, totals, truth, visitors, Recommendations.of(retrieval))


def hold_out_periods(
    events: DataFrame,
    purchases: DataFrame,
    cutoffs_ms: Sequence[int],
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> list[Holdout]:
    """Build a run at each of the ascending ``cutoffs_ms``, tested on purchases up to the next one.

    ``events`` must have valid timestamps. They are aggregated once, keyed by the first period that
    can train on each event. The ground truth is also computed once, keyed by test period.
    """
    timestamp = F.col("timestamp_ms")
    splits = [
        Split(
            events.filter(timestamp <= start),
            purchases.filter((timestamp > start) & (timestamp <= end)),
        )
        for start, end in zip(cutoffs_ms, [*cutoffs_ms[1:], MAX_ABS_MS])
    ]
    first_train_period = sum(
        ((timestamp > cutoff).cast("int") for cutoff in cutoffs_ms), F.lit(0)
    )
    signals = to_signals(splits[-1].train, settings.event_weights).withColumn(
        "period", first_train_period
    )
    test_purchases = purchases.filter(timestamp > cutoffs_ms[0]).withColumn(
        "period", first_train_period - 1
    )
    totals, (truth, buyers) = run_concurrently(
        events.sparkSession,
        partial(materialize, pair_totals(signals, "period"), "pairs"),
        partial(
            _collect_truth, Split(splits[0].train, test_purchases), catalog, "period"
        ),
    )
    truth_by_period = materialize_partitions(truth, "period", len(splits), "truths")
    retrievals = retrieve_periods(totals, catalog, buyers, len(splits), settings)

    def build_holdout(period: int) -> Holdout:
        cumulative_totals = merge_pair_totals(totals.filter(F.col("period") <= period))
        retrieval = retrievals[period]
        return Holdout(
            splits[period],
            cumulative_totals,
            truth_by_period[period],
            retrieval.visitors,
            Recommendations.of(retrieval),
        )

    return [build_holdout(period) for period in range(len(splits))]


def hold_out_twice(
    events: DataFrame, catalog: DataFrame | None, settings: Settings = DEFAULTS
) -> list[Holdout]:
    """Return two :func:`hold_out` runs: validation on the training set, and test on all ``events``."""
    valid_events = select_valid_time_events(events)
    test_ratio = settings.test_ratio
    purchases = materialize(valid_events.filter(is_purchase()), "purchases")
    test_cutoff_ms = split_time(purchases, test_ratio)
    if test_cutoff_ms is None:
        split = split_by_time(valid_events, test_ratio)
        return run_concurrently(
            events.sparkSession,
            partial(hold_out, split.train, catalog, settings),
            partial(hold_out_split, split, catalog, settings),
        )
    validation_cutoff_ms = split_time(
        purchases.filter(F.col("timestamp_ms") <= test_cutoff_ms), test_ratio
    )
    return hold_out_periods(
        valid_events,
        purchases,
        [validation_cutoff_ms, test_cutoff_ms],
        catalog,
        settings,
    )


def _collect_truth(
    split: Split, catalog: DataFrame | None, *also_by: str
) -> tuple[DataFrame, DataFrame]:
    truth = materialize(
        with_margin(truth_pairs(split.test, *also_by), catalog), "truth"
    )
    return truth, materialize(
        truth.select("visitorid", *also_by).distinct(), "visitors"
    )
