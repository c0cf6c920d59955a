"""Evaluate lists from external rankers against held-out purchases.

Input lists have the columns ``ranker``, ``visitorid``, ``slot`` and ``itemid``. Only the lists of
visitors with a held-out purchase are scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.functions.events import has_ids
from shelfrank.operators import metrics
from shelfrank.operators.as_of import join_as_of
from shelfrank.operators.decision import truncate_lists
from shelfrank.operators.metrics import BASELINE, DECISION
from shelfrank.operators.signals import PAIR_KEYS, with_margin
from shelfrank.operators.split import truth_pairs
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _distinct_rankers(lists: DataFrame) -> DataFrame:
    return lists.select("ranker").distinct()


def _buyer_top_k(lists: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    buyers = truth.select("visitorid").distinct()
    return truncate_lists(join_skewed(lists, buyers, "visitorid", "left_semi"), k)


def _top_k_with_hits(lists: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    truth = materialize(truth, "truth")
    return metrics.mark_hits(_buyer_top_k(lists, truth, k), truth)


def score_rankers(
    lists: DataFrame,
    test: DataFrame,
    catalog: DataFrame | None,
    k: int = DEFAULTS.top_k,
) -> DataFrame:
    """Compute the six metrics for each list."""
    labeled = _top_k_with_hits(lists, with_margin(truth_pairs(test), catalog), k)
    return metrics.score_lists(labeled, ["ranker"], k)


def compare_lists(
    baseline: DataFrame,
    decision: DataFrame,
    test: DataFrame,
    catalog: DataFrame | None,
    k: int = DEFAULTS.top_k,
) -> dict[str, DataFrame]:
    """Compare two sets of lists, returning the six-metric ``report`` and each set's ``visitors``."""
    baseline_lists, decision_lists = (
        df.select(F.lit(name).alias("ranker"), "visitorid", "slot", "itemid")
        for name, df in ((BASELINE, baseline), (DECISION, decision))
    )
    rankers = metrics.label_combinations(test.sparkSession, ranker=[BASELINE, DECISION])
    scores = score_rankers(baseline_lists.union(decision_lists), test, catalog, k)
    summary = materialize(
        metrics.summarize(scores, ["ranker"], every=rankers), "summary"
    )
    return {
        "report": metrics.comparison_report(summary, "ranker", BASELINE, DECISION, k),
        "visitors": summary.select("ranker", "visitor_count"),
    }


def summarize_at_cutoffs(
    lists: DataFrame, test: DataFrame, catalog: DataFrame | None, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute each ranker's six metrics at every list length ``k`` in ``cutoffs``."""
    cutoff_col = F.explode(F.lit(list(cutoffs)))
    labeled = _top_k_with_hits(
        lists, with_margin(truth_pairs(test), catalog), max(cutoffs)
    )
    keys = ["ranker", "k"]
    scores = metrics.score_lists(labeled.withColumn("k", cutoff_col), keys, F.col("k"))
    return metrics.summarize(
        scores, keys, every=_distinct_rankers(lists).withColumn("k", cutoff_col)
    )


def summarize_coverage(
    lists: DataFrame, test: DataFrame, k: int = DEFAULTS.top_k
) -> DataFrame:
    """Compute each ranker's mean average precision and mean recall at ``k``."""
    truth = materialize(truth_pairs(test), "truth")
    top_items = _buyer_top_k(lists, truth, k)
    return (
        metrics.average_precision_and_recall(top_items, truth, ["ranker"], k)
        .unionByName(_distinct_rankers(lists), allowMissingColumns=True)
        .groupBy("ranker")
        .agg(
            F.count("visitorid").alias("visitor_count"),
            F.avg("average_precision").alias("map_at_k"),
            F.avg("recall").alias("recall_at_k"),
        )
        .fillna(0.0)
    )


def truth_at_purchase_margin(
    test: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the held-out pairs, each with the ``margin`` in effect as of its first purchase.

    Removed items and unknown margins count as 0; earlier values are never forward-filled.
    """
    margin = F.coalesce(F.when(~F.col("is_removed"), F.col("margin")), F.lit(0.0))
    margin_history = changes.groupBy(
        "itemid", F.unix_micros("changed_at").alias("micros")
    ).agg(F.max_by(margin, "change_id").alias("changed_margin"))
    first_purchases = (
        test.filter(has_ids())
        .groupBy(*PAIR_KEYS)
        .agg((F.min("timestamp_ms") * 1000).alias("micros"))
    )
    purchase_margins = join_as_of(
        first_purchases, margin_history, ["itemid"], "micros", "changed_margin"
    )
    return with_margin(purchase_margins, catalog).select(
        *PAIR_KEYS, F.coalesce("changed_margin", "margin").alias("margin")
    )


def summarize_realized_yield(
    lists: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    changes: DataFrame,
    k: int = DEFAULTS.top_k,
) -> DataFrame:
    """Sum each ranker's hits and both yield metrics, using the margins in effect at purchase time."""
    labeled = _top_k_with_hits(
        lists, truth_at_purchase_margin(test, catalog, changes), k
    )
    metric_cols = ("hits", "margin_yield", "position_weighted_yield")
    return (
        metrics.score_lists(labeled, ["ranker"], k)
        .unionByName(_distinct_rankers(lists), allowMissingColumns=True)
        .groupBy("ranker")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0)
    )
