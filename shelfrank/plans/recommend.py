"""Batch recommendation pipeline: retrieve candidates, build pools, rank, and rerank by margin.

Candidates arrive partitioned by visitor. Deduplication, category capping, scaling, ranking and
reranking are all per-visitor window operations, so they need no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.scores import decay
from shelfrank.operators.candidates import (
    GLOBAL,
    cap_categories,
    deduplicate_candidates,
)
from shelfrank.operators.decision import (
    decision_score,
    with_decision_rank,
    with_margin_features,
)
from shelfrank.operators.groups import Groups
from shelfrank.operators.ranking import rank_scaled, scale_features
from shelfrank.operators.signals import pair_totals, to_signals
from shelfrank.plans.retrieval import Retrieval, retrieve
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize_all

LIST_COLUMNS = [
    "visitorid",
    "itemid",
    "source",
    "behavioral_rank",
    "decision_rank",
    "behavioral_score",
    "normalized_margin",
    "decision_score",
    "explanation",
]

# Each visitor has few candidates, so every step can safely process them in a single task.
VISITOR_GROUPS = Groups("visitorid")


def build_pools(
    candidates: DataFrame, category_limit: int, keys: Sequence[str] = ("visitorid",)
) -> DataFrame:
    """Deduplicate candidates into one pool per visitor and cap the items per category."""
    deduplicated = deduplicate_candidates(
        candidates, keys, tie_break=[F.asc_nulls_last("age_ms")]
    )
    return cap_categories(deduplicated, category_limit, keys)


def scale_pools(
    pools: DataFrame, groups: Groups, half_life_days: float | Column
) -> DataFrame:
    """Compute a recency score from interaction age and scale all features within each pool."""
    recency = F.coalesce(decay(F.col("age_ms"), half_life_days), F.lit(0.0))
    return scale_features(pools.withColumn("recency_score", recency), groups)


def rerank_by_margin(
    ranked: DataFrame, groups: Groups, alpha: float | Column, settings: Settings
) -> DataFrame:
    """Rerank behavioral lists by margin-aware score without adding or removing items."""
    with_margins = with_margin_features(ranked, groups, settings.high_margin_quantile)
    score = decision_score(alpha, settings.high_margin_bonus)
    return with_decision_rank(with_margins, groups, score, "behavioral_rank")


@dataclass(frozen=True)
class Recommendations:
    """Pipeline stages from retrieved candidates (``offers``) to final recommendation lists."""

    offers: DataFrame
    settings: Settings = DEFAULTS
    retrieval: Retrieval | None = None

    @classmethod
    def of(cls, retrieval: Retrieval) -> Recommendations:
        """Build the pipeline from a retrieval result."""
        return cls(retrieval.offers(), retrieval.model.settings, retrieval)

    def in_waves(
        self, stage: Callable[[Recommendations], DataFrame], columns: Sequence[str]
    ) -> list[DataFrame]:
        """Apply ``stage`` to each batch of visitors and select ``columns``.

        Writing the batches sequentially limits disk usage to one batch's candidates at a time.
        """
        batches = self.retrieval.waves() if self.retrieval else [self.offers]
        return [
            stage(Recommendations(batch, self.settings)).select(*columns)
            for batch in batches
        ]

    def spread_offers(self, expected_rows: int) -> DataFrame:
        """Return candidates partitioned by visitor, sized for a fan-out to ``expected_rows``."""
        if self.retrieval:
            return self.retrieval.offers(expected_rows)
        return repartition_for_fanout(self.offers, "visitorid", expected_rows)

    def retrieved(self) -> DataFrame:
        """Return one candidate per visitor, item and source."""
        is_duplicate_popular_item = (F.col("source") == GLOBAL) & F.col(
            "age_ms"
        ).isNotNull()
        return self.offers.filter(~is_duplicate_popular_item)

    def pools(self) -> DataFrame:
        """Return each visitor's candidates, deduplicated and capped per category."""
        return build_pools(self.offers, self.settings.category_limit)

    def scaled_pools(self) -> DataFrame:
        """Return the pools with their four scaled features and ``pool_size``."""
        sized_pools = VISITOR_GROUPS.with_aggregates(
            self.pools(), {"pool_size": F.count("*")}
        )
        return scale_pools(sized_pools, VISITOR_GROUPS, self.settings.half_life_days)

    def ranked_pools(self) -> DataFrame:
        """Return the full pools ranked by behavioral score."""
        return rank_scaled(self.scaled_pools(), VISITOR_GROUPS, self.settings.weights)

    def behavioral_lists(self) -> DataFrame:
        """Return the baseline lists: the ``top_k`` most relevant items in each pool."""
        return self.ranked_pools().filter(
            F.col("behavioral_rank") <= self.settings.top_k
        )

    def lists(self) -> DataFrame:
        """Return the baseline items with their margin-aware rank and explanation."""
        return rerank_by_margin(
            self.behavioral_lists(), VISITOR_GROUPS, self.settings.alpha, self.settings
        )


def recommend(
    events: DataFrame,
    catalog: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    visitors: DataFrame | None = None,
) -> Recommendations:
    """Train on ``events`` and recommend items to ``visitors`` (default: all visitors in the log).

    Visitors with no signals fall back to popular items. Without a ``catalog``, synthetic margins
    and categories are derived from the item IDs.
    """
    totals = pair_totals(to_signals(events, settings.event_weights))
    visitor_ids = (
        (events if visitors is None else visitors)
        .select("visitorid")
        .dropna()
        .distinct()
    )
    with releasing_shuffles(events.sparkSession):
        totals, visitor_ids = materialize_all(pairs=totals, visitors=visitor_ids)
        retrieval = retrieve(
            totals, catalog, visitor_ids, settings, everyone=visitors is None
        )
    return Recommendations.of(retrieval)
