"""Break down an evaluation by pipeline stage and by visitor segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import is_purchase
from shelfrank.functions.scores import share
from shelfrank.operators import metrics
from shelfrank.operators.candidates import SOURCES
from shelfrank.operators.groups import LargeGroups
from shelfrank.operators.signals import PAIR_KEYS, to_signals, with_attributes
from shelfrank.plans.holdout import Holdout
from shelfrank.sources.scratch import materialize

# Buyers at or above this spend quantile are classified as high-value.
HIGH_VALUE_QUANTILE = 0.9


def recall_by_stage(run: Holdout) -> DataFrame:
    """Compute recall of held-out pairs for each source, the candidate pool and the final list."""
    recommendations = run.recommendations
    k = run.settings.top_k
    retrieved = recommendations.retrieved().select(
        *PAIR_KEYS, F.col("source").alias("stage")
    )

    pools = recommendations.ranked_pools()
    ranking_stages = ["pool", f"top{k}"]
    stages_reached = F.when(
        F.col("behavioral_rank") <= k, F.lit(ranking_stages)
    ).otherwise(F.lit(ranking_stages[:1]))
    ranked = pools.select(*PAIR_KEYS, F.explode(stages_reached))

    all_stages = metrics.label_combinations(
        pools.sparkSession, stage=[*SOURCES, *ranking_stages]
    )
    return (
        metrics.mark_hits(retrieved.union(ranked), run.truth)
        .unionByName(all_stages, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            F.count("itemid").alias("candidate_count"),
            F.count("earned").alias("found_count"),
        )
        .withColumn(
            "recall", share(F.col("found_count"), run.truth.agg(F.count("*")).scalar())
        )
    )


def spending_segments(events: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Classify each visitor with a signal as a ``high_value`` or ``casual`` buyer, or a ``browser``."""
    signals = to_signals(events).dropna(subset="visitorid")
    purchase_counts = with_attributes(
        signals.filter(is_purchase()).groupBy(*PAIR_KEYS).count(), catalog, "price"
    )
    spend = F.sum(F.col("count") * F.coalesce("price", F.lit(0.0))).alias("spend")
    buyers = LargeGroups().with_quantiles(
        materialize(purchase_counts.groupBy("visitorid").agg(spend), "buyers"),
        {"high_spend": ("spend", HIGH_VALUE_QUANTILE)},
    )
    segment = F.when(F.col("spend") >= F.col("high_spend"), "high_value").otherwise(
        "casual"
    )
    buyer_segments = buyers.select("visitorid", segment.alias("segment"))
    all_visitors = signals.select("visitorid").distinct()
    return all_visitors.join(buyer_segments, "visitorid", "left").fillna(
        "browser", "segment"
    )


def evaluate_segments(run: Holdout, segments: DataFrame) -> DataFrame:
    """Compute metrics per ``segment`` and list order. Unsegmented visitors are labeled ``new``."""
    scores = (
        run.evaluation()
        .scores.join(segments, "visitorid", "left")
        .fillna("new", "segment")
    )
    return metrics.summarize(scores, ["segment", "list_order"])
