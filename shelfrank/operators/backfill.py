"""Point-in-time features as of just before each interaction, for leakage-free ranker analysis.

Each feature is a running aggregate at one of three levels: visitor-item pair, item or global.
Signals with the same timestamp are summed first, so they can't leak into each other's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.events import MAX_ABS_MS, has_ids
from shelfrank.functions.scores import decay, min_max_scale
from shelfrank.operators.as_of import min_over_active_intervals
from shelfrank.operators.groups import (
    RUNNING_MAX,
    RUNNING_TOTAL,
    Groups,
    LargeGroups,
    transform_by_group_size,
)
from shelfrank.operators.signals import PAIR_KEYS, to_signals
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

TIME = "timestamp_ms"
WEIGHT = "interaction_weight"


def _with_prior_totals(
    weights: DataFrame, keys: list[str], total_col: str, time_col: str
) -> DataFrame:
    """Add the total weight and latest timestamp of each key's preceding rows, or null if none."""
    running_aggs = {
        total_col: (F.col(WEIGHT), RUNNING_TOTAL),
        time_col: (F.col(TIME), RUNNING_MAX),
    }

    def accumulate(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_accumulated(df, [TIME], running_aggs, inclusive=False)

    return transform_by_group_size(weights, keys, accumulate)


def _min_item_totals(item_totals: DataFrame) -> DataFrame:
    """Return the minimum running item total, as ``least``, at each ``time`` when it may change.

    The minimum can fall when a new item appears and rise when the last item at the minimum gains
    weight. Once the item with the lowest final total has appeared, no total above that value can
    be the minimum, which prunes most intervals.
    """
    final_intervals = item_totals.groupBy("itemid").agg(
        F.max(TIME).alias("start"),
        F.lit(MAX_ABS_MS + 1).alias("end"),
        F.max("total").alias("value"),
        F.min(TIME).alias("arrival"),
    )
    lowest_final = final_intervals.agg(
        F.min(F.struct("value", "arrival", "itemid"))
    ).scalar()
    prior_intervals = item_totals.select("itemid", "item_ms", TIME, "before").dropna()
    intervals = (
        final_intervals.drop("arrival")
        .union(prior_intervals)
        .withColumn("lowest", lowest_final)
    )
    return min_over_active_intervals(
        intervals.filter(
            "value < lowest.value OR start < lowest.arrival OR itemid = lowest.itemid"
        )
    )


def _global_stats_over_time(
    interactions: DataFrame, item_totals: DataFrame
) -> DataFrame:
    """Return ``now_ms`` and the ``least`` and ``greatest`` item totals before each signal time."""
    min_totals = _min_item_totals(item_totals).selectExpr(
        f"time AS {TIME}", "struct(time, least) AS low"
    )
    totals = interactions.select(TIME).unionByName(
        item_totals.select(TIME, "total"), allowMissingColumns=True
    )
    timeline = (
        totals.groupBy(TIME)
        .agg(F.max("total").alias("high"))
        .join(min_totals, TIME, "left")
    )
    source_cols = {"now_ms": TIME, "greatest": "high", "latest_low": "low"}
    running_aggs = {
        name: (F.col(source), RUNNING_MAX) for name, source in source_cols.items()
    }
    timeline = materialize(timeline, "ticks")
    stats = LargeGroups().with_accumulated(
        timeline, [TIME], running_aggs, inclusive=False
    )
    return stats.select(TIME, "now_ms", "latest_low.least", "greatest")


def backfill_features(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the signal weight and three point-in-time scores per visitor, item and timestamp.

    Preference, popularity and recency match a run on all strictly earlier signals, and are 0 for
    a previously unseen pair or item. Signals with a missing id still count towards that history.
    """
    if min(settings.event_weights.values()) < 0:
        raise ValueError("A backfill needs event weights that are not negative")
    weight_sum = F.sum(WEIGHT).alias(WEIGHT)
    interactions = (
        to_signals(events, settings.event_weights)
        .groupBy(*PAIR_KEYS, TIME)
        .agg(weight_sum)
    )
    interactions = materialize(interactions, "contacts")

    item_weights = (
        interactions.dropna(subset="itemid").groupBy("itemid", TIME).agg(weight_sum)
    )
    item_totals = _with_prior_totals(
        materialize(item_weights, "gains"), ["itemid"], "before", "item_ms"
    )
    total = F.coalesce("before", F.lit(0.0)) + F.col(WEIGHT)
    item_totals = materialize(item_totals.withColumn("total", total), "item-steps")

    features = _with_prior_totals(
        interactions.filter(has_ids()), PAIR_KEYS, "user_preference_score", "last_ms"
    )
    features = join_skewed(
        features, item_totals.select("itemid", TIME, "before"), ["itemid", TIME]
    )
    popularity = min_max_scale(
        *map(F.col, ("before", "least", "greatest")), if_constant=1.0
    )
    return (
        join_skewed(features, _global_stats_over_time(interactions, item_totals), TIME)
        .select(
            *PAIR_KEYS,
            TIME,
            WEIGHT,
            "user_preference_score",
            F.when(F.col("before").isNotNull(), popularity).alias("popularity_score"),
            decay(F.col("now_ms") - F.col("last_ms"), settings.half_life_days).alias(
                "recency_score"
            ),
        )
        .fillna(0.0, ["user_preference_score", "popularity_score", "recency_score"])
    )
