"""Weighted signals from raw events, and the visitor and item features derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, EVENT_WEIGHTS
from shelfrank.functions.events import event_weight, has_ids, has_valid_time
from shelfrank.functions.items import hashed_attributes
from shelfrank.functions.scores import decay, min_max_scale
from shelfrank.operators.groups import LargeGroups

PAIR_KEYS = ["visitorid", "itemid"]


def to_signals(
    events: DataFrame, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Keep validly timed events of a known kind and attach their ``interaction_weight``.

    Rows without a visitor or item stay: they still make an item popular and move the clock.
    """
    valid_events = events.filter(has_valid_time() & F.col("event").isin(*weights))
    return valid_events.withColumn("interaction_weight", event_weight(weights))


def identified_signals(
    events: DataFrame, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the signals that have both a visitor id and an item id."""
    return to_signals(events, weights).filter(has_ids())


def distinct_pairs(signals: DataFrame) -> DataFrame:
    """Return the distinct visitor-item pairs."""
    return signals.select(*PAIR_KEYS).distinct()


def with_event_time(events: DataFrame) -> DataFrame:
    """Replace ``timestamp_ms`` with an ``event_time`` timestamp, preserving column order."""
    converted = events.withColumn("timestamp_ms", F.timestamp_millis("timestamp_ms"))
    return converted.withColumnRenamed("timestamp_ms", "event_time")


def pair_totals(signals: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate total weight and latest timestamp per visitor and item, including null ids.

    Preferences, popularity, recency and the item graph are all derived from this table, so a run
    scans the log only once.
    """
    return signals.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.sum("interaction_weight").alias("user_preference_score"),
        F.max("timestamp_ms").alias("last_ms"),
    )


def merge_pair_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial pair totals into totals for the whole log."""
    return partial_totals.groupBy(*PAIR_KEYS).agg(
        F.sum("user_preference_score").alias("user_preference_score"),
        F.max("last_ms").alias("last_ms"),
    )


def preferences(signals: DataFrame) -> DataFrame:
    """Return the sparse visitor-item matrix of summed weights."""
    return pair_totals(signals.filter(has_ids())).drop("last_ms")


def latest_time(totals: DataFrame) -> DataFrame:
    """Return one row with the latest signal timestamp, used as 'now' for reproducible runs."""
    return totals.agg(F.max("last_ms"))


def with_recency(
    totals: DataFrame,
    half_life_days: float = DEFAULTS.half_life_days,
    now_ms: Column | None = None,
) -> DataFrame:
    """Keep pairs with both ids and add their latest signal's ``age_ms`` and ``recency_score``."""
    age_ms = (latest_time(totals).scalar() if now_ms is None else now_ms) - F.col(
        "last_ms"
    )
    with_age = totals.filter(has_ids()).withColumn("age_ms", age_ms)
    return with_age.withColumn("recency_score", decay(F.col("age_ms"), half_life_days))


def popularity(df: DataFrame, weight_col: str = "interaction_weight") -> DataFrame:
    """Compute each item's ``weight_sum`` and min-max scale it across items as ``popularity_score``.

    ``df`` holds signals, or pair totals with ``weight_col`` naming their summed weight column.
    If all items have the same total weight, they all score 1.
    """
    sums = (
        df.dropna(subset="itemid")
        .groupBy("itemid")
        .agg(F.sum(weight_col).alias("weight_sum"))
    )
    with_bounds = LargeGroups().with_aggregates(
        sums, {"least": F.min("weight_sum"), "greatest": F.max("weight_sum")}
    )
    score = min_max_scale(
        F.col("weight_sum"), F.col("least"), F.col("greatest"), if_constant=1.0
    )
    return with_bounds.select("itemid", "weight_sum", score.alias("popularity_score"))


def with_attributes(
    df: DataFrame, catalog: DataFrame | None, *columns: str
) -> DataFrame:
    """Left join catalog columns on ``itemid``, leaving nulls for items not in the catalog.

    If ``catalog`` is ``None``, use deterministic placeholder values derived from the item ids.
    """
    if catalog is None:
        attributes = hashed_attributes(F.col("itemid"))
        return df.withColumns({name: attributes[name] for name in columns})
    return df.join(catalog.select("itemid", *columns), "itemid", "left")


def with_margin(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Add each item's ``margin``, defaulting to 0 when it is unknown."""
    return with_attributes(df, catalog, "margin").fillna(0.0, "margin")


def item_features(catalog: DataFrame, item_popularity: DataFrame) -> DataFrame:
    """Join popularity to the catalog, defaulting to 0 for items with no interactions."""
    return (
        catalog.join(item_popularity, "itemid", "left")
        .select("itemid", "price", "margin", "category_id", "popularity_score")
        .fillna(0.0, "popularity_score")
    )
