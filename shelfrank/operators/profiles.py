"""Visitor profiles: items ranked by preference, used as input to personalized retrieval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.groups import Groups, transform_by_group_size, top_n


def _by_preference() -> list[Column]:
    return [F.desc("user_preference_score"), F.asc("itemid")]


def top_preferred_items(pairs: DataFrame, n: int) -> DataFrame:
    """Return each visitor's top ``n`` items by preference, with their ``favorite_rank``."""
    return top_n(pairs, ["visitorid"], _by_preference(), n, "favorite_rank")


def build_profiles(pairs: DataFrame, written: bool = False) -> DataFrame:
    """Add ``favorite_rank`` to pair totals with non-null ids, keeping every row.

    Each row also gets its visitor's item count (``touched``) and ``last_seen_ms``. Set ``written``
    if ``pairs`` is already materialized, to avoid copying it for oversized groups such as bots.
    """

    def add_profile_columns(df: DataFrame, visitors: Groups) -> DataFrame:
        ranked = visitors.with_rank(df, _by_preference(), "favorite_rank")
        aggregates = {"touched": F.count("*"), "last_seen_ms": F.max("last_ms")}
        return visitors.with_aggregates(ranked, aggregates)

    return transform_by_group_size(
        pairs, ["visitorid"], add_profile_columns, written=written
    )


def top_profile_items(profiles: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items in each profile."""
    return profiles.filter(F.col("favorite_rank") <= n)
