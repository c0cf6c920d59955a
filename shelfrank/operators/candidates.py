"""Candidate sources, and the deduplication and capping steps that build a candidate pool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.groups import Order, global_top_n, top_n
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize

HISTORY = "history"
COOCCURRENCE = "cooccurrence"
GLOBAL = "global"
MARGIN = "margin"

# Sources from highest to lowest priority. Any other source ranks after them.
SOURCES = (HISTORY, COOCCURRENCE, GLOBAL)

CANDIDATE_COLUMNS = [*PAIR_KEYS, "source", "candidate_score"]


def source_priority() -> Column:
    """Return the priority of the row's ``source``, where 1 is the highest."""
    priority = F.lit(len(SOURCES) + 1)
    for rank, source in enumerate(SOURCES, start=1):
        priority = F.when(F.col("source") == source, rank).otherwise(priority)
    return priority


def pool_order() -> list[Column]:
    """Return the sort order within a pool: source priority, then score, then item id."""
    return [F.asc("priority"), F.desc("candidate_score"), F.asc("itemid")]


def as_candidates(
    df: DataFrame, source: str, score_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Project visitor-item rows to the candidate schema, tagged with ``source``."""
    return df.select(
        *PAIR_KEYS,
        F.lit(source).alias("source"),
        F.col(score_col).alias("candidate_score"),
        *extra_cols,
    )


def top_popular_items(item_popularity: DataFrame, n: int) -> DataFrame:
    """Return the global candidates: the top ``n`` items by weight, with ``popularity_rank``."""
    return global_top_n(
        item_popularity, [-F.col("weight_sum"), "itemid"], n, "popularity_rank"
    )


def deduplicate_candidates(
    candidates: DataFrame, keys: Sequence[str] = ("visitorid",), tie_break: Order = ()
) -> DataFrame:
    """Keep one row per pool and item, from its highest-priority source. Scores are not summed."""
    order = ["priority", F.desc("candidate_score"), *tie_break]
    return top_n(
        candidates.withColumn("priority", source_priority()),
        [*keys, "itemid"],
        order,
        1,
    )


def merge_candidate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate external candidates, dropping rows with no visitor, item or score."""
    valid_candidates = feed.dropna(subset=[*PAIR_KEYS, "candidate_score"])
    return deduplicate_candidates(
        valid_candidates, tie_break=[F.asc_nulls_last("source")]
    )


def cap_categories(
    candidates: DataFrame, limit: int, keys: Sequence[str] = ("visitorid",)
) -> DataFrame:
    """Keep each pool's top ``limit`` items per category, numbered by ``category_rank``.

    Items without a ``category_id`` are dropped.
    """
    categorized = candidates.filter(F.col("category_id").isNotNull())
    return top_n(
        categorized, [*keys, "category_id"], pool_order(), limit, "category_rank"
    )


def top_margin_candidates(signals: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Return each visitor's ``n`` highest-margin items from the categories they interacted with.

    Only a category's own top ``n`` can qualify, so the rest of the catalog is pruned before the join.
    """
    categorized = catalog.dropna(subset="category_id").select(
        "itemid", "category_id", "margin"
    )
    order = [F.desc("margin"), "itemid"]
    top_items = top_n(categorized.dropna(subset="margin"), ["category_id"], order, n)
    visitor_categories = (
        signals.join(categorized, "itemid")
        .select("visitorid", "category_id")
        .distinct()
    )
    eligible = repartition_for_fanout(visitor_categories, "visitorid").join(
        materialize(top_items, "best"), "category_id"
    )
    candidates = top_n(eligible, ["visitorid"], order, n, "source_rank")
    return as_candidates(
        candidates, MARGIN, "margin", "source_rank", "margin", "category_id"
    )
