"""The item co-occurrence graph, linking items that the same visitors interacted with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.operators.groups import top_n
from shelfrank.operators.signals import PAIR_KEYS

EDGE = ["item_id", "related_item_id"]


def item_sets(pairs: DataFrame, robot_guard: int) -> DataFrame:
    """Collect distinct pairs into sorted ``items`` per visitor, capped at ``robot_guard + 1``."""
    capped = top_n(pairs.select(*PAIR_KEYS), ["visitorid"], ["itemid"], robot_guard + 1)
    return capped.groupBy("visitorid").agg(
        F.sort_array(F.collect_list("itemid")).alias("items")
    )


def cumulative_item_sets(
    pairs: DataFrame, robot_guard: int, n_periods: int
) -> DataFrame:
    """Collect each visitor's sorted ``items`` from pairs that may recur in several ``period``s.

    ``since`` holds each item's first period. ``until`` is the period in which the visitor exceeds
    ``robot_guard``, or ``n_periods`` if they never do.
    """
    first_seen = pairs.groupBy(*PAIR_KEYS).agg(F.min("period").alias("since"))
    capped = top_n(first_seen, ["visitorid"], ["since", "itemid"], robot_guard + 1)
    entries = F.sort_array(F.collect_list(F.struct("itemid", "since"))).alias("entries")
    until = (
        F.when(F.count("*") > robot_guard, F.max("since"))
        .otherwise(n_periods)
        .alias("until")
    )
    return (
        capped.groupBy("visitorid")
        .agg(entries, until)
        .selectExpr(
            "CAST(entries.itemid AS array<bigint>) AS items",
            "entries.since AS since",
            "until",
        )
    )


def count_cooccurrences(visitor_items: DataFrame) -> DataFrame:
    """Count the item sets containing each pair, with one row per pair and the lower id first."""
    return (
        visitor_items.select("items", F.posexplode("items").alias("index", "item_id"))
        .withColumn(
            "related_item_id",
            F.explode(F.slice("items", F.col("index") + 2, F.size("items"))),
        )
        .groupBy(*EDGE)
        .agg(F.count("*").alias("strength"))
    )


def links(pairs: DataFrame, robot_guard: int = DEFAULTS.robot_guard) -> DataFrame:
    """Count the visitors who interacted with both items of each pair, lower id first.

    ``pairs`` must be distinct. Visitors with more than ``robot_guard`` items are excluded as bots,
    which also bounds the number of edges one visitor generates.
    """
    visitor_items = item_sets(pairs, robot_guard)
    return count_cooccurrences(visitor_items.filter(F.size("items") <= robot_guard))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge. Counting one direction and then reversing halves the shuffle."""
    forward = F.struct(*EDGE)
    backward = F.struct(*(F.col(old).alias(new) for old, new in zip(EDGE[::-1], EDGE)))
    other_cols = [name for name in edges.columns if name not in EDGE]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def top_neighbors(edges: DataFrame, n: int) -> DataFrame:
    """Return each item's ``n`` strongest edges, numbered by ``related_rank``."""
    return top_n(
        edges, ["item_id"], [F.desc("strength"), "related_item_id"], n, "related_rank"
    )
