"""Top-N search over long, flat neighbor lists using partial sums shared between seed sets.

Most of a best seller's neighbor list is a flat tail of items that co-occur with it for only one or
two visitors. The head of such a list does not show which items also appear in other lists, so each
seed set would need a full scan. This module inverts the tails instead. Items that appear in the
same lists with the same strengths form a *group*, and a group's score for a seed set depends only
on their *overlap*: the lists they have in common.

Each overlap's sums are computed once, truncated to the top N with ties broken by item id, and
reused by every seed set that contains it. Overlaps are processed in descending size. Each size
raises the score thresholds (``floor``), and a search stops when the next size cannot reach its
threshold. The cost of a seed set or group is therefore bounded by its own subsets, regardless of
how many others there are. Items stronger than a list's tail, or with more subsets than reads,
stay in the lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_sort_key
from shelfrank.operators.groups import top_n
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.shuffles import prevent_broadcast, join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize

# Per-row size and fan-out limits. Items and seed sets that exceed them fall back to list scans.
MAX_LISTS_PER_ITEM = 64
MAX_SUBSETS = 1 << 20


def _count_subsets(sizes: Column) -> Column:
    """Count the subsets of a row's ``lists`` with the given sizes."""

    def binomial(size: Column) -> Column:
        steps = F.sequence(F.lit(1), size)
        return F.aggregate(
            steps, F.lit(1.0), lambda acc, i: acc * (F.size("lists") - i + 1) / i
        )

    return F.aggregate(sizes, F.lit(0.0), lambda acc, size: acc + binomial(size))


def _reaches(size: Column | int, threshold: Column) -> Column:
    """Check whether a row has ``size`` lists whose ``strengths`` sum to at least ``threshold``."""
    top_strengths = F.slice(F.sort_array("strengths", False), 1, size)
    upper_bound = F.aggregate(
        top_strengths, F.lit(0.0), lambda acc, strength: acc + strength
    )
    return (F.size("lists") >= size) & (
        score_sort_key(upper_bound) >= score_sort_key(threshold)
    )


def _explode_subsets(df: DataFrame, size: int, key: str) -> tuple[DataFrame, int]:
    """Return a scored ``overlap`` row per ``size``-element subset of ``lists``, and the count."""
    n_subsets = int(df.agg(F.sum(_count_subsets(F.lit([size])))).first()[0] or 0)
    df = repartition_for_fanout(df, key, n_subsets)
    indices = [F.lit(-1)]
    for remaining in range(size, 0, -1):
        next_indices = F.sequence(indices[-1] + 1, F.size("lists") - remaining)
        df = df.withColumn(f"place{remaining}", F.explode(next_indices))
        indices.append(F.col(f"place{remaining}"))
    return (
        df.withColumns(
            {
                "overlap": F.array(*(F.col("lists")[index] for index in indices[1:])),
                "score": sum(F.col("strengths")[index] for index in indices[1:]).cast(
                    "double"
                ),
            }
        ),
        n_subsets,
    )


def _top_n_by_score(df: DataFrame, key: str, n: int) -> DataFrame:
    return top_n(
        df, [key], [score_sort_key(F.col("score")).desc(), "itemid"], n, "rank"
    )


def _rank_sort_key(score: Column, item: Column) -> Column:
    """Build an ascending sort key that orders by highest score, then by item id."""
    return F.struct((-score_sort_key(score)).alias("behind"), item.alias("item"))


def select_overlap_searches(list_reads: DataFrame) -> DataFrame:
    """Select the seed sets with fewer overlaps to enumerate than ``entries`` to scan.

    ``list_reads`` has one row per ``visitorid`` and list ``item_id``, with the visitor's score
    threshold (``floor``) and the strength at which the list's ``tail`` starts. Overlaps too small
    to reach the threshold are not counted.
    """
    seed_sets = list_reads.groupBy("visitorid", "floor").agg(
        F.sort_array(F.collect_list("item_id")).alias("lists"),
        F.collect_list("tail").alias("strengths"),
        F.sum("entries").alias("entries"),
    )
    sizes = F.sequence(F.lit(1), F.size("lists"))
    searches = seed_sets.withColumn(
        "sizes", F.filter(sizes, lambda n: _reaches(n, F.col("floor")))
    )
    return searches.filter(
        _count_subsets(F.col("sizes")) <= F.least("entries", F.lit(MAX_SUBSETS))
    )


class OverlapSearch:
    """Finds the top ``n`` tail items for each seed set.

    ``searches`` is the materialized result of :func:`select_overlap_searches`. ``entries`` holds
    the searched lists as ``item_id``, ``itemid``, ``strength`` and ``tail``.

    Attributes:
        rest: Entries of ungrouped items, which the caller must scan.
        work: Number of overlaps generated plus the number of overlap entries read.
    """

    def __init__(self, searches: DataFrame, entries: DataFrame, n: int):
        self._searches = searches
        self._n = n
        self.work = 0
        sizes = searches.select(F.explode("sizes")).distinct().collect()
        self._sizes = sorted((size for size, in sizes), reverse=True)

        counts = (
            searches.select(F.explode("lists").alias("item_id"))
            .groupBy("item_id")
            .count()
        )
        joined = join_skewed(prevent_broadcast(entries), counts, "item_id")
        items = (
            top_n(joined, ["itemid"], ["item_id"], MAX_LISTS_PER_ITEM + 1)
            .groupBy("itemid")
            .agg(
                F.sort_array(F.collect_list(F.struct("item_id", "strength"))).alias(
                    "holders"
                ),
                F.sum("count").alias("readings"),
                F.bool_and(F.col("strength") <= F.col("tail")).alias("is_flat"),
            )
        )
        tail_items = items.filter(
            F.col("is_flat") & (F.size("holders") <= MAX_LISTS_PER_ITEM)
        )
        tail_items = materialize(tail_items.drop("is_flat"), "flat-items")

        group_reads = tail_items.groupBy("holders").agg(
            F.sum("readings").alias("readings")
        )
        top_items = top_n(tail_items, ["holders"], ["itemid"], n).groupBy("holders")
        groups = top_items.agg(F.collect_list("itemid").alias("items")).join(
            group_reads, "holders"
        )
        groups = groups.selectExpr(
            "*", "holders.item_id AS lists", "holders.strength AS strengths"
        )
        n_subsets = _count_subsets(F.lit(self._sizes).cast("array<int>"))
        eligible_groups = groups.filter(
            n_subsets <= F.least("readings", F.lit(MAX_SUBSETS))
        )
        self._groups = materialize(eligible_groups, "groups")
        grouped = join_skewed(
            tail_items, self._groups.select("holders"), "holders", "left_semi"
        )
        self.rest = join_skewed(
            entries, grouped.select("itemid"), "itemid", "left_anti"
        )

    def _offers(
        self, active_searches: DataFrame, size: int, min_threshold: float
    ) -> DataFrame:
        """Return candidates from overlaps of this size that meet a search's cutoff (``bar``)."""
        eligible_groups = self._groups.filter(_reaches(size, F.lit(min_threshold)))
        group_subsets, n_group_subsets = _explode_subsets(
            eligible_groups, size, "holders"
        )
        seed_subsets, n_seed_subsets = _explode_subsets(
            active_searches, size, "visitorid"
        )
        counts = seed_subsets.groupBy("overlap").agg(F.count("*").alias("readers"))
        sums = join_skewed(
            prevent_broadcast(group_subsets.select("overlap", "score", "items")),
            counts,
            "overlap",
        )
        sums = _top_n_by_score(
            sums.withColumn("itemid", F.explode("items")), "overlap", self._n
        )
        top_items = sums.groupBy("overlap", "readers").agg(
            F.collect_list(F.struct("itemid", "score")).alias("best")
        )
        top_items = materialize(top_items, "overlaps")
        n_read = top_items.agg(F.sum(F.col("readers") * F.size("best"))).first()[0] or 0
        self.work += n_group_subsets + n_seed_subsets + n_read
        matched = join_skewed(
            prevent_broadcast(seed_subsets.select("visitorid", "bar", "overlap")),
            top_items,
            "overlap",
        )
        candidates = repartition_for_fanout(matched, "visitorid", n_read).select(
            "visitorid", "bar", F.inline("best")
        )
        return candidates.filter(
            _rank_sort_key(F.col("score"), F.col("itemid")) <= F.col("bar")
        ).drop("bar")

    def improve(self, top_items: DataFrame) -> DataFrame:
        """Merge grouped items into each visitor's ``top_items``, updating ``score`` and ``rank``.

        An item matches every subset of its full overlap, so its score is the maximum of those sums.
        """
        inclusive_cutoff = _rank_sort_key(F.col("floor"), F.lit(2**63 - 1))
        top_items = materialize(top_items, "known")
        for size in self._sizes:
            nth_items = top_items.filter(F.col("rank") == self._n)
            nth_key = F.when(
                F.col("rank") > 0, _rank_sort_key(F.col("score"), F.col("itemid"))
            )
            active = self._searches.join(nth_items, "visitorid", "left").select(
                "visitorid",
                "lists",
                "strengths",
                F.least(inclusive_cutoff, nth_key).alias("bar"),
                F.greatest("floor", "score").alias("floor"),
            )
            active = materialize(
                active.filter(_reaches(size, F.col("floor"))), "asking"
            )
            if (min_threshold := active.agg(F.min("floor")).first()[0]) is None:
                continue
            candidates = top_items.join(active, "visitorid", "left_semi").drop("rank")
            candidates = candidates.unionByName(
                self._offers(active, size, min_threshold)
            )
            scores = candidates.groupBy(*PAIR_KEYS).agg(F.max("score").alias("score"))
            unchanged = top_items.join(active, "visitorid", "left_anti")
            top_items = materialize(
                unchanged.unionByName(_top_n_by_score(scores, "visitorid", self._n)),
                "known",
            )
        return top_items
