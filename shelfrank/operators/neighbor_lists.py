"""Index the item graph as sorted neighbor lists and plan each visitor's read depth.

Joining seeds with the item graph costs visitors times degree, and both grow with the dataset: a
best seller is a seed for a large share of visitors and a neighbor of most items. A read plan scans
only the heads of long lists but still covers every item that can be in a visitor's top ``n``.

1. A single seed's list gives a lower bound (``floor``) on the visitor's ``n``-th best score: the
   strength of its ``n``-th unseen entry.
2. The lower bound is split across the lists as ``slack``. Each list is read until its strengths
   drop to its slack, so an item that appears in no head cannot exceed the bound.
3. If that still requires deep reads, the visitor's long lists are grouped into a *bundle*. The head
   of their sum is computed once for all visitors sharing the bundle, and replaces those lists.
4. A bundle's lower bound comes from summing its lists' first chunks. If strengths are still too
   uniform to prune, ``overlaps`` searches the tails, sharing the work across bundles.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.groups import Groups, transform_by_group_size
from shelfrank.operators.overlaps import OverlapSearch, select_overlap_searches
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.operators.vector_sums import (
    Workload,
    finalize_ranks,
    sum_vectors,
    top_sums,
)
from shelfrank.session import run_concurrently
from shelfrank.shuffles import prevent_broadcast, join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize

LIST_KEYS = ["tier", "item_id"]
# Index tiers: an item's full list, the remainder after an overlap search, and a bundle's head.
WHOLE, REST, BUNDLE = range(3)
# Neighbor lists are shuffled in chunks of this many entries.
CHUNK_ENTRIES = 64
# Approximate cost of looking up or merging an entry as a row, relative to reading it in a chunk.
ROW_COST = 8
# A read is deep if it exceeds this multiple of the depth needed to fill a result.
DEEP_FACTOR = 4


def _as_chunks(ranked: DataFrame) -> DataFrame:
    chunk = F.floor((F.col("rank") - 1) / CHUNK_ENTRIES).alias("chunk")
    return ranked.groupBy("item_id", chunk).agg(
        F.collect_list("related_item_id").alias("items"),
        F.collect_list("strength").alias("values"),
        F.max("strength").alias("strongest"),
        F.count("*").alias("entries"),
    )


def _explode_entries(value_col: str) -> Column:
    return F.inline(F.arrays_zip("items", "values")).alias("itemid", value_col)


def _total_entries(df: DataFrame) -> int:
    # Sum as double because visitors times degree can overflow a 64-bit integer.
    return int(df.agg(F.sum(F.col("entries").cast("double"))).first()[0] or 0)


def _rank_and_chunk(edges: DataFrame, lists: Groups) -> DataFrame:
    return _as_chunks(
        lists.with_rank(edges, [F.desc("strength"), "related_item_id"], "rank")
    )


def index_edges(
    edges: DataFrame, sizes: DataFrame | None = None, written: bool = False
) -> DataFrame:
    """Index distinct edges with positive ``strength`` as chunked neighbor lists, strongest first.

    Each row is one numbered ``chunk`` of the list for ``item_id``, with the neighbors (``items``),
    their strengths (``values``), the maximum strength (``strongest``) and the count (``entries``).
    ``sizes`` and ``written`` save work on long lists; see :func:`transform_by_group_size`.
    """
    return transform_by_group_size(edges, ["item_id"], _rank_and_chunk, sizes, written)


class ReadPlan(NamedTuple):
    """The neighbor list chunks to read for each visitor.

    Attributes:
        reads: Per visitor and list, the number of ``chunks`` to read and the ``slack``, an upper
            bound on the contribution of an unread entry.
        index: The neighbor lists of all tiers.
        merged_entries: Number of entries read, grouped or summed to compute the bundle heads.
    """

    reads: DataFrame
    index: DataFrame
    merged_entries: int = 0

    def cost(self) -> int:
        """Return the cost of building and executing the plan, in entries."""
        return self.merged_entries + _total_entries(self.reads)

    def heads(self) -> DataFrame:
        """Return the planned chunks, with one row per chunk and visitor that reads it."""
        chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        chunks = self.reads.filter("chunks > 0").withColumn("chunk", chunk_ids)
        heads = prevent_broadcast(chunks).join(self.index, [*LIST_KEYS, "chunk"])
        return heads.withColumn("weight", F.lit(1.0))

    def unread(self, pairs: DataFrame) -> DataFrame:
        """Look up the ``score`` contributions of unread chunks for the given visitor-item pairs."""
        truncated = self.reads.filter("slack > 0")
        offsets = truncated.groupBy(*LIST_KEYS).agg(F.min("chunks").alias("start"))
        tails = join_skewed(self.index, offsets, LIST_KEYS).filter("chunk >= start")
        entries = tails.select(*LIST_KEYS, "chunk", _explode_entries("score"))
        matches = pairs.join(truncated, "visitorid").join(
            prevent_broadcast(entries), [*LIST_KEYS, "itemid"]
        )
        return matches.filter("chunk >= chunks").select(*pairs.columns, "score")

    def top(self, seen_items: DataFrame, n: int, quality: float = 1.0) -> DataFrame:
        """Return each visitor's top ``n`` unseen items, using head sums and tail lookups."""
        sums = sum_vectors(
            self.heads(), seen_items, n, Workload.measure(self.reads), quality
        )
        sums = materialize(sums, "sums")
        partial_sums = sums.filter("is_open").select(*PAIR_KEYS, "score")
        parts = partial_sums.union(self.unread(partial_sums.drop("score")))
        return finalize_ranks(
            sums, n, parts.groupBy(*PAIR_KEYS).agg(F.sum("score").alias("score"))
        )


def plan_reads(seeds: DataFrame, index: DataFrame, n: int) -> ReadPlan:
    """Plan reads for ``seeds`` with ``visitorid``, ``item_id`` and ``touched`` (seen item count)."""
    index = index.withColumn("tier", F.lit(WHOLE))
    reads = _plan_read_depths(
        seeds.withColumns({"tier": F.lit(WHOLE), "floor": F.lit(0)}), index, n
    )
    long_reads = reads.filter("is_long")
    if 2 * _total_entries(long_reads) <= _total_entries(reads):
        return ReadPlan(reads, index)

    # A head must still fill the result after seen items are excluded, so bots get separate heads.
    depth = n + F.col("touched")
    requests = long_reads.groupBy("visitorid", "touched").agg(
        F.sort_array(F.collect_list("item_id")).alias("lists"),
        F.ceil(F.log(4.0, F.greatest(depth / (n + CHUNK_ENTRIES), F.lit(1)))).alias(
            "kind"
        ),
    )
    requests = materialize(requests, "wishes")
    bundles = requests.groupBy("kind", "lists").agg(F.min("visitorid").alias("bundle"))
    bundles = materialize(bundles, "bundles")
    searches = (
        partial(
            _search_bundles,
            bundles.filter(F.col("kind") == depth_bucket),
            index,
            max_depth,
        )
        for depth_bucket, max_depth in requests.groupBy("kind")
        .agg(F.max(depth))
        .collect()
    )
    results, costs = zip(*run_concurrently(seeds.sparkSession, *searches))
    heads = reduce(DataFrame.union, results).toDF(
        "item_id", "related_item_id", "strength", "rank"
    )
    heads = materialize(
        _as_chunks(heads).withColumn("tier", F.lit(BUNDLE)), "bundle-heads"
    )
    assignments = join_skewed(requests, bundles, ["kind", "lists"])
    return ReadPlan(
        _with_bundles(reads, assignments, heads), index.unionByName(heads), sum(costs)
    )


def _with_bundles(
    reads: DataFrame, assignments: DataFrame, heads: DataFrame
) -> DataFrame:
    """Replan bundled visitors to read their bundle head and short lists, and look up the rest."""
    head_stats = heads.groupBy(F.col("item_id").alias("bundle")).agg(
        F.count("*").alias("head_chunks"), F.min(F.array_min("values")).alias("weakest")
    )
    assignments = join_skewed(assignments, head_stats, "bundle")
    seed_reads = reads.join(
        assignments.select("visitorid", "weakest"), "visitorid", "left"
    ).selectExpr(
        "visitorid",
        "touched",
        *LIST_KEYS,
        "nvl2(weakest, IF(is_long, 0, length), chunks) AS chunks",
        "nvl2(weakest, IF(is_long, weakest, 0), slack) AS slack",
        "nvl(weakest, total_slack) AS total_slack",
    )
    bundle_reads = assignments.select(
        "visitorid",
        "touched",
        F.lit(BUNDLE),
        "bundle",
        "head_chunks",
        "weakest",
        "weakest",
    )
    return _with_entry_counts(materialize(seed_reads.union(bundle_reads), "reads"))


def _search_bundles(
    bundles: DataFrame, index: DataFrame, n: int
) -> tuple[DataFrame, int]:
    """Return the top ``n`` sums per bundle and the search cost, treating bundles as visitors."""
    seeds = bundles.selectExpr(
        "bundle AS visitorid",
        "0 AS touched",
        f"{WHOLE} AS tier",
        "explode(lists) AS item_id",
    )
    no_exclusions = seeds.selectExpr("visitorid", "item_id AS itemid").limit(0)
    initial_reads = _with_entry_counts(
        seeds.withColumn("chunks", F.lit(math.ceil(n / CHUNK_ENTRIES)))
    )
    workload = Workload.measure(initial_reads)
    sums = top_sums(ReadPlan(initial_reads, index).heads(), no_exclusions, n, workload)
    lower_bounds = sums.filter(F.col("rank") == n).selectExpr(
        "visitorid", "score AS floor"
    )
    reads = _plan_read_depths(seeds.join(lower_bounds, "visitorid"), index, n)

    deep_reads = reads.join(reads.filter("is_long"), "visitorid", "left_semi")
    searches = materialize(select_overlap_searches(deep_reads), "searches")
    overlap_lists = (
        reads.join(searches, "visitorid", "left_semi")
        .select(*LIST_KEYS, "tail")
        .distinct()
    )
    chunks = join_skewed(index, materialize(overlap_lists, "flat-lists"), LIST_KEYS)
    n_entries = _total_entries(chunks)
    if _total_entries(searches) <= ROW_COST * n_entries:
        plan = ReadPlan(reads, index, workload.entries)
        return plan.top(no_exclusions, n), plan.cost()

    search = OverlapSearch(
        searches, chunks.select("item_id", "tail", _explode_entries("strength")), n
    )
    remainder = materialize(
        search.rest.withColumnRenamed("itemid", "related_item_id"), "rest"
    )
    remainder = materialize(
        index_edges(remainder).withColumn("tier", F.lit(REST)), "rest-lists"
    )
    index = index.unionByName(remainder)
    updated_seeds = reads.join(
        searches.select("visitorid", "sizes"), "visitorid", "left"
    ).selectExpr(
        "visitorid", "touched", "floor", f"nvl2(sizes, {REST}, tier) AS tier", "item_id"
    )
    plan = ReadPlan(
        _plan_read_depths(updated_seeds, index, n), index, workload.entries + n_entries
    )
    return search.improve(plan.top(no_exclusions, n)), plan.cost() + search.work


def _with_entry_counts(reads: DataFrame) -> DataFrame:
    return reads.withColumn("entries", F.col("chunks") * CHUNK_ENTRIES)


def _plan_read_depths(seeds: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Choose each seed list's read depth from a ``floor``, using the cheaper of two safe strategies.

    Either half of this lower bound is split across all lists as slack, or the longest list gets
    the entire bound and the others are read in full. An unread item can then at best tie with
    entries that have a smaller id in that list's head. A list is read up to ``2 ** level`` chunks,
    and ``marks[level]`` is the maximum strength remaining after them.
    """

    def chunks_at(level_col: str) -> Column:
        return F.least("length", F.pow(2, level_col).cast("long"))

    def max_unread_strength(level_col: str) -> Column:
        return F.coalesce(F.get("marks", F.col(level_col)), F.lit(0))

    boundary_strength = F.when(F.bit_count("chunk") == 1, F.col("strongest"))
    list_stats = index.groupBy(*LIST_KEYS).agg(
        F.count("*").alias("length"),
        F.sort_array(F.collect_list(boundary_strength), False).alias("marks"),
    )
    min_level = F.greatest(
        F.ceil(F.log2((n + F.col("touched")) / CHUNK_ENTRIES)), F.lit(0)
    )
    lists = repartition_for_fanout(
        join_skewed(seeds, list_stats, LIST_KEYS, "left"), "visitorid"
    ).withColumns(
        {"length": F.coalesce("length", F.lit(1)), "filling": min_level.cast("int")}
    )

    visitor_window = Window.partitionBy("visitorid")
    running_total = F.sum("length").over(
        visitor_window.orderBy(F.desc("length"), *LIST_KEYS)
    )
    offset = running_total - F.col("length")
    total = F.sum("length").over(visitor_window)
    lower_bound = F.greatest(
        "floor", F.max(max_unread_strength("filling")).over(visitor_window)
    )
    budget = F.greatest(F.floor(lower_bound / 2), F.lit(1))
    slack_share = F.ceil(budget * (running_total / total)) - F.ceil(
        budget * (offset / total)
    )
    levels_above_slack = F.size(
        F.filter("marks", lambda strength: strength > F.col("share"))
    )
    lists = lists.withColumns(
        {"share": slack_share, "is_longest": offset == 0}
    ).withColumns(
        {
            "sharing": F.greatest("filling", levels_above_slack),
            "yielding": F.greatest(
                "filling", F.when(~F.col("is_longest"), F.size("marks"))
            ),
        }
    )
    savings = chunks_at("sharing") - chunks_at("yielding") * F.expr(
        f"IF(is_longest, 1, {ROW_COST})"
    )
    level = F.when(
        F.sum(savings).over(visitor_window) > 0, F.col("yielding")
    ).otherwise(F.col("sharing"))

    depth_threshold = DEEP_FACTOR * F.pow(2, "filling")
    is_deep = F.max(chunks_at("level")).over(visitor_window) > depth_threshold
    reads = lists.withColumns({"level": level, "first": F.lit(0)}).select(
        "visitorid",
        "touched",
        "floor",
        *LIST_KEYS,
        "length",
        chunks_at("level").alias("chunks"),
        max_unread_strength("first").alias("tail"),
        max_unread_strength("level").alias("slack"),
        F.sum(max_unread_strength("level")).over(visitor_window).alias("total_slack"),
        (is_deep & (F.col("length") > depth_threshold)).alias("is_long"),
    )
    return _with_entry_counts(materialize(reads, "reads"))
