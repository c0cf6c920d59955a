"""Score aggregation over neighbor lists without replicating the lists for every visitor.

Visitors are sorted by their longest lists to co-locate those with similar histories, then split
into blocks of equal load. A short list is shuffled once per block that reads it. A long list is
shuffled once per task, and each task gets enough blocks to amortize that cost. Long lists are not
fully scanned: the task sums their heads and looks up the items from the short lists in them.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.adjacency import PACKED_COLUMNS
from shelfrank.functions.shared_lists import EXCLUDED_MARKER, best_sums
from shelfrank.operators.groups import LargeGroups, max_group_rows
from shelfrank.shuffle_files import releasing_shuffles
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize, materialize_in_waves

# Lists with more entries than this are treated as long.
LONG_LIST = 4096
# Target number of entries aggregated per block.
BLOCK_LOAD = 250_000
BLOCKS_PER_TASK = 32
# Minimum number of entries a task aggregates per long-list entry it holds in memory.
LOAD_PER_HELD = 4
# Maximum number of entries a task holds in memory, at 20 bytes each.
MAX_HELD = 30_000_000
# Approximate shuffle bytes per entry read for a visitor.
BYTES_PER_LOAD = 8


class SharedSums(NamedTuple):
    """Computed results (``found``), plus the ``seeds`` and ``profiles`` of unresolved visitors."""

    found: DataFrame
    seeds: DataFrame
    profiles: DataFrame


def _aggregate_visitor_seeds(seeds: DataFrame, n: int) -> DataFrame:
    """Collect each visitor's ``seeds``, longest list first, and their ``load`` in entries to sum.

    The first ``n_lists`` seeds have a non-empty list, and the first ``n_long`` have a long one.
    """
    is_long = F.col("entries") > LONG_LIST
    seed = F.struct("entries", F.col("item_id").cast("long").alias("item_id"), "weight")
    entries_read = F.when(is_long, n + F.col("touched")).otherwise(F.col("entries"))
    return seeds.groupBy("visitorid").agg(
        F.sort_array(F.collect_list(seed), False).alias("seeds"),
        F.count_if(F.col("entries") > 0).cast("int").alias("n_lists"),
        F.count_if(is_long).cast("int").alias("n_long"),
        F.sum("entries").alias("entries"),
        F.max("touched").alias("touched"),
        (F.sum(entries_read) + F.max("touched")).alias("load"),
    )


def materialize_visitor_seeds(seeds: DataFrame, n: int) -> DataFrame:
    """Materialize ``seeds`` as one row per visitor, for reuse in every step of a search."""
    with releasing_shuffles(seeds.sparkSession):
        return materialize(_aggregate_visitor_seeds(seeds, n), "readers")


def _assign_blocks(readers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each visitor a ``block`` and an exclusion list of seen items (``barred``)."""
    small_profiles = profiles.filter(
        F.col("touched") <= max_group_rows(profiles.sparkSession)
    )
    exclusions = small_profiles.groupBy("visitorid").agg(
        F.collect_list("itemid").alias("barred")
    )
    nonempty_seeds = readers.withColumn("seeds", F.slice("seeds", 1, "n_lists"))
    visitors = nonempty_seeds.join(exclusions, "visitorid").selectExpr(
        "bigint(visitorid) AS visitorid",
        "load",
        "n_long",
        "seeds.item_id AS items",
        "CAST(seeds.weight AS array<double>) AS values",
        "CAST(barred AS array<bigint>) AS barred",
    )
    sort_keys = ["n_long", "items", "visitorid"]
    running_load = LargeGroups().with_running(
        visitors, sort_keys, F.col("load"), "through"
    )
    return running_load.withColumn("block", F.expr(f"through DIV {BLOCK_LOAD}")).drop(
        "through"
    )


def _assign_partitions(
    short_load: int, load: int, long_entries: int, cores: int
) -> tuple[Column, int]:
    """Return an expression mapping ``block`` to a partition id, and the partition count.

    Visitors without long lists come first.
    """
    n_short = short_load // BLOCK_LOAD
    n_blocks = load // BLOCK_LOAD + 1
    short_task_size = min(BLOCKS_PER_TASK, n_blocks // (2 * cores) + 1)
    long_task_size = max(short_task_size, LOAD_PER_HELD * long_entries // BLOCK_LOAD)
    n_short_tasks = -(-n_short // short_task_size)
    task_expr = f"IF(block < {n_short}, block DIV {short_task_size}, {n_short_tasks} + (block - {n_short}) DIV {long_task_size})"
    return (
        F.expr(task_expr).cast("int"),
        n_short_tasks + (n_blocks - 1 - n_short) // long_task_size + 1,
    )


def _sum_scores_by_block(
    visitors: DataFrame, lists: DataFrame, n: int, n_tasks: int
) -> DataFrame:
    list_keys = visitors.select(
        "*", F.posexplode("items").alias("place", "item_id")
    ).selectExpr(
        "task", f"IF(place < n_long, {EXCLUDED_MARKER}, block) AS block", "item_id"
    )
    array_cols = [
        "CAST(items AS array<long>) AS items",
        "CAST(values AS array<double>) AS values",
    ]
    lists = lists.selectExpr(
        "item_id",
        *(PACKED_COLUMNS if PACKED_COLUMNS[0] in lists.columns else array_cols),
    )
    # Lists are much smaller on disk than in memory, so hint a merge join to prevent a broadcast.
    replicated = join_skewed(lists.hint("merge"), list_keys.distinct(), "item_id")
    # Use empty arrays: Arrow's writer rescans a run of null arrays for every row appended to it.
    defaults = {
        name: F.array()
        for name in ("items", "values", "barred")
        if name not in lists.columns
    }
    return (
        visitors.drop("n_long")
        .unionByName(replicated.withColumns(defaults), allowMissingColumns=True)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("block", "item_id")
        .mapInArrow(
            partial(best_sums, n=n),
            "visitorid long, itemid long, score double, rank int",
        )
    )


def compute_shared_sums(
    seeds: DataFrame,
    lists: DataFrame,
    profiles: DataFrame,
    n: int,
    max_held: int = MAX_HELD,
    readers: DataFrame | None = None,
) -> SharedSums:
    """Compute each visitor's top ``n`` unseen items with their ``score`` and ``rank``.

    Each seed has its list's ``item_id`` and size (``entries``), a positive ``weight``, and its
    visitor's item count (``touched``). A list may span several rows of ``items`` and positive
    ``values``, optionally packed. Ties are broken by item id.

    Visitors are returned unresolved if their load is too large for a block, if their task might
    hold more than ``max_held`` entries, or if their long lists are too flat to search by their
    heads. Pass the result of :func:`materialize_visitor_seeds` as ``readers`` if it is available.
    """
    spark = seeds.sparkSession
    max_held = min(max_held, MAX_HELD)
    readers = (readers or materialize_visitor_seeds(seeds, n)).filter("n_lists > 0")
    long_lists = (
        readers.select(F.inline(F.slice("seeds", 1, "n_long")))
        .drop("weight")
        .distinct()
    )
    long_entries = long_lists.agg(F.sum("entries")).first()[0] or 0
    is_eligible = (F.col("load") <= max_group_rows(spark)) & (
        F.col("entries") <= max_held
    )
    if long_entries > max_held:
        is_eligible &= F.col("n_long") == 0

    loads = readers.filter(is_eligible).selectExpr(
        "sum(IF(n_long = 0, load, 0))", "sum(load)"
    )
    short_load, load = (total or 0 for total in loads.first())
    task_id, n_tasks = _assign_partitions(
        short_load, load, long_entries, spark.sparkContext.defaultParallelism
    )
    with releasing_shuffles(spark):
        visitors = _assign_blocks(readers.filter(is_eligible), profiles).withColumn(
            "task", task_id
        )
        visitors = materialize(visitors, "blocks")
    sum_scores = partial(_sum_scores_by_block, lists=lists, n=n, n_tasks=n_tasks)
    sums = materialize_in_waves(
        visitors, "task", sum_scores, "sums", load * BYTES_PER_LOAD
    )

    skipped_ids = sums.filter("itemid IS NULL").select("visitorid")
    unresolved_ids = materialize(
        readers.filter(~is_eligible).select("visitorid").union(skipped_ids), "unserved"
    )
    unresolved = join_skewed(readers, unresolved_ids, "visitorid", "left_semi")
    seeds = materialize(
        unresolved.select("visitorid", "touched", F.inline("seeds")), "seeds"
    )
    profiles = join_skewed(profiles, unresolved_ids, "visitorid", "left_semi")
    return SharedSums(sums.filter("itemid IS NOT NULL"), seeds, profiles)
