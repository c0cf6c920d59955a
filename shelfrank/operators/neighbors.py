"""Find the unseen items that co-occur most strongly with a visitor's seeds.

On large datasets, visitors share their seeds' neighbor lists as described in the ``shared_sums``
module. Visitors it does not handle fall back to summing the list heads, up to the read depths
planned by ``neighbor_lists``. Few items are then close enough to the top-n cutoff for an unread
entry to matter, and only those entries are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, Settings
from shelfrank.functions.adjacency import (
    CHUNK_SCHEMA,
    PACKED_COLUMNS,
    PACKED_CHUNK_SCHEMA,
    filter_requested_sets,
    build_visitor_item_sets,
    build_neighbor_chunks,
    pack_chunks,
    build_period_chunks,
    set_copies,
    sets_by_item,
    unpack_chunks,
    up_to_guard,
)
from shelfrank.functions.parcels import make_parcels, deserialize_rows
from shelfrank.operators.cooccurrence import EDGE, cumulative_item_sets, item_sets
from shelfrank.operators.groups import max_group_rows
from shelfrank.operators.neighbor_lists import CHUNK_ENTRIES, index_edges, plan_reads
from shelfrank.operators.profiles import top_profile_items
from shelfrank.operators.shared_sums import (
    compute_shared_sums,
    materialize_visitor_seeds,
)
from shelfrank.operators.vector_sums import Workload, top_sums
from shelfrank.session import run_concurrently
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize, materialize_partitions

# Up to this many tasks' worth of entries, a full scan is faster than building a read plan.
UNPLANNED_TASKS = 300
# Item sets per block when counting co-occurrences.
BLOCK_SETS = 10_000
# Pairs per block when collecting item sets.
BLOCK_PAIRS = 100_000
# Approximate task memory used by one item set, measured in plain rows.
SET_ROWS = 4


def _item_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(itemid) AS item_id").distinct()


def _find_hot_items(item_counts: DataFrame) -> tuple[int, DataFrame | None]:
    """Return the total pair count and the items with too many pairs for one task, if any."""
    item_counts = item_counts.selectExpr("bigint(itemid) AS item_id", "count")
    limit = max_group_rows(item_counts.sparkSession)
    n_pairs, max_count = (
        size or 0 for size in item_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_count <= limit:
        return n_pairs, None
    return n_pairs, materialize(item_counts.filter(F.col("count") > limit), "hot-items")


def _count_in_blocks(
    exploded_sets: DataFrame,
    n_pairs: int,
    requested_items: DataFrame | None,
    count_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    n_graphs: int = 1,
) -> DataFrame:
    """Shuffle item sets by member item, then count, rank and chunk each list in a single step.

    ``requested_items`` is unioned with the sets because a join would shuffle them a second time.
    When a task builds lists for several graphs, its share of sets is divided by ``n_graphs``.
    """
    if requested_items is not None:
        exploded_sets = exploded_sets.unionByName(
            requested_items, allowMissingColumns=True
        )
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_pairs // BLOCK_SETS + 1))
    blocks = repartition_for_fanout(
        exploded_sets.withColumn("block", block), "block", n_pairs * SET_ROWS * n_graphs
    )
    return blocks.groupBy("block").applyInArrow(count_fn, schema)


def _collect_sets_in_buckets(
    pairs: DataFrame, n_pairs: int, robot_guard: int
) -> DataFrame:
    """Collect the item sets that produce edges.

    Each batch keeps only enough of a bot's pairs to detect that it exceeds ``robot_guard``.
    """
    batch_rows = partial(
        make_parcels,
        key="visitorid",
        n_blocks=n_pairs // BLOCK_PAIRS + 1,
        prepare=partial(up_to_guard, robot_guard=robot_guard),
    )
    ids = pairs.selectExpr(
        "bigint(visitorid) AS visitorid", "bigint(itemid) AS itemid"
    ).dropna()
    batches = ids.mapInArrow(
        batch_rows, "block long, visitorid array<long>, itemid array<long>"
    )
    return (
        repartition_for_fanout(batches, "block", n_pairs * SET_ROWS)
        .groupBy("block")
        .applyInArrow(
            lambda block: build_visitor_item_sets(deserialize_rows(block), robot_guard),
            "items array<long>",
        )
    )


def _count_in_buckets(
    sets: DataFrame,
    n_pairs: int,
    requested_items: DataFrame | None,
    hot_items: DataFrame | None,
    count_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`_count_in_blocks`, but skip ``hot_items`` and shuffle far fewer rows."""
    # Safe to collect: hot items are few, since each exceeds the per-task group size limit.
    hot_ids = [] if hot_items is None else [row.item_id for row in hot_items.collect()]
    batch_rows = partial(
        make_parcels, key="item_id", n_blocks=n_pairs // BLOCK_SETS + 1
    )
    batch_schema = "block long, items array<binary>, item_id array<long>"
    batches = sets.mapInArrow(
        partial(batch_rows, prepare=partial(set_copies, but_for=hot_ids)), batch_schema
    )
    if requested_items is not None:
        requests = requested_items.dropna().selectExpr(
            "binary(NULL) AS items", "item_id"
        )
        batches = batches.union(requests.mapInArrow(batch_rows, batch_schema))
    blocks = repartition_for_fanout(batches, "block", n_pairs * SET_ROWS).groupBy(
        "block"
    )
    return blocks.applyInArrow(lambda block: count_fn(deserialize_rows(block)), schema)


def _build_hot_item_lists(
    sets: DataFrame,
    hot_items: DataFrame,
    requested_items: DataFrame | None,
    packed: bool,
) -> DataFrame:
    """Build the lists for ``hot_items``, aggregating by edge to spread each across the cluster."""
    if requested_items is not None:
        hot_items = materialize(
            hot_items.join(requested_items, "item_id", "left_semi"), "hot-items"
        )
    edges = (
        join_skewed(
            sets.withColumn("item_id", F.explode("items")),
            hot_items,
            "item_id",
            "left_semi",
        )
        .select("item_id", F.explode("items").alias("related_item_id"))
        .filter("item_id != related_item_id")
        .groupBy(*EDGE)
        .agg(F.count("*").alias("strength"))
    )
    lists = index_edges(edges, hot_items)
    return lists.mapInArrow(pack_chunks, PACKED_CHUNK_SCHEMA) if packed else lists


def index_neighbors(
    pairs: DataFrame,
    robot_guard: int = DEFAULTS.robot_guard,
    only: DataFrame | None = None,
    item_counts: DataFrame | None = None,
    may_pack: bool = False,
) -> DataFrame:
    """Build the item graph from distinct pairs, in the :func:`index_edges` format.

    ``only`` restricts the output to the lists of the items in that DataFrame. Pass the ``count`` of
    pairs per ``itemid`` as ``item_counts`` if it is known. ``may_pack`` lets a large graph store
    its entries as byte strings, which this module's searches read much faster than arrays.
    """
    requested_items = None if only is None else _item_ids(only)
    n_pairs, hot_items = _find_hot_items(item_counts or pairs.groupBy("itemid").count())
    is_large = n_pairs > max_group_rows(pairs.sparkSession)
    packed = may_pack and is_large

    def count_neighbors(block: pa.Table) -> pa.Table:
        return build_neighbor_chunks(
            filter_requested_sets(block) if has_filter else block, CHUNK_ENTRIES, packed
        )

    has_filter = requested_items is not None
    schema = PACKED_CHUNK_SCHEMA if packed else CHUNK_SCHEMA
    if not is_large:
        sets = item_sets(pairs, robot_guard).filter(
            F.size("items").between(2, robot_guard)
        )
        sets = sets.selectExpr("CAST(items AS array<bigint>) AS items")
        exploded_sets = sets.withColumn("item_id", F.explode("items"))
        return _count_in_blocks(
            exploded_sets, n_pairs, requested_items, count_neighbors, schema
        )
    sets = _collect_sets_in_buckets(pairs, n_pairs, robot_guard)
    if hot_items is not None:
        sets = materialize(sets, "item-sets")
    regular_lists = _count_in_buckets(
        sets, n_pairs, requested_items, hot_items, count_neighbors, schema
    )
    return (
        regular_lists
        if hot_items is None
        else regular_lists.unionByName(
            _build_hot_item_lists(sets, hot_items, requested_items, packed)
        )
    )


def index_periods(
    pairs: DataFrame,
    robot_guard: int,
    only: Sequence[DataFrame],
    item_counts: DataFrame,
) -> list[DataFrame]:
    """Build and materialize the item graph as of the end of each zero-based ``period``.

    Each graph matches :func:`index_neighbors` applied to the cumulative pairs and that period's
    DataFrame in ``only``, and is packed if large. The item sets are shuffled once for all periods.
    """
    spark, n_periods = pairs.sparkSession, len(only)
    sets = cumulative_item_sets(pairs, robot_guard, n_periods)
    sets = sets.filter("size(items) > 1 AND array_min(since) < until")
    requested_items = [_item_ids(df) for df in only]
    requests = (
        df.withColumn("period", F.lit(period))
        for period, df in enumerate(requested_items)
    )
    n_pairs, hot_items = _find_hot_items(item_counts)
    packed = n_pairs > max_group_rows(spark)

    if hot_items is not None:
        sets = materialize(sets, "item-sets")
    exploded_sets = sets.mapInArrow(
        sets_by_item, "items binary, since binary, until int, item_id long"
    )
    lists = _count_in_blocks(
        (
            exploded_sets
            if hot_items is None
            else join_skewed(exploded_sets, hot_items, "item_id", "left_anti")
        ),
        n_pairs,
        reduce(DataFrame.union, requests),
        lambda block: build_period_chunks(block, n_periods, CHUNK_ENTRIES, packed),
        f"{PACKED_CHUNK_SCHEMA if packed else CHUNK_SCHEMA}, period int",
        n_periods,
    )
    by_period = materialize_partitions(lists, "period", n_periods, "neighbors")

    def build_graph(period: int) -> DataFrame:
        regular_lists = by_period[period]
        if hot_items is None:
            return regular_lists
        cumulative_sets = sets.filter(F.col("until") > period).selectExpr(
            f"filter(items, (item, place) -> since[place] <= {period}) AS items"
        )
        hot_lists = materialize(
            _build_hot_item_lists(
                cumulative_sets, hot_items, requested_items[period], packed
            ),
            "hot-lists",
        )
        return regular_lists.unionByName(hot_lists)

    return run_concurrently(
        spark, *(partial(build_graph, period) for period in range(n_periods))
    )


def select_seeds(profiles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select each visitor's top profile items as seeds for the neighbor search."""
    return top_profile_items(profiles, settings.seed_count).selectExpr(
        "visitorid", "itemid AS item_id", "touched"
    )


def _search_neighbors(
    profiles: DataFrame,
    index: DataFrame,
    settings: Settings,
    quality: float,
    written: bool = False,
) -> DataFrame:
    n = settings.n_per_source
    full_scan_limit = UNPLANNED_TASKS * max_group_rows(profiles.sparkSession)
    is_packed = PACKED_COLUMNS[0] in index.columns

    def unpack_index(seeds: DataFrame) -> DataFrame:
        if not is_packed:
            return index
        seed_lists = join_skewed(
            index, seeds.select("item_id").distinct(), "item_id", "left_semi"
        )
        return materialize(seed_lists.mapInArrow(unpack_chunks, CHUNK_SCHEMA), "lists")

    def scan_full(
        seeds: DataFrame, profiles: DataFrame, workload: Workload
    ) -> DataFrame:
        return top_sums(
            seeds.join(unpack_index(seeds), "item_id"), profiles, n, workload
        )

    def scan_pruned(seeds: DataFrame, profiles: DataFrame) -> DataFrame:
        plan = plan_reads(seeds.drop("entries", "weight"), unpack_index(seeds), n)
        return plan.top(profiles, n, quality)

    def maybe_materialize(df: DataFrame) -> DataFrame:
        return materialize(df, "related") if written else df

    degrees = index.groupBy("item_id").agg(F.sum("entries").alias("entries"))
    seeds = select_seeds(profiles, settings).withColumn("weight", F.lit(1.0))
    seeds_with_degree = join_skewed(seeds, degrees, "item_id", "left")
    visitor_seeds = materialize_visitor_seeds(seeds_with_degree, n)
    if (
        not is_packed
        and (workload := Workload.of_readers(visitor_seeds)).entries <= full_scan_limit
    ):
        return maybe_materialize(
            scan_full(seeds, profiles, workload)
            if quality == 1
            else scan_pruned(seeds, profiles)
        )

    results, *fallback = compute_shared_sums(
        seeds_with_degree,
        index,
        profiles,
        n,
        max_held=full_scan_limit,
        readers=visitor_seeds,
    )
    workload = Workload.measure(fallback[0])
    if not workload.entries:
        return results
    return results.union(
        maybe_materialize(
            scan_full(*fallback, workload)
            if workload.entries <= full_scan_limit
            else scan_pruned(*fallback)
        )
    )


def strongest_related(
    profiles: DataFrame,
    index: DataFrame,
    settings: Settings = DEFAULTS,
    written: bool = False,
) -> DataFrame:
    """Return each visitor's top unseen items by strength, summed over their seeds.

    The result has ``n_per_source`` items per visitor, with ``score`` and ``rank``. Ties are broken
    by item id. Both inputs are read several times and should be materialized. Set ``written`` to
    materialize the result if it will also be reused.
    """
    return _search_neighbors(profiles, index, settings, quality=1.0, written=written)


def nearly_strongest_related(
    profiles: DataFrame,
    index: DataFrame,
    settings: Settings = DEFAULTS,
    quality: float = 0.95,
) -> DataFrame:
    """Approximate :func:`strongest_related` with a guaranteed fraction of the optimal total score.

    For every visitor, the true scores of the returned items sum to at least ``quality`` times
    those of the exact result. When the list heads alone guarantee this, lookups are skipped and
    the returned scores may be underestimates.
    """
    return _search_neighbors(profiles, index, settings, quality)
