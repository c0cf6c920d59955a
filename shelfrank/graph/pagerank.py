"""Weighted PageRank on a symmetric graph.

Symmetry allows Chebyshev acceleration, which halves the iteration count of plain power iteration.
It also gives a convergence criterion with a guaranteed error bound. With ranks scaled to a mean of
1, let ``steady`` be an item's undamped rank, i.e. its share of the total edge strength. If no rank
changes by more than ``e * (1 - damping) * (1 + steady)`` in an iteration, every rank is within
``e * (rank + steady)`` of its limit.

Items are hash-partitioned into slices. Edges are partitioned once by source slice and persisted on
executor disks. Each iteration joins a slice's ranks to its edges and sums the contributions per
target, so the edges are never reshuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import rank_flows
from shelfrank.graph.edges import SOURCE, TARGET
from shelfrank.sources.scratch import IterationScratch, materialize

# Limits on the average number of items per slice and links per cell (a pair of slices).
# A task holds one slice or one cell in memory.
SLICE_ITEMS = 2_000_000
CELL_LINKS = 6_000_000
# Number of edges aggregated per batch.
ROW_EDGES = 1_000_000
# Use several partitions per slice so that few slices hash to the same partition.
PARTITIONS_PER_SLICE = 4


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the over-relaxation factor for each iteration that gives optimal convergence."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _slice_id(item_col: str, n_slices: int) -> Column:
    return F.pmod(F.xxhash64(item_col), F.lit(n_slices)).cast("int")


def _cells(links: DataFrame, slices: DataFrame, n_slices: int) -> DataFrame:
    """Pack edges into rows per pair of slices, encoding each item as its index in its slice."""
    source_slice, target_slice = (
        _slice_id(endpoint, n_slices) for endpoint in (SOURCE, TARGET)
    )
    cell_links = links.select(
        (
            F.least(source_slice, target_slice) * n_slices
            + F.greatest(source_slice, target_slice)
        ).alias("cell"),
        F.when(source_slice <= target_slice, F.col(SOURCE))
        .otherwise(F.col(TARGET))
        .alias("low_item"),
        F.when(source_slice <= target_slice, F.col(TARGET))
        .otherwise(F.col(SOURCE))
        .alias("high_item"),
        "strength",
    )
    cell_items = slices.selectExpr(
        "*", f"explode(sequence(0, {n_slices - 1})) AS other"
    ).selectExpr(
        f"least(slice, other) * {n_slices} + greatest(slice, other) AS cell",
        "slice",
        "items",
    )
    cell_links, cell_items = (
        df.repartition(n_slices * PARTITIONS_PER_SLICE, "cell").groupBy("cell")
        for df in (cell_links, cell_items)
    )
    pack = partial(rank_flows.pack_cells, row_edges=ROW_EDGES)
    return cell_links.cogroup(cell_items).applyInArrow(
        lambda edges, items: pack(edges, items), rank_flows.CELL_SCHEMA
    )


def _repartition_by_slice(df: DataFrame, n_slices: int) -> DataFrame:
    return df.repartition(n_slices * PARTITIONS_PER_SLICE, "slice")


def _one_pass(
    cells: DataFrame, state: DataFrame, n_slices: int, **parameters: float
) -> DataFrame:
    """Run one iteration and return each slice's new state; see :func:`rank_flows.next_ranks`."""
    ranks = _repartition_by_slice(
        state.select("slice", "rank", "total"), n_slices
    ).hint("shuffle_hash")
    contributions = cells.join(ranks, "slice", "left").mapInArrow(
        rank_flows.sum_flows, rank_flows.FLOW_SCHEMA
    )
    grouped_state, contributions = (
        _repartition_by_slice(df, n_slices).groupBy("slice")
        for df in (state.select("slice", "total", "rank", "earlier"), contributions)
    )
    update = partial(rank_flows.next_ranks, **parameters)
    return grouped_state.cogroup(contributions).applyInArrow(
        lambda slice_state, sums: update(slice_state, sums), rank_flows.ITERATION_SCHEMA
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each item's ``centrality`` within a relative ``tolerance``. The values sum to 1."""
    spark = edges.sparkSession
    links = edges.filter(F.col(SOURCE) <= F.col(TARGET)).select(
        F.col(SOURCE).cast("long"),
        F.col(TARGET).cast("long"),
        F.col("strength").cast("double"),
    )
    links = materialize(links, "links")
    endpoints = links.withColumn(
        "itemid", F.explode(F.array_distinct(F.array(SOURCE, TARGET)))
    )
    totals = materialize(
        endpoints.groupBy("itemid").agg(F.sum("strength").alias("total")), "totals"
    )
    n_items, mean_total = totals.agg(F.count("*"), F.avg("total")).first()
    if not n_items:
        return totals.withColumnRenamed("total", "centrality")

    min_slices = (
        max(n_items // SLICE_ITEMS, math.isqrt(2 * links.count() // CELL_LINKS)) + 1
    )
    n_slices = max(min_slices, spark.sparkContext.defaultParallelism)
    parameters = {"mean_total": mean_total, "damping": damping}
    init_ranks = partial(rank_flows.first_ranks, **parameters)
    totals_by_slice = totals.withColumn("slice", _slice_id("itemid", n_slices)).groupBy(
        "slice"
    )
    slices = materialize(
        totals_by_slice.applyInArrow(
            lambda group: init_ranks(group), rank_flows.SLICE_SCHEMA
        ),
        "slices",
    )

    # If an executor is lost, its cached cells are recomputed from the materialized links.
    cells = _repartition_by_slice(_cells(links, slices, n_slices), n_slices).persist(
        StorageLevel.DISK_ONLY
    )
    state, scratch = slices, IterationScratch(spark)
    try:
        # The planner only knows a cached DataFrame's partitioning once it has been computed.
        cells.count()
        for weight in _chebyshev_weights(damping):
            with scratch.next_pass():
                state = _one_pass(cells, state, n_slices, stride=weight, **parameters)
                state = materialize(state, "ranks")
            error, mass = state.selectExpr(
                "max(movement) * (1 + max(ratio))", "sum(mass)"
            ).first()
            if math.isnan(error):
                raise ValueError(
                    "The strengths of an item must add up to a positive number"
                )
            if error <= tolerance:
                break
    finally:
        cells.unpersist()
    final_state = slices.select("slice", "items").join(
        state.hint("shuffle_hash"), "slice"
    )
    return final_state.select("items", "update").mapInArrow(
        partial(rank_flows.centralities, mass=mass), "itemid long, centrality double"
    )
