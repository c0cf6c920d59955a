"""Sum sparse item vectors per visitor and keep the top items they have not interacted with.

Vectors are shuffled as arrays and summed inside tasks, one block of visitors at a time. Exploding
the same entries into rows for a grouped sum takes nearly twice as long.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_sort_key
from shelfrank.functions.sparse import compute_top_sums
from shelfrank.operators.groups import max_group_rows, top_n
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize

# Entries summed per block: large enough to amortize call overhead, small enough to stay in cache.
BLOCK_ENTRIES = 50_000


class Workload(NamedTuple):
    """The total number of ``entries``, and the ``load`` of each visitor too large for one task."""

    entries: int
    heavy: DataFrame | None

    @classmethod
    def measure(cls, seeds: DataFrame) -> Workload:
        """Compute the workload from the seeds' vector ``entries`` and ``touched`` item counts."""
        totals = F.sum("entries").alias("entries"), F.max("touched").alias("touched")
        return cls.of_readers(seeds.groupBy("visitorid").agg(*totals))

    @classmethod
    def of_readers(cls, visitor_totals: DataFrame) -> Workload:
        """Compute the workload like :meth:`measure`, from one pre-aggregated row per visitor."""
        loads = visitor_totals.selectExpr(
            "visitorid", "nvl(entries, 0) + touched AS load"
        )
        limit = max_group_rows(visitor_totals.sparkSession)
        # Sum as double: visitor count times degree can overflow a 64-bit integer.
        load_stats = loads.agg(F.sum(F.col("load").cast("double")), F.max("load"))
        total, max_load = (value or 0 for value in load_stats.first())
        return cls(
            int(total),
            loads.filter(F.col("load") > limit) if max_load > limit else None,
        )


def sum_vectors(
    vectors: DataFrame,
    seen_items: DataFrame,
    n: int,
    workload: Workload,
    quality: float = 1.0,
) -> DataFrame:
    """Sum each visitor's vectors and keep the unseen items that may rank in their top ``n``.

    See :func:`compute_top_sums` for the input and output columns. Heavy visitors are sharded by
    item, with ``lane`` numbering the shards from 1; lane 0 marks an unsharded visitor.
    """
    exclusions = seen_items.selectExpr(
        "visitorid",
        "array(itemid) AS items",
        "array(1) AS values",
        "double('-inf') AS weight",
        "0 AS slack",
        "0 AS total_slack",
    )
    rows = (
        vectors.select(*exclusions.columns)
        .union(exclusions)
        .withColumn("lane", F.lit(0))
    )
    if workload.heavy is not None:
        rows = _split_heavy_visitors(
            rows, materialize(workload.heavy, "heavy-visitors")
        )
    block = F.pmod(
        F.xxhash64("visitorid", "lane"), F.lit(workload.entries // BLOCK_ENTRIES + 1)
    )
    blocks = repartition_for_fanout(
        rows.withColumn("block", block), "block", workload.entries
    ).groupBy("block")
    return blocks.applyInArrow(
        lambda table: compute_top_sums(table, n, quality),
        "visitorid bigint, itemid bigint, score double, is_open boolean, rank int",
    )


def _split_heavy_visitors(vectors: DataFrame, heavy_visitors: DataFrame) -> DataFrame:
    num_shards = F.ceil(F.col("load") / max_group_rows(vectors.sparkSession))

    def build_chunk(shard: Column, items: Column, values: Column) -> Column:
        return F.struct(
            shard.alias("lane"), items.alias("items"), values.alias("values")
        )

    def assign_shard(item: Column, value: Column) -> Column:
        return build_chunk(
            1 + F.pmod(F.xxhash64(item), num_shards), F.array(item), F.array(value)
        )

    unsharded = F.array(build_chunk(F.lit(0), F.col("items"), F.col("values")))
    chunks = F.when(num_shards.isNull(), unsharded).otherwise(
        F.zip_with("items", "values", assign_shard)
    )
    return vectors.join(heavy_visitors, "visitorid", "left").select(
        "visitorid", "weight", "slack", "total_slack", F.inline(chunks)
    )


def finalize_ranks(
    sums: DataFrame, n: int, final_scores: DataFrame | None = None
) -> DataFrame:
    """Rank the items of visitors who are still unranked in the materialized ``sums``.

    ``final_scores`` holds the final ``score`` of every partial (``is_open``) sum, if there are any.
    """
    ranked = sums.filter("rank IS NOT NULL").select(*PAIR_KEYS, "score", "rank")
    unranked = sums.filter("rank IS NULL AND NOT is_open").select(*PAIR_KEYS, "score")
    if final_scores is not None:
        unranked = unranked.unionByName(final_scores)
    order = [score_sort_key(F.col("score")).desc(), "itemid"]
    return ranked.union(top_n(unranked, ["visitorid"], order, n, "rank"))


def top_sums(
    vectors: DataFrame, seen_items: DataFrame, n: int, workload: Workload
) -> DataFrame:
    """Return each visitor's top ``n`` unseen items with ``score`` and ``rank``, from full vectors."""
    full_vectors = vectors.withColumns({"slack": F.lit(0), "total_slack": F.lit(0)})
    sums = sum_vectors(full_vectors, seen_items, n, workload)
    return (
        sums.drop("is_open")
        if workload.heavy is None
        else finalize_ranks(materialize(sums, "sums"), n)
    )
