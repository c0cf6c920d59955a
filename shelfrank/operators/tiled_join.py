"""Many-to-many join for tables that may both be heavily skewed on the join key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.groups import max_group_rows
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, returning each matching pair of rows as structs ``a`` and ``b``.

    Adaptive query execution splits a skewed join by input size, so it misses keys with small input
    but large output. Here each side's rows for a key are hashed into blocks, and every pair of
    blocks is a tile with its own join key. Both inputs should be materialized.
    """
    block_rows = math.isqrt(max_group_rows(left.sparkSession))
    counts = (
        left.groupBy(key)
        .count()
        .join(right.groupBy(key).count(), key)
        .toDF(key, "a", "b")
    )
    counts = materialize(counts, "tile-sizes")
    n_pairs = int(
        counts.agg(F.sum(F.col("a").cast("double") * F.col("b"))).first()[0] or 0
    )
    block_counts = counts.select(
        key,
        *(F.ceil(F.col(side) / block_rows).alias(f"{side}_blocks") for side in "ab"),
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = join_skewed(
            df.select(key, F.struct("*").alias(side)), block_counts, key
        )
        salted = salted.withColumn(
            f"{side}_block", F.pmod(F.xxhash64(side), f"{side}_blocks")
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        tile = F.concat_ws(" ", key, "a_block", "b_block").alias("tile")
        replicated = salted.withColumn(f"{other_side}_block", other_block_ids).select(
            tile, side
        )
        return repartition_for_fanout(replicated, "tile", n_pairs)

    return (
        assign_tiles(left, "a", "b")
        .join(assign_tiles(right, "b", "a"), "tile")
        .drop("tile")
    )
