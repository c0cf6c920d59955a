"""Adaptive query execution (AQE) workarounds for skewed join keys and row fan-out."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000
MAX_PARTITIONS = 200_000
# Maximum number of 64-bit words in the Bloom filter, limiting its broadcast to a few megabytes.
BLOOM_FILTER_WORDS = 1 << 17


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` with a lookup table that has few rows per join key.

    AQE broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed partitions
    across tasks. It won't split them if the join inherits its partitioning from an aggregate or a
    downstream step reuses it. Wrapping the join keys in an identity expression prevents both cases.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: F.greatest(key, key) for key in join_keys}
    return df.join(lookup_df.withColumns(identity_exprs), join_keys, how).withColumns(
        identity_exprs
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Each key sets one bit in a Bloom filter of bounded size. Matching rows are always kept; a
    saturated filter only produces more false positives.
    """
    key_hash = F.xxhash64(F.col(key).try_cast("long"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an exploded DataFrame is not broadcast in its next join.

    Spark estimates its size from the source file, regardless of how many rows the explode produces.
    """
    return df.hint("merge")


def repartition_for_fanout(
    df: DataFrame, key: str, expected_rows: int | None = None
) -> DataFrame:
    """Repartition by ``key`` before a fan-out step that produces ``expected_rows``, if known.

    AQE would coalesce the partitions based on their small input size, so the count is set
    explicitly. It is derived from ``expected_rows``, or else the session's shuffle partition
    setting, and rounded up to a multiple of the core count.
    """
    spark = df.sparkSession
    if expected_rows is None:
        target_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        target_partitions = min(expected_rows // ROWS_PER_TASK + 1, MAX_PARTITIONS)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(target_partitions / num_cores) * num_cores, key)
