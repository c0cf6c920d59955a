"""Bloom filter joins that avoid shuffling most documents when only a few of them match.

The smaller side is often still too large to broadcast. A Bloom filter of its join keys has a
bounded size and identifies rows that definitely have no match during the scan. A saturated filter
only increases the false positive rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import helper_name
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

# Maximum filter size in 64-bit words. Rejects most non-matching rows at up to ten keys per word.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def _word(hash_col: str, n_words: int) -> Column:
    return F.pmod(F.shiftright(hash_col, 6 * BITS_PER_KEY), F.lit(n_words))


def _bits(hash_col: str) -> Column:
    positions = (
        f"int(shiftright({hash_col}, {6 * bit}) & 63)" for bit in range(BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def with_membership(
    df: DataFrame,
    members: DataFrame,
    keys: list[str],
    flag_col: str,
    n_words: int = FILTER_WORDS,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if no ``members`` row has the same ``keys``."""
    hash_col, word_col, bits_col = map(helper_name, ("hashed", "word", "bits"))
    cast_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    bloom_filter = members.select(F.xxhash64(*cast_keys).alias(hash_col)).groupBy(
        _word(hash_col, n_words).alias(word_col)
    )
    bloom_filter = materialize(
        bloom_filter.agg(F.bit_or(_bits(hash_col)).alias(bits_col)), "filter"
    )
    probed = df.withColumn(hash_col, F.xxhash64(*keys)).join(
        F.broadcast(bloom_filter), _word(hash_col, n_words) == F.col(word_col), "left"
    )
    all_bits_set = (
        F.col(bits_col).bitwiseAND(_bits(hash_col)).eqNullSafe(_bits(hash_col))
    )
    return probed.withColumn(flag_col, all_bits_set).drop(hash_col, word_col, bits_col)


def bloom_semi_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``members``, plus false positives, without shuffling ``df``."""
    flag_col = helper_name("may_match")
    return with_membership(df, members, [key], flag_col).filter(flag_col).drop(flag_col)


def join_sparse(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, scanning ``left`` twice and shuffling only its likely matches."""
    flag_col = helper_name("may_match")
    probed = with_membership(left, right, [key], flag_col)
    joined = join_skewed(probed.filter(flag_col), right, key, "left")
    return joined.unionByName(
        probed.filter(~F.col(flag_col)), allowMissingColumns=True
    ).drop(flag_col)
