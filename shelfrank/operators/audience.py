"""Item similarity by audience overlap, without enumerating every pair that shares a visitor.

This is a set-similarity join with prefix filtering (Xiao et al., 2008). Each audience is sorted
from its least to its most active visitor. Two audiences with enough overlap must share a visitor
in their prefixes, so only the prefixes are joined. Bots that interact with everything sort last
and rarely generate candidate pairs. When they do, a tiled join spreads the pairs across many
tasks. Unlike hashing, the filter has no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cooccurrence import EDGE
from shelfrank.operators.groups import Groups, transform_by_group_size
from shelfrank.operators.signals import distinct_pairs
from shelfrank.operators.tiled_join import join_in_tiles
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _min_overlap(fraction: Fraction, size: Column) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _ordered_audiences(signals: DataFrame, min_audience: int) -> DataFrame:
    """Return each eligible item's visitors, with their rank (``place``) and audience ``size``."""
    pairs = materialize(distinct_pairs(signals), "pairs")
    activity = pairs.groupBy("visitorid").agg(F.count("*").alias("touched"))

    def rank_visitors(df: DataFrame, groups: Groups) -> DataFrame:
        with_size = groups.with_aggregates(df, {"size": F.count("*")})
        eligible = with_size.filter(F.col("size") >= min_audience)
        return groups.with_rank(eligible, ["touched", "visitorid"], "place")

    sizes = pairs.groupBy("itemid").count()
    ranked = transform_by_group_size(
        join_skewed(pairs, activity, "visitorid"), ["itemid"], rank_visitors, sizes
    )
    # Single-item visitors count towards rank and size but can't contribute to an overlap.
    return materialize(ranked.filter(F.col("touched") > 1).drop("touched"), "audiences")


def find_similar_items(
    signals: DataFrame, min_jaccard: float, min_audience: int
) -> DataFrame:
    """Return item pairs, lower id first, whose audience similarity is at least ``min_jaccard``."""
    threshold = Fraction(str(min_jaccard))
    audiences = _ordered_audiences(signals, min_audience)

    def required_overlap(size: Column, other_size: Column) -> Column:
        return _min_overlap(threshold / (1 + threshold), size + other_size)

    def select_prefixes(min_overlap: Column) -> DataFrame:
        with_suffix = audiences.withColumn("suffix", min_overlap - 1)
        return with_suffix.filter(F.col("place") <= F.col("size") - F.col("suffix"))

    size = F.col("size")
    min_other_size = F.greatest(_min_overlap(threshold, size), F.lit(min_audience))
    smaller_prefixes = select_prefixes(required_overlap(size, size))
    larger_prefixes = select_prefixes(required_overlap(size, min_other_size))
    # Shared visitors missed by the prefix join sort after all matched ones, within one suffix.
    max_remaining_overlap = F.least(
        F.expr("a.size - a.place"),
        F.expr("b.size - b.place"),
        F.greatest("a.suffix", "b.suffix"),
    )
    candidates = (
        join_in_tiles(smaller_prefixes, larger_prefixes, "visitorid")
        .filter(F.array("a.size", "a.itemid") < F.array("b.size", "b.itemid"))
        .filter(F.col("a.size") >= _min_overlap(threshold, F.col("b.size")))
        .groupBy(
            F.col("a.itemid").alias("smaller"),
            F.col("b.itemid").alias("larger"),
            F.expr("a.size + b.size").alias("sizes"),
        )
        .agg((F.count("*") + F.min(max_remaining_overlap)).alias("at_most"))
        .withColumn("needed", required_overlap(F.col("sizes"), F.lit(0)))
        .filter(F.col("at_most") >= F.col("needed"))
    )
    overlap = F.col("count")
    return (
        candidates.join(
            audiences.selectExpr("itemid AS smaller", "visitorid"), "smaller"
        )
        .join(
            audiences.selectExpr("itemid AS larger", "visitorid"),
            ["larger", "visitorid"],
        )
        .groupBy("smaller", "larger", "sizes", "needed")
        .count()
        .filter(overlap >= F.col("needed"))
        .select(
            F.least("smaller", "larger").alias(EDGE[0]),
            F.greatest("smaller", "larger").alias(EDGE[1]),
            overlap.alias("shared_visitors"),
            (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
        )
    )
