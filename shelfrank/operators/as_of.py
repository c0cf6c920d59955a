"""As-of joins and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import MAX_ABS_MS
from shelfrank.operators.groups import RUNNING_MAX, Groups, transform_by_group_size
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row its key's latest right-side ``value_col`` at or before its ``time_col``.

    ``right`` must have one value per key and time. The two sides are unioned and forward-filled
    rather than joined, so a key costs the sum of its row counts instead of their product.
    """
    right_record = F.struct(time_col, value_col).alias("_fact")
    timeline = left.unionByName(
        right.select(*keys, time_col, right_record), allowMissingColumns=True
    )
    is_left = F.col("_fact").isNull()

    def forward_fill(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_running(
            df, [time_col, is_left], F.col("_fact"), "_latest", RUNNING_MAX
        )

    filled = transform_by_group_size(
        materialize(timeline, "timeline"), keys, forward_fill
    )
    return filled.filter(is_left).select(
        *left.columns, F.col("_latest")[value_col].alias(value_col)
    )


def min_over_active_intervals(intervals: DataFrame) -> DataFrame:
    """Return the minimum active value, if any, as ``least`` at each interval endpoint ``time``.

    An interval's ``value`` is active over ``[start, end)``, in milliseconds. To avoid a range join,
    each interval emits the first and last aligned block it covers for every power-of-two block
    size, and each endpoint is equi-joined to the blocks that contain it.
    """
    intervals = materialize(intervals.select("start", "end", "value"), "spans")
    level = F.explode(F.sequence(F.lit(0), F.lit(MAX_ABS_MS.bit_length())))
    block_ranges = intervals.withColumn("level", level).selectExpr(
        "level",
        "value",
        "-shiftright(-start, level) AS low",
        "shiftright(end, level) - 1 AS high",
    )
    boundary_blocks = block_ranges.filter("low <= high").withColumn(
        "block", F.explode(F.array("low", "high"))
    )
    block_mins = boundary_blocks.groupBy("level", "block").agg(
        F.min("value").alias("value")
    )
    endpoints = intervals.select(
        F.explode(F.array("start", "end")).alias("time")
    ).distinct()
    lookups = endpoints.withColumn("level", level).withColumn(
        "block", F.expr("shiftright(time, level)")
    )
    matches = join_skewed(lookups, block_mins, ["level", "block"])
    return matches.groupBy("time").agg(F.min("value").alias("least"))
