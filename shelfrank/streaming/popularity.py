"""Streaming top-N item popularity over sliding windows of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.functions.events import utc_date
from shelfrank.operators.groups import top_n
from shelfrank.operators.signals import to_signals
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.keyed import MergingTable, ReplacingTable
from shelfrank.sources.scratch import materialize
from shelfrank.streaming.job import BatchwiseJob

SCHEMA = "window_start date, itemid bigint, weight_sum double, popularity_rank int"
DAILY_SCHEMA = "day date, itemid bigint, weight double"


class WindowPopularity(BatchwiseJob):
    """Maintains the top ``n`` items per sliding window, updating them when late events arrive.

    A window starts at each UTC midnight. Weights only increase, so a window's new top ``n`` is a
    subset of its previous top ``n`` plus the items that just changed. Totals come from a table of
    daily weights, which stores one row where streaming state would need one per overlapping window.
    The number of days and windows is bounded by the date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: int = 7,
        n: int = DEFAULTS.n_per_source,
    ):
        super().__init__(spark, output)
        self._days = days
        self._n = n
        self._tops = ReplacingTable(
            spark, f"{output}/windows", SCHEMA, ["window_start"]
        )
        self._daily = MergingTable(
            spark, f"{output}/days", DAILY_SCHEMA, ["day", "itemid"], {"weight": F.sum}
        )

    def changes(self, events: DataFrame) -> DataFrame:
        day = utc_date(F.col("timestamp_ms"))
        weight = F.col("interaction_weight")
        signals = to_signals(events).dropna(subset="itemid")
        return signals.select(day.alias("day"), "itemid", weight.alias("weight"))

    def apply(self, changes: DataFrame, label: str) -> None:
        self._daily.upsert(changes, label)
        windows = (
            changes.select("day").distinct().select(self._each_window()).distinct()
        )
        windows = materialize(windows, "windows")
        previous_top_items = self._tops.read(only=windows)
        candidates = (
            self._top(self._sums(windows, changes.select("itemid").distinct()))
            .unionByName(previous_top_items)
            .groupBy("window_start", "itemid")
            .agg(F.max("weight_sum").alias("weight_sum"))
        )
        self._tops.upsert(self._top(candidates), label)

    def result(self) -> DataFrame:
        return self._tops.read()

    def _each_window(self) -> Column:
        window_starts = F.array(
            *(F.date_sub("day", offset) for offset in range(self._days))
        )
        return F.explode(window_starts).alias("window_start")

    def _sums(self, windows: DataFrame, items: DataFrame) -> DataFrame:
        """Sum item weights per window. Days are exploded into windows only after the shuffle."""
        window_days = F.array(
            *(F.date_add("window_start", offset) for offset in range(self._days))
        )
        daily_weights = self._daily.read(
            only=windows.select(F.explode(window_days).alias("day")).distinct()
        )
        return (
            repartition_for_fanout(
                join_skewed(daily_weights, items, "itemid", "left_semi"), "itemid"
            )
            .select(self._each_window(), "itemid", "weight")
            .join(F.broadcast(windows), "window_start", "left_semi")
            .groupBy("window_start", "itemid")
            .agg(F.sum("weight").alias("weight_sum"))
        )

    def _top(self, weight_sums: DataFrame) -> DataFrame:
        order_by = [F.desc("weight_sum"), "itemid"]
        return top_n(
            weight_sums, ["window_start"], order_by, self._n, "popularity_rank"
        )
