"""Streaming sessionization, where late signals can extend or merge existing sessions.

Spark's ``session_window`` requires a watermark and would hold a session's distinct items in one
state row. Instead, signals are pre-aggregated into fixed periods as long as the inactivity gap.
Each period belongs to a single session, so sessionization runs over a visitor's periods, whose
number is bounded by the time range. All features can be merged from partial aggregates except the
distinct item count, which is recomputed from stored interactions only for sessions that a
micro-batch builds from multiple parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.config import PURCHASE
from shelfrank.functions.events import DAY_MS, MINUTE_MS, period_number
from shelfrank.operators.signals import PAIR_KEYS, identified_signals
from shelfrank.shuffles import join_skewed
from shelfrank.sources.keyed import ReplacingTable
from shelfrank.sources.scratch import materialize
from shelfrank.sources.stored import StoredTable
from shelfrank.streaming.job import BatchwiseJob

INTERACTIONS_SCHEMA = "visitorid bigint, period bigint, day bigint, itemid bigint"
SESSIONS_SCHEMA = (
    "visitorid bigint, start_ms bigint, end_ms bigint, signal_count bigint, item_count bigint, "
    "weight_sum double, has_purchase boolean"
)

# Aggregate function per feature, used for both individual signals and partial sessions.
FEATURE_AGGREGATES = {
    "start_ms": F.min,
    "end_ms": F.max,
    "signal_count": F.sum,
    "weight_sum": F.sum,
    "has_purchase": F.bool_or,
}


def _build_aggregations() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in FEATURE_AGGREGATES.items()]


class VisitorSessions(BatchwiseJob):
    """Maintains per-session features. Inactivity longer than ``gap_ms`` ends a session."""

    def __init__(self, spark: SparkSession, output: str, gap_ms: int = 30 * MINUTE_MS):
        super().__init__(spark, output)
        self._gap_ms = gap_ms
        self._touches = StoredTable(
            spark, f"{output}/touches", INTERACTIONS_SCHEMA, ["day", "visitorid"]
        )
        keys = ["visitorid", "start_ms"]
        self._sessions = ReplacingTable(
            spark, f"{output}/sessions", SESSIONS_SCHEMA, keys
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return identified_signals(events).select(
            *PAIR_KEYS,
            "timestamp_ms",
            F.col("interaction_weight").alias("weight_sum"),
            (F.col("event") == PURCHASE).alias("has_purchase"),
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        signals = changes.withColumn("period", self._period_of("timestamp_ms"))
        interactions = signals.select(*PAIR_KEYS, "period", self._day_of_period())
        self._touches.append(
            interactions.sortWithinPartitions("day", "visitorid", "period"), label
        )
        sessions = materialize(self._reached_visits(signals), "visits")
        superseded_keys = sessions.select(
            "visitorid", F.explode("stored_starts").alias("start_ms")
        )
        self._sessions.upsert(
            self._with_item_counts(sessions), label, clear=superseded_keys
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _period_of(self, time_column: str) -> Column:
        return period_number(F.col(time_column), self._gap_ms)

    def _day_of_period(self) -> Column:
        return period_number(F.col("period") * self._gap_ms, DAY_MS).alias("day")

    def _reached_visits(self, signals: DataFrame) -> DataFrame:
        """Merge new periods with stored sessions and return the sessions containing new signals.

        ``item_count`` is set only for sessions made of a single new period. ``stored_starts`` lists
        the start times of stored sessions that were merged into an earlier-starting session.
        """
        event_time = F.col("timestamp_ms")
        item_features = (
            signals.withColumns(
                {"start_ms": event_time, "end_ms": event_time, "signal_count": F.lit(1)}
            )
            .groupBy(*PAIR_KEYS, "period")
            .agg(*_build_aggregations())
        )
        periods = item_features.groupBy("visitorid", "period").agg(
            *_build_aggregations(), F.count("*").alias("items")
        )
        stored_sessions = self._sessions.read(
            only=signals.select("visitorid").distinct()
        )
        columns = ("visitorid", *FEATURE_AGGREGATES)
        intervals = periods.select(*columns, "items").union(
            stored_sessions.select(*columns, F.lit(None))
        )

        visitor_window = Window.partitionBy("visitorid").orderBy("start_ms")
        previous_end = F.max("end_ms").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = previous_end.isNull() | (
            F.col("start_ms") - previous_end > self._gap_ms
        )
        is_superseded = F.expr("items IS NULL AND start_ms != session_start")
        return (
            intervals.withColumn("opening", F.when(is_session_start, F.col("start_ms")))
            .withColumn("session_start", F.max("opening").over(visitor_window))
            .groupBy("visitorid", "session_start")
            .agg(
                *_build_aggregations(),
                F.when(F.count("*") == 1, F.max("items")).alias("item_count"),
                F.collect_list(F.when(is_superseded, F.col("start_ms"))).alias(
                    "stored_starts"
                ),
                F.count("items").alias("new_periods"),
            )
            .filter("new_periods > 0")
            .drop("session_start", "new_periods")
        )

    def _with_item_counts(self, sessions: DataFrame) -> DataFrame:
        """Fill in the distinct item count for sessions merged from multiple parts."""
        merged_sessions = sessions.filter("item_count IS NULL").drop("item_count")
        period_range = F.sequence(
            self._period_of("start_ms"), self._period_of("end_ms")
        )
        periods = merged_sessions.select(
            "visitorid", "start_ms", F.explode(period_range).alias("period")
        )
        # Collect the days as literals so that predicate pushdown can skip all other days.
        days = [
            row.day
            for row in periods.select(self._day_of_period()).distinct().collect()
        ]
        interactions = self._touches.read_around(merged_sessions.select("visitorid"))
        item_counts = (
            join_skewed(
                interactions.filter(F.col("day").isin(days)),
                periods,
                ["visitorid", "period"],
            )
            .groupBy("visitorid", "start_ms")
            .agg(F.count_distinct("itemid").alias("item_count"))
        )
        merged_with_counts = merged_sessions.join(
            item_counts, ["visitorid", "start_ms"]
        )
        return sessions.filter("item_count IS NOT NULL").unionByName(merged_with_counts)
