"""Streaming bot detection based on each visitor's distinct item count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.operators.groups import top_n
from shelfrank.operators.signals import PAIR_KEYS, identified_signals
from shelfrank.shuffles import join_skewed
from shelfrank.sources.keyed import ReplacingTable
from shelfrank.sources.stored import StoredTable
from shelfrank.streaming.job import BatchwiseJob

OBSERVATIONS_SCHEMA = (
    "visitorid bigint, itemid bigint, received_at timestamp, place int"
)
ALERTS_SCHEMA = "visitorid bigint, flagged_at timestamp"


class RobotAlerts(BatchwiseJob):
    """Emits one alert per visitor, in the micro-batch where they exceed ``robot_guard`` items.

    State is limited to each visitor's first ``robot_guard + 1`` distinct items. Later events from
    flagged visitors are dropped without further processing.
    """

    def __init__(
        self, spark: SparkSession, output: str, robot_guard: int = DEFAULTS.robot_guard
    ):
        super().__init__(spark, output)
        self._limit = robot_guard + 1
        self._sightings = ReplacingTable(
            spark, f"{output}/sightings", OBSERVATIONS_SCHEMA, ["visitorid"]
        )
        self._alerts = StoredTable(
            spark, f"{output}/alerts", ALERTS_SCHEMA, ["visitorid"]
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return identified_signals(events).select(*PAIR_KEYS, "received_at")

    def apply(self, changes: DataFrame, label: str) -> None:
        flagged = self._alerts.read(only=changes.select("visitorid").distinct())
        unflagged = join_skewed(changes, flagged, "visitorid", "left_anti")
        stored_observations = self._sightings.read(
            only=unflagged.select("visitorid").distinct()
        )
        first_seen = (
            unflagged.unionByName(stored_observations.drop("place"))
            .groupBy(*PAIR_KEYS)
            .agg(F.min("received_at").alias("received_at"))
        )
        earliest_items = top_n(
            first_seen, ["visitorid"], ["received_at", "itemid"], self._limit, "place"
        )
        self._sightings.upsert(earliest_items, label)
        over_threshold = self._sightings.written_by(label).filter(
            F.col("place") == self._limit
        )
        self._alerts.append(
            over_threshold.withColumnRenamed("received_at", "flagged_at"), label
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
