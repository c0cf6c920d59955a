"""Streaming jobs for purchase attribution and cart conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import CART, DEFAULTS, PURCHASE
from shelfrank.functions.events import DAY_MS
from shelfrank.operators.as_of import join_as_of
from shelfrank.operators.attribution import YIELD_TOTALS, Attribution, select_purchases
from shelfrank.operators.signals import PAIR_KEYS, identified_signals
from shelfrank.sources.keyed import MergingTable, ReplacingTable
from shelfrank.sources.stored import StoredTable
from shelfrank.streaming.job import BatchwiseJob

YIELD_SCHEMA = (
    "ranker string, purchase_date date, purchase_count bigint, hit_count bigint, "
    "margin_yield double, position_weighted_yield double"
)
PURCHASES_SCHEMA = "visitorid bigint, itemid bigint, purchase_ms bigint"
CARTS_SCHEMA = "visitorid bigint, itemid bigint, cart_ms bigint, purchase_ms bigint"


class ListYield(BatchwiseJob):
    """Aggregates purchases, hits and yield per ranker and day, for visitors with that ranker's list.

    A purchase counts only once the recommendation list is complete. A hit is attributed to the
    item's first position in the top ``k``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lists: DataFrame,
        catalog: DataFrame | None,
        k: int = DEFAULTS.top_k,
    ):
        super().__init__(spark, output)
        self._attribution = Attribution(lists, catalog, k)
        keys = ["ranker", "purchase_date"]
        aggregations = dict.fromkeys(YIELD_TOTALS, F.sum)
        self._days = MergingTable(
            spark, f"{output}/yield", YIELD_SCHEMA, keys, aggregations
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return select_purchases(events)

    def apply(self, changes: DataFrame, label: str) -> None:
        self._days.upsert(self._attribution.credit(changes), label)

    def result(self) -> DataFrame:
        return self._days.read()


class CartConversion(BatchwiseJob):
    """Matches each add-to-cart event to the visitor's next purchase of the item within a time limit.

    Events can arrive out of order, so both carts and purchases are stored. Each micro-batch
    recomputes the matches for the visitor-item pairs it contains.
    """

    def __init__(
        self, spark: SparkSession, output: str, conversion_window_ms: int = DAY_MS
    ):
        super().__init__(spark, output)
        self._within_ms = conversion_window_ms
        self._purchases = StoredTable(
            spark, f"{output}/purchases", PURCHASES_SCHEMA, PAIR_KEYS
        )
        self._carts = ReplacingTable(
            spark, f"{output}/carts", CARTS_SCHEMA, [*PAIR_KEYS, "cart_ms"]
        )

    def changes(self, events: DataFrame) -> DataFrame:
        funnel_events = identified_signals(events).filter(
            F.col("event").isin(CART, PURCHASE)
        )
        return funnel_events.select(*PAIR_KEYS, "event", "timestamp_ms")

    def apply(self, changes: DataFrame, label: str) -> None:
        def select_events(event_type: str, time_column: str) -> DataFrame:
            events = changes.filter(F.col("event") == event_type)
            return events.select(*PAIR_KEYS, F.col("timestamp_ms").alias(time_column))

        self._purchases.append(select_events(PURCHASE, "purchase_ms").distinct(), label)
        affected_keys = changes.select(*PAIR_KEYS).distinct()
        carts = (
            self._carts.read(only=affected_keys)
            .drop("purchase_ms")
            .union(select_events(CART, "cart_ms"))
        )
        purchases = self._purchases.read(only=affected_keys)
        # Negate the timestamps so that the backward as-of join finds the next purchase.
        matched = join_as_of(
            carts.distinct().withColumn("backwards", -F.col("cart_ms")),
            purchases.distinct().withColumn("backwards", -F.col("purchase_ms")),
            PAIR_KEYS,
            "backwards",
            "purchase_ms",
        )
        is_within_window = F.col("purchase_ms") - F.col("cart_ms") <= self._within_ms
        updated_carts = matched.withColumn(
            "purchase_ms", F.when(is_within_window, F.col("purchase_ms"))
        )
        self._carts.upsert(updated_carts, label)

    def result(self) -> DataFrame:
        return self._carts.read()
