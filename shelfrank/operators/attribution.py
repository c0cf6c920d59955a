"""Attribution of purchases to the supplied lists that previously recommended the item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.functions.events import has_ids, is_purchase, utc_date
from shelfrank.functions.scores import position_discount
from shelfrank.operators.decision import LIST_KEYS, truncate_lists
from shelfrank.operators.signals import PAIR_KEYS, with_margin
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize_all

YIELD_TOTALS = (
    "purchase_count",
    "hit_count",
    "margin_yield",
    "position_weighted_yield",
)


def select_purchases(events: DataFrame) -> DataFrame:
    """Return the visitor, item and timestamp of each purchase, keeping duplicates."""
    return events.filter(is_purchase() & has_ids()).select(*PAIR_KEYS, "timestamp_ms")


class Attribution:
    """Attributes purchases made after a list is complete to the item's first top-``k`` position."""

    def __init__(
        self, lists: DataFrame, catalog: DataFrame | None, k: int = DEFAULTS.top_k
    ):
        first_positions = (
            truncate_lists(lists, k)
            .groupBy(*LIST_KEYS, "itemid")
            .agg(F.min("position").alias("position"))
        )
        self._completed, self._places = materialize_all(
            completed=lists.groupBy(*LIST_KEYS).agg(F.max("made_at").alias("made_at")),
            places=with_margin(first_positions, catalog),
        )

    def credit(self, purchases: DataFrame) -> DataFrame:
        """Return the eligible purchases per ranker, with ``purchase_date`` and ``YIELD_TOTALS``."""
        purchase_counts = purchases.groupBy(*purchases.columns).agg(
            F.count("*").alias("purchase_count")
        )
        joined = join_skewed(purchase_counts, self._completed, "visitorid")
        eligible = joined.filter(F.timestamp_millis("timestamp_ms") > F.col("made_at"))
        purchase_count = F.col("purchase_count")
        position = F.col("position")
        return (
            join_skewed(eligible, self._places, [*LIST_KEYS, "itemid"], "left")
            .withColumns(
                {
                    "purchase_date": utc_date(F.col("timestamp_ms")),
                    "hit_count": F.when(position.isNotNull(), purchase_count),
                    "margin_yield": purchase_count * F.col("margin"),
                    "position_weighted_yield": purchase_count
                    * F.col("margin")
                    * position_discount(position),
                }
            )
            .fillna(0, YIELD_TOTALS)
        )
