"""Row-level column expressions for the event log.

An event log has the columns ``visitorid``, ``itemid``, ``event`` and ``timestamp_ms``. Timestamps
are kept in epoch milliseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.config import EVENT_WEIGHTS, PURCHASE

LOG_COLUMNS = ("visitorid", "itemid", "event", "timestamp_ms")

# A timestamp is valid if it fits in 64-bit nanoseconds, which covers the years 1677 to 2262.
MAX_ABS_MS = 9_223_372_036_854

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

BAD_TIME = "bad_time"
UNKNOWN_EVENT = "unknown_event"


def has_valid_time() -> Column:
    """Return whether ``timestamp_ms`` is present and in range. Never null, so safe to negate."""
    timestamp_ms = F.col("timestamp_ms")
    return timestamp_ms.isNotNull() & timestamp_ms.between(-MAX_ABS_MS, MAX_ABS_MS)


def has_ids() -> Column:
    """Return whether ``visitorid`` and ``itemid`` are both non-null."""
    return F.col("visitorid").isNotNull() & F.col("itemid").isNotNull()


def is_purchase() -> Column:
    """Return whether the row is a purchase with a valid timestamp."""
    return (F.col("event") == PURCHASE) & has_valid_time()


def event_weight(weights: Mapping[str, float] = EVENT_WEIGHTS) -> Column:
    """Look up the event type's weight by exact match, returning null for unknown types."""
    weight = F.lit(None).cast("double")
    for event_type, value in reversed(list(weights.items())):
        weight = F.when(F.col("event") == event_type, float(value)).otherwise(weight)
    return weight


def rejection_reason() -> Column:
    """Return the row's rejection reason, or null if valid. The timestamp is checked first."""
    return F.when(~has_valid_time(), BAD_TIME).when(
        event_weight().isNull(), UNKNOWN_EVENT
    )


def period_number(timestamp_ms: Column, period_ms: int) -> Column:
    """Return the timestamp's period index, counted from the epoch and negative before it."""
    return F.floor(timestamp_ms / period_ms)


def utc_date(timestamp_ms: Column) -> Column:
    """Convert a valid timestamp to its UTC date."""
    return F.date_from_unix_date(period_number(timestamp_ms, DAY_MS).cast("int"))


def received_date() -> Column:
    """Return the UTC date of ``received_at``."""
    return utc_date(F.unix_millis("received_at"))
