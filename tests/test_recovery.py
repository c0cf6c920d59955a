"""Incremental and streaming jobs produce the same result regardless of failures and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from shelfrank.incremental.event_store import EventStore
from shelfrank.queries import inputs
from shelfrank.sources.tables import read_table


class Stopped(Exception):
    """A simulated process failure."""


def retry_until_complete(operation) -> int:
    """Retry an operation after each simulated failure and return the number of retries."""
    for retries in range(10):
        try:
            operation()
            return retries
        except (Stopped, StreamingQueryException) as exc:
            assert "Stopped" in f"{exc!r} {exc}"
    raise AssertionError("never finished")


def test_event_store_validates_columns_and_stores_or_quarantines_every_row(
    spark, shops, tmp_path
):
    store = EventStore(spark, tmp_path)
    events = inputs.events(spark, shops["awkward"])
    with pytest.raises(ValueError, match="lacks itemid"):
        store.apply(events.drop("itemid"), "all")
    store.apply(events, "all")
    assert store.quarantine.read().count() > 0
    stored_events = store.read().drop("event_date").union(store.quarantine.read())
    assert (
        stored_events.count() == events.count()
        and events.exceptAll(stored_events).isEmpty()
    )
