"""Tests for streaming job output after each micro-batch, including updates from late events."""

from __future__ import annotations

from datetime import date

import pytest

from shelfrank.functions.events import DAY_MS, MINUTE_MS
from shelfrank.streaming.conversion import CartConversion
from shelfrank.streaming.intake import DropRepeats, Ingest
from shelfrank.streaming.popularity import WindowPopularity
from shelfrank.streaming.robots import RobotAlerts
from shelfrank.streaming.sessions import VisitorSessions


@pytest.fixture
def deliver(table, tmp_path):
    """Return a helper that appends events, runs a job and collects the selected result columns."""

    def run_batch(job, events, *columns) -> list[tuple]:
        table("shop_events", events).write.parquet(f"{tmp_path}/inbox", "append")
        job.catch_up(f"{tmp_path}/inbox")
        return sorted(job.result().select(*columns).collect())

    return run_batch


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = VisitorSessions(spark, tmp_path)
    columns = ("start_ms", "signal_count", "item_count")
    first_batch = [(1, 5, "view", 0), (1, 5, "view", 60 * MINUTE_MS)]
    assert deliver(job, first_batch, *columns) == [(0, 1, 1), (60 * MINUTE_MS, 1, 1)]
    assert deliver(job, [(1, 6, "view", 30 * MINUTE_MS)], *columns) == [(0, 3, 2)]


def test_late_event_promotes_item_into_window_top_n(spark, tmp_path, deliver):
    job = WindowPopularity(spark, tmp_path, days=1, n=1)
    columns = ("window_start", "itemid")
    first_batch = [
        (1, 5, "transaction", 0),
        (1, 6, "addtocart", 0),
        (1, 7, "view", DAY_MS),
    ]
    day_one = date(1970, 1, 1)
    day_two = date(1970, 1, 2)
    assert deliver(job, first_batch, *columns) == [(day_one, 5), (day_two, 7)]
    assert deliver(job, [(None, 6, "addtocart", 9)], *columns) == [
        (day_one, 6),
        (day_two, 7),
    ]


def test_late_event_updates_sliding_windows_without_per_window_state(
    spark, tmp_path, deliver
):
    job = WindowPopularity(spark, tmp_path, days=3, n=1)
    columns = ("window_start", "weight_sum")
    deliver(
        job, [(1, 5, "view", 2 * DAY_MS), (1, 5, "addtocart", 6 * DAY_MS)], *columns
    )
    updated = deliver(job, [(1, 5, "transaction", 4 * DAY_MS)], *columns)
    assert updated == [
        (date(1970, 1, d), w) for d, w in enumerate([1, 1, 6, 5, 8, 3, 3], start=1)
    ]
    assert not list(tmp_path.glob("checkpoint/state/*"))


def test_bot_alert_fires_once_in_batch_that_exceeds_threshold(spark, tmp_path, deliver):
    job = RobotAlerts(spark, tmp_path, robot_guard=2)
    for received, (items, alerts) in enumerate(
        [((1, 2, 2), []), ((2, 3), [(9,)]), ((4,), [(9,)])]
    ):
        events = [(9, item, "view", 0, None, received) for item in items]
        assert deliver(job, events, "visitorid") == alerts


def test_cart_matches_earliest_purchase_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    job = CartConversion(spark, tmp_path)
    columns = ("cart_ms", "purchase_ms")
    assert deliver(job, [(1, 5, "transaction", DAY_MS)], *columns) == []
    cart_events = [(1, 5, "addtocart", -1), (1, 5, "addtocart", 0)]
    assert deliver(job, cart_events, *columns) == [(-1, None), (0, DAY_MS)]
    assert deliver(job, [(1, 5, "transaction", 0)], *columns) == [(-1, 0), (0, 0)]


def test_running_job_deduplicates_across_batches(spark, table, tmp_path):
    job = DropRepeats(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        for received in (1, 2):
            events = [(None, item, "view", 0, None, received) for item in (5, received)]
            table("shop_events", events).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.itemid for row in job.result().collect()) == [1, 2, 5]


def test_rejected_events_are_quarantined_with_their_reason(spark, tmp_path, deliver):
    job = Ingest(spark, tmp_path)
    deliver(
        job,
        [(None, 1, "addtocart", 0), (1, 2, "View", 0), (1, 3, "View", None)],
        "outcome",
    )
    assert job.signals().select("itemid", "interaction_weight").collect() == [(1, 3.0)]
    reasons = dict(job.quarantine().select("itemid", "outcome").collect())
    assert reasons == {2: "unknown_event", 3: "bad_time"}
