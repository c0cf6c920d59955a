"""Test that backfilled features match a point-in-time recomputation for each row."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfrank import Settings
from shelfrank.config import EVENT_WEIGHTS
from shelfrank.functions.events import DAY_MS, MAX_ABS_MS
from shelfrank.operators.as_of import min_over_active_intervals
from shelfrank.operators.backfill import backfill_features
from tests.shops import as_table


def reference_features(
    events: list[tuple], visitor: int, item: int, as_of_ms: int
) -> tuple:
    history = [row for row in events if row[3] < as_of_ms]
    totals = Counter()
    for _, event_item, event_type, _ in history:
        totals[event_item] += EVENT_WEIGHTS[event_type]
    del totals[None]
    pair_history = [row for row in history if row[:2] == (visitor, item)]
    popularity = recency = 0
    if item in totals:
        low = min(totals.values())
        high = max(totals.values())
        popularity = (totals[item] - low) / (high - low) if high > low else 1
    if pair_history:
        recency = 0.5 ** (
            (max(row[3] for row in history) - max(row[3] for row in pair_history))
            / DAY_MS
            / 7
        )
    current = [row for row in events if (*row[:2], row[3]) == (visitor, item, as_of_ms)]
    return (
        *(
            sum(EVENT_WEIGHTS[row[2]] for row in rows)
            for rows in (current, pair_history)
        ),
        popularity,
        recency,
    )


def test_backfill_matches_reference_when_least_popular_item_changes(strained_spark):
    rng = random.Random(0)
    events = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([0, *range(1 + n // 90), None]),
            rng.choice(list(EVENT_WEIGHTS)),
            (n // 2 - 100) * DAY_MS // 3,
        )
        for n in range(600)
    ] + [(1, 0, "view", MAX_ABS_MS), (2, 0, "view", -MAX_ABS_MS)]
    features_df = backfill_features(
        strained_spark.createDataFrame(as_table("shop_events", events))
    )
    rows = features_df.collect()
    expected_keys = {(*row[:2], row[3]) for row in events if None not in row}
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for row in rows:
        assert row[3:] == pytest.approx(reference_features(events, *row[:3]))


def test_min_over_active_intervals_matches_brute_force(spark):
    rng = random.Random(1)
    starts = [rng.randrange(-5000, 5000) for _ in range(200)]
    intervals = [
        (ts, ts + rng.choice([1, 2, 30, 700]), rng.randrange(50)) for ts in starts
    ]
    active_values = {
        ts: [value for start, end, value in intervals if start <= ts < end]
        for interval in intervals
        for ts in interval[:2]
    }
    result_df = min_over_active_intervals(
        spark.createDataFrame(intervals, "start long, end long, value long")
    )
    assert dict(result_df.collect()) == {
        ts: min(values) for ts, values in active_values.items() if values
    }


def test_rejects_negative_event_weights(table):
    with pytest.raises(ValueError, match="not negative"):
        backfill_features(
            table("shop_events", []), Settings(event_weights={"return": -5.0})
        )
