"""Tests for train/test splits of an event log by time and by row position."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.events import MAX_ABS_MS
from shelfrank.operators.split import (
    split_by_position,
    split_by_time,
    find_split_points,
)


def times(df) -> list[int]:
    return sorted(row.timestamp_ms for row in df.collect())


def test_purchases_tied_at_split_time_go_to_train_set(table):
    purchases = [(1, 1, "transaction", time) for time in (10, 20, 20, 20, 30)]
    others = [
        (1, 1, "view", 20),
        (1, 1, "view", 21),
        (None, 1, "scroll", 5),
        (1, 1, "view", None),
    ]
    split = split_by_time(table("shop_events", purchases + others), test_ratio=0.8)
    assert times(split.train) == [5, 10, 20, 20, 20, 20]
    assert times(split.test) == [30]


def test_full_holdout_keeps_first_purchase_in_train_set(table):
    split = split_by_time(
        table("shop_events", [(1, 1, "transaction", t) for t in (1, 2, 3)]), 1
    )
    assert (times(split.train), times(split.test)) == ([1], [2, 3])


def test_log_without_purchases_falls_back_to_positional_split(table):
    split = split_by_time(
        table("shop_events", [(1, 1, "view", time) for time in range(10)])
    )
    assert times(split.test) == [8, 9]


def test_duplicate_rows_are_split_across_train_and_test(table):
    split = split_by_position(table("shop_events", [(None, 1, None, 5)] * 10))
    assert (split.train.count(), split.test.count()) == (8, 2)
    assert set(split.labeled().drop("split_name").collect()) == {(None, 1, None, 5)}


@pytest.mark.parametrize("test_ratio", [0, -0.1, 1.01, float("nan")])
def test_invalid_ratios_are_rejected(table, test_ratio):
    with pytest.raises(ValueError, match="test_ratio"):
        split_by_time(table("shop_events", []), test_ratio)


def test_error_message_names_missing_column(table):
    with pytest.raises(
        ValueError, match="lacks event; expected visitorid, itemid, event"
    ):
        split_by_time(table("shop_events", []).drop("event"))


def test_split_points_are_exact_for_dense_log_requiring_all_passes(spark):
    time = F.when(F.col("id") == 0, -MAX_ABS_MS).otherwise(
        F.col("id") * 7919 % 90_000 - 500
    )
    df = spark.range(100_000).select(time.alias("timestamp_ms"))
    timestamps = times(df)
    fractions = [
        Fraction(0),
        Fraction(1, 1000),
        Fraction(4, 5),
        Fraction(99_999, 100_000),
    ]
    for fraction, actual in zip(
        fractions, find_split_points(df, fractions), strict=True
    ):
        position = int(len(timestamps) * fraction)
        assert actual == (
            timestamps[position],
            position - timestamps.index(timestamps[position]),
        )
