"""Exact temporal train/test splits of an event log without a global sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS, check_test_ratio
from shelfrank.functions.events import LOG_COLUMNS, has_ids, has_valid_time, is_purchase
from shelfrank.operators.groups import transform_by_group_size, global_top_n
from shelfrank.operators.signals import PAIR_KEYS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import require_columns

# Valid timestamps fit in 45 bits, so radix selection needs at most three 15-bit passes.
TIME_BITS = 45
BITS_PER_PASS = 15


class SplitPoint(NamedTuple):
    """A position in time order: a timestamp and an offset among the rows with that timestamp."""

    time_ms: int
    offset: int


@dataclass(frozen=True)
class Split:
    """Training events and the later events held out for testing."""

    train: DataFrame
    test: DataFrame

    def labeled(self) -> DataFrame:
        """Union the train and test sets, labeled by ``split_name``."""
        train = self.train.withColumn("split_name", F.lit("train"))
        return train.unionByName(self.test.withColumn("split_name", F.lit("test")))


def find_split_points(df: DataFrame, fractions: Sequence[Fraction]) -> list[SplitPoint]:
    """Locate row ``floor(n * fraction)`` in time order for each fraction, or return [] if empty.

    Uses radix selection: each pass counts rows by the leading bits of their timestamp, within the
    bucket selected by the previous pass. Only these counts are collected to the driver, at most
    32,768 per fraction.
    """

    def collect_histogram(subset: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(
            subset.groupBy(F.shiftright("timestamp_ms", shift)).count().collect()
        )

    def find_bucket(
        counts: list[tuple[int, int]], position: int
    ) -> tuple[int, int, int]:
        cumulative_counts = list(accumulate(size for _, size in counts))
        index = bisect_right(cumulative_counts, position)
        bucket, size = counts[index]
        return bucket, position - (cumulative_counts[index] - size), size

    shift = TIME_BITS - BITS_PER_PASS
    counts = collect_histogram(df, shift)
    total = sum(size for _, size in counts)
    buckets = [
        find_bucket(counts, int(total * fraction)) for fraction in fractions if total
    ]
    while buckets and shift:
        step = (
            shift
            if max(size for *_, size in buckets) <= 2**BITS_PER_PASS
            else BITS_PER_PASS
        )
        in_range = F.lit(False)
        for bucket, *_ in buckets:
            in_range |= F.col("timestamp_ms").between(
                bucket << shift, ((bucket + 1) << shift) - 1
            )
        shift -= step
        counts = collect_histogram(df.filter(in_range), shift)
        buckets = [
            find_bucket(
                [entry for entry in counts if entry[0] >> step == bucket], offset
            )
            for bucket, offset, _ in buckets
        ]
    return [SplitPoint(time_ms, offset) for time_ms, offset, _ in buckets]


def _train_fraction(test_ratio: float) -> Fraction:
    check_test_ratio(test_ratio)
    return 1 - Fraction(str(test_ratio))


def select_valid_time_events(events: DataFrame) -> DataFrame:
    """Select the four required columns from events with a valid timestamp."""
    require_columns(events, LOG_COLUMNS, "The event log")
    return events.select(*LOG_COLUMNS).filter(has_valid_time())


def split_time(
    purchases: DataFrame, test_ratio: float = DEFAULTS.test_ratio
) -> int | None:
    """Return the cutoff timestamp for the latest ``test_ratio`` of purchases, or None if empty."""
    split_points = find_split_points(purchases, [_train_fraction(test_ratio)])
    return split_points[0].time_ms if split_points else None


def split_by_time(
    events: DataFrame,
    test_ratio: float = DEFAULTS.test_ratio,
    write_purchases: bool = False,
) -> Split:
    """Hold out the latest ``test_ratio`` of the purchases and train on all events before them.

    Purchases at the cutoff timestamp go to the training set. A log without purchases is split by
    position. ``write_purchases`` materializes the purchases, so the cutoff search and all consumers
    of the test set share a single scan of the log.
    """
    log = select_valid_time_events(events)
    purchases = log.filter(is_purchase())
    if write_purchases:
        purchases = materialize(purchases, "purchases")
    cutoff_ms = split_time(purchases, test_ratio)
    if cutoff_ms is None:
        return split_by_position(log, test_ratio)
    is_train = F.col("timestamp_ms") <= cutoff_ms
    return Split(log.filter(is_train), purchases.filter(~is_train))


def split_by_position(
    events: DataFrame, test_ratio: float = DEFAULTS.test_ratio
) -> Split:
    """Hold out the latest ``test_ratio`` of all events, regardless of event type.

    Timestamp ties are broken by visitor, item and event, nulls last. The first held-out row is the
    boundary, and all other rows are filtered by comparison with it. Duplicates of the boundary row
    may fall on both sides, so they are allocated by count.
    """
    log = select_valid_time_events(events)
    split_points = find_split_points(log, [_train_fraction(test_ratio)])
    if not split_points:
        return Split(log, log)
    cutoff_ms, offset = split_points[0]

    def build_sort_key(get_value):
        fields = [get_value("timestamp_ms")]
        for name in ("visitorid", "itemid", "event"):
            fields += [get_value(name).isNull(), get_value(name)]
        return F.struct(
            *(field.alias(f"key{index}") for index, field in enumerate(fields))
        )

    key = build_sort_key(F.col)
    tied_rows = transform_by_group_size(
        log.filter(F.col("timestamp_ms") == cutoff_ms).groupBy(*LOG_COLUMNS).count(),
        ["timestamp_ms"],
        lambda df, groups: groups.with_running(df, [key], F.col("count"), "through"),
    )
    boundary = tied_rows.filter(F.col("through") > offset).orderBy("through").first()

    def boundary_lit(name: str):
        return F.lit(boundary[name]).cast(log.schema[name].dataType)

    def repeat_boundary(n: int) -> DataFrame:
        return log.sparkSession.range(n).select(
            *(boundary_lit(c).alias(c) for c in LOG_COLUMNS)
        )

    n_test = boundary["through"] - offset
    return Split(
        log.filter(key < build_sort_key(boundary_lit)).union(
            repeat_boundary(boundary["count"] - n_test)
        ),
        log.filter(key > build_sort_key(boundary_lit)).union(repeat_boundary(n_test)),
    )


def truth_pairs(test: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the distinct visitor-item pairs in the test set, used as ground truth."""
    return test.filter(has_ids()).select(*PAIR_KEYS, *extra_keys).distinct()


def first_visitors(test: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` visitors who appear earliest in the test set."""
    first_seen = (
        test.dropna(subset="visitorid")
        .groupBy("visitorid")
        .agg(F.min("timestamp_ms").alias("first_test_ms"))
    )
    return global_top_n(first_seen, ["first_test_ms", "visitorid"], n, "visitor_rank")
