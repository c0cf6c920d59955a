"""Approximate queries computed from sketches, with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import sketches
from shelfrank.operators.signals import to_signals
from shelfrank.queries import inputs
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.stored import publish

HEAVY_ITEM_SHARE = 0.001
TEST_PERCENTS = (10, 20, 30)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct visitors per category from stored weekly sketches."""
    signals = inputs.signals(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    weekly_sketches = publish(
        sketches.weekly_audiences(signals, catalog),
        new_scratch_path(spark, "audiences"),
    )
    weekly_reach = sketches.reach(weekly_sketches, F.col("week").cast("string"))
    return weekly_reach.union(sketches.reach(weekly_sketches, F.lit("all")))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: items with roughly 0.1% or more of the total signal weight."""
    return sketches.find_heavy_hitters(
        to_signals(inputs.events(spark, data_dir)), HEAVY_ITEM_SHARE
    )


def approx_split_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split timestamps for several percentages of held-out purchases, in two scans."""
    return sketches.split_times(inputs.events(spark, data_dir), TEST_PERCENTS)


def approx_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the high-margin and high-score thresholds over all rows of each ranker."""
    lists = inputs.lists(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return sketches.decision_thresholds(lists, catalog)
