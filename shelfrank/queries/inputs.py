"""Helpers for loading inputs shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.signals import identified_signals
from shelfrank.operators.split import split_by_time
from shelfrank.plans.holdout import Holdout, hold_out
from shelfrank.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read_table(spark, data_dir, "shop_events")


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals with non-null visitor and item IDs."""
    return identified_signals(events(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item catalog as of the start of the event log."""
    return read_table(spark, data_dir, "item_catalog")


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recommendation lists supplied by external rankers."""
    return read_table(spark, data_dir, "ranker_lists")


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test purchases from the default chronological split."""
    return split_by_time(events(spark, data_dir)).test


def holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Build the holdout evaluation run with default settings."""
    return hold_out(events(spark, data_dir), catalog(spark, data_dir))
