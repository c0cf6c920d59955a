"""Queries for event log profiling, feature engineering and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.events import LOG_COLUMNS
from shelfrank.operators import backfill, log_reports, signals, split
from shelfrank.plans import jobs
from shelfrank.queries import inputs
from shelfrank.sources.scratch import materialize, new_scratch_path
from shelfrank.sources.stored import publish
from shelfrank.sources.tables import table_path

TRENDING_PER_CATEGORY = 10
PANEL_SIZE = 50


def _all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.to_signals(inputs.events(spark, data_dir).select(*LOG_COLUMNS))


def interaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted view, add-to-cart and purchase events with valid timestamps."""
    return signals.with_event_time(_all_signals(spark, data_dir))


def user_item_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum signal weights per visitor-item pair."""
    return signals.preferences(_all_signals(spark, data_dir))


def user_item_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the recency of each visitor-item pair's last interaction as of the end of the log."""
    totals_df = materialize(signals.pair_totals(_all_signals(spark, data_dir)), "pairs")
    return signals.with_recency(totals_df).select(*signals.PAIR_KEYS, "recency_score")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's total signal weight, both raw and scaled to [0, 1]."""
    return signals.popularity(_all_signals(spark, data_dir))


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time preference, popularity and recency just before each interaction."""
    return backfill.backfill_features(inputs.events(spark, data_dir))


def item_hash_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic price, margin and category for every item with a signal."""
    items_df = _all_signals(spark, data_dir).select("itemid").dropna().distinct()
    return signals.with_attributes(items_df, None, "price", "margin", "category_id")


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalog with item popularity and publish the result as a table."""
    popularity_df = item_popularity(spark, data_dir)
    features_df = signals.item_features(inputs.catalog(spark, data_dir), popularity_df)
    return publish(features_df, new_scratch_path(spark, "item-features"))


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, IDs and time range per event type, including types the pipeline drops."""
    return log_reports.profile_events(inputs.events(spark, data_dir))


def heavy_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitors that the bot filter excludes from the item graph."""
    return log_reports.heavy_visitors(inputs.signals(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top trending items in each category."""
    catalog_df = inputs.catalog(spark, data_dir)
    return log_reports.top_trending_items(
        _all_signals(spark, data_dir), catalog_df, TRENDING_PER_CATEGORY
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-purchase conversion funnel per category."""
    return log_reports.build_conversion_funnel(
        inputs.signals(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish training events and later test purchases separately, and return them labeled."""
    shop = jobs.Shop(table_path(data_dir, "shop_events"), "parquet")
    return split.Split(
        **jobs.split_log(spark, shop, new_scratch_path(spark, "split"))
    ).labeled()


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first 80% of events as train and the last 20% as test."""
    return split.split_by_position(inputs.events(spark, data_dir)).labeled()


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each visitor purchased after the split."""
    return split.truth_pairs(inputs.held_out_rows(spark, data_dir))


def first_test_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first visitors to purchase after the split, as a panel for quick evaluation."""
    return split.first_visitors(inputs.held_out_rows(spark, data_dir), PANEL_SIZE)
