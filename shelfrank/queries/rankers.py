"""Queries that evaluate and audit recommendation lists from external rankers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.operators import list_reports
from shelfrank.plans import jobs, rankers
from shelfrank.queries import inputs
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.stored import publish_all
from shelfrank.sources.tables import read_table, table_path

INCUMBENT = "incumbent"
CHALLENGER = "challenger"
CUTOFFS = (1, 3, 5, 10, 20)


def _load_evaluation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the ranker lists, the held-out purchases and the catalog with item margins."""
    return (
        inputs.lists(spark, data_dir),
        inputs.held_out_rows(spark, data_dir),
        inputs.catalog(spark, data_dir),
    )


def visitor_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each supplied list whose visitor has a purchase in the test split."""
    return rankers.score_rankers(*_load_evaluation_inputs(spark, data_dir))


def compare_two_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incumbent and challenger on six metrics and publish them with visitor counts."""
    lists, test, catalog = _load_evaluation_inputs(spark, data_dir)
    ranker_lists = (
        lists.filter(F.col("ranker") == name) for name in (INCUMBENT, CHALLENGER)
    )
    tables = rankers.compare_lists(*ranker_lists, test, catalog)
    return publish_all(tables, new_scratch_path(spark, "comparison"))["report"]


def metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's metrics at several top-k cutoffs."""
    return rankers.summarize_at_cutoffs(
        *_load_evaluation_inputs(spark, data_dir), CUTOFFS
    )


def map_and_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's mean average precision and recall."""
    test = inputs.held_out_rows(spark, data_dir)
    return rankers.summarize_coverage(inputs.lists(spark, data_dir), test)


def yield_at_purchase_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield of each ranker's hits using margins as of the purchase time."""
    changes = read_table(spark, data_dir, "catalog_changes")
    return rankers.summarize_realized_yield(
        *_load_evaluation_inputs(spark, data_dir), changes
    )


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the challenger's lift in yield per visitor, with its standard error, as of each day."""
    events_path, catalog_path, lists_path = (
        table_path(data_dir, table)
        for table in ("shop_events", "item_catalog", "ranker_lists")
    )
    return jobs.run_ab_test(
        spark,
        jobs.Shop(events_path, "parquet", catalog_path),
        new_scratch_path(spark, "experiment"),
        lists_path=lists_path,
        control=INCUMBENT,
        treatment=CHALLENGER,
    )["readout"]


def same_items_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each visitor whether the challenger only reorders the incumbent's items."""
    lists = inputs.lists(spark, data_dir)
    return list_reports.compare_contents(lists, INCUMBENT, CHALLENGER, DEFAULTS.top_k)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's catalog coverage and Gini coefficient of item exposure."""
    lists = inputs.lists(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return list_reports.summarize_concentration(lists, catalog, DEFAULTS.top_k)
