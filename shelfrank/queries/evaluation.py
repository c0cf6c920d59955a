"""Queries that evaluate the library's recommendations on held-out purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import list_reports, significance
from shelfrank.operators.split import split_by_time
from shelfrank.plans import breakdowns, experiments
from shelfrank.plans.backtest import backtest
from shelfrank.plans.holdout import hold_out_split
from shelfrank.plans.recommend import LIST_COLUMNS
from shelfrank.plans.replay import replay_purchases
from shelfrank.queries import inputs
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table


def holdout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behavioral and decision rankings per test buyer, built from training events only."""
    return inputs.holdout(spark, data_dir).recommendations.lists().select(*LIST_COLUMNS)


def offline_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: six metrics for the behavioral and margin-aware rankings."""
    return inputs.holdout(spark, data_dir).evaluation().report()


def run_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report evaluated and skipped visitor counts and the mean candidate pool size."""
    return inputs.holdout(spark, data_dir).telemetry()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate source's share of the evaluated recommendations."""
    lists_df = inputs.holdout(spark, data_dir).recommendations.behavioral_lists()
    return list_reports.source_shares(lists_df)


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluated visitor's top five items before and after the margin boost."""
    return list_reports.compare_list_orders(holdout_recommendations(spark, data_dir))


def top_five_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five items of both rankings, with scores to explain rank changes."""
    return list_reports.compare_top_scores(holdout_recommendations(spark, data_dir))


def yield_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in position-weighted yield and its t-statistic."""
    return inputs.holdout(spark, data_dir).evaluation().lift()


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the yield lift by resampling visitors."""
    return significance.bootstrap_lift(
        inputs.holdout(spark, data_dir).evaluation().paired_yields()
    )


def alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between ranking quality and yield as the margin boost increases."""
    return experiments.sweep_alpha(inputs.holdout(spark, data_dir))


def settings_grid_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both rankings under every stored parameter set."""
    return experiments.evaluate_parameter_sets(
        inputs.events(spark, data_dir),
        inputs.catalog(spark, data_dir),
        read_table(spark, data_dir, "run_settings"),
    )


def scoring_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-k reranking with variants that rescore the full candidate pool."""
    return experiments.compare_scoring_variants(inputs.holdout(spark, data_dir))


def source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics with each candidate source excluded in turn."""
    return experiments.ablate_sources(inputs.holdout(spark, data_dir))


def margin_source_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate adding high-margin items as a fourth candidate source."""
    catalog_df = inputs.catalog(spark, data_dir)
    return experiments.evaluate_margin_source(
        inputs.holdout(spark, data_dir), catalog_df
    )


def candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of held-out purchases at each pipeline stage."""
    return breakdowns.recall_by_stage(inputs.holdout(spark, data_dir))


def segment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for new visitors, browsers, casual buyers and high-value buyers."""
    split = split_by_time(inputs.events(spark, data_dir))
    catalog_df = inputs.catalog(spark, data_dir)
    holdout, segments_df = run_concurrently(
        spark,
        lambda: hold_out_split(split, catalog_df),
        lambda: materialize(
            breakdowns.spending_segments(split.train, catalog_df), "segments"
        ),
    )
    return breakdowns.evaluate_segments(holdout, segments_df)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the evaluation at four successive split times."""
    return backtest(inputs.events(spark, data_dir), inputs.catalog(spark, data_dir))


def live_list_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether lists rebuilt after every event would have predicted held-out purchases."""
    return replay_purchases(
        inputs.events(spark, data_dir), inputs.catalog(spark, data_dir)
    )
