"""Fixed-size sketches that approximate aggregations which would otherwise need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.functions.events import is_purchase, utc_date
from shelfrank.operators.decision import (
    RELEVANT_IF_PROFITABLE_QUANTILE,
    RELEVANT_QUANTILE,
)
from shelfrank.operators.signals import with_margin
from shelfrank.operators.split import select_valid_time_events

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
REACH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def weekly_audiences(signals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count signals and build a visitor HLL sketch per category and ``week`` (Monday's date)."""
    date = utc_date(F.col("timestamp_ms"))
    return (
        signals.join(catalog.select("itemid", "category_id").dropna(), "itemid")
        .groupBy("category_id", F.date_sub(date, F.weekday(date)).alias("week"))
        .agg(
            F.count("*").alias("signal_count"),
            F.hll_sketch_agg("visitorid", REACH_PRECISION).alias("visitors"),
        )
    )


def reach(weekly_sketches: DataFrame, period: Column) -> DataFrame:
    """Merge weekly sketches to estimate distinct visitors per category and ``period``."""
    return weekly_sketches.groupBy("category_id", period.alias("period")).agg(
        F.sum("signal_count").alias("signal_count"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitor_estimate"),
    )


def find_heavy_hitters(signals: DataFrame, min_share: float) -> DataFrame:
    """Return all items with at least ``min_share`` of total weight, and none below half that share.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the total. It is
    sized for an error of ``min_share / 4`` and filtered at ``0.75 * min_share``. Weights must be
    integers, because each signal is exploded into one row per unit of weight.
    """
    n_counters = math.ceil(16 / min_share)
    max_items = math.ceil(2 / min_share)
    exploded = signals.dropna(subset="itemid").select(
        F.explode(
            F.array_repeat("itemid", F.col("interaction_weight").cast("int"))
        ).alias("itemid")
    )
    summary = exploded.agg(
        F.expr(f"approx_top_k(itemid, {max_items}, {n_counters})").alias("leaders"),
        F.count("*").cast("double").alias("total_weight"),
    )
    return (
        summary.select(F.inline("leaders").alias("itemid", "units"), "total_weight")
        .filter(F.col("units") >= 0.75 * min_share * F.col("total_weight"))
        .select(
            "itemid",
            F.col("units").cast("double").alias("weight_estimate"),
            "total_weight",
        )
    )


def split_times(events: DataFrame, test_percents: Sequence[int]) -> DataFrame:
    """Estimate the split timestamp for each test percentage, with exact train and test counts."""
    log = select_valid_time_events(events)
    timestamp = F.col("timestamp_ms")
    fractions = [1 - percent / 100 for percent in test_percents]
    cutoffs = log.filter(is_purchase()).agg(
        F.percentile_approx(timestamp, fractions, QUANTILE_ACCURACY)
    )
    splits = (
        F.struct(
            F.lit(percent).alias("test_percent"),
            F.max(F.col("cuts")[index]).alias("split_ms"),
            F.count_if(timestamp <= F.col("cuts")[index]).alias("train_rows"),
            F.count_if(is_purchase() & (timestamp > F.col("cuts")[index])).alias(
                "test_purchases"
            ),
        )
        for index, percent in enumerate(test_percents)
    )
    split_counts = log.withColumn("cuts", cutoffs.scalar()).agg(
        F.array(*splits).alias("splits")
    )
    return split_counts.select(F.inline("splits")).dropna(subset="split_ms")


def decision_thresholds(lists: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Estimate each ranker's margin and score quantiles used for the bonus and explanations."""
    quantile_specs = {
        "margin": ("margin", [DEFAULTS.high_margin_quantile]),
        "score": (
            "behavioral_score",
            [RELEVANT_IF_PROFITABLE_QUANTILE, RELEVANT_QUANTILE],
        ),
    }
    thresholds = (
        F.struct(
            F.lit(f"{name}_p{fraction * 100:.0f}").alias("threshold_name"),
            F.count(column).alias("value_count"),
            F.percentile_approx(column, fractions, QUANTILE_ACCURACY)[index].alias(
                "threshold"
            ),
        )
        for name, (column, fractions) in quantile_specs.items()
        for index, fraction in enumerate(fractions)
    )
    by_ranker = with_margin(lists, catalog).groupBy("ranker")
    return by_ranker.agg(F.array(*thresholds).alias("all")).select(
        "ranker", F.inline("all")
    )
