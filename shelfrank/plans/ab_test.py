"""A/B test two rankers by assigning visitors to arms and replaying their purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.config import DEFAULTS
from shelfrank.operators.attribution import Attribution, select_purchases
from shelfrank.operators.decision import LIST_KEYS
from shelfrank.shuffles import join_skewed

ARMS = CONTROL, TREATMENT = "control", "treatment"
# A sum of squared deviations below this fraction of the sum of squares is rounding error.
EPSILON = 1e-13


def assign_arms(
    lists: DataFrame, control: str, treatment: str, salt: str = ""
) -> DataFrame:
    """Assign an ``arm`` and a serving ``ranker`` to each visitor with a list from both rankers.

    Assignment uses the first bit of the MD5 hash of ``salt`` and the visitor ID, so it is stable
    across runs. Use a different salt for each experiment to re-randomize the assignment.
    """
    if control == treatment:
        raise ValueError("An experiment needs two different rankers")
    visitor_rankers = (
        lists.filter(F.col("ranker").isin(control, treatment))
        .select(*LIST_KEYS)
        .distinct()
    )
    in_control = F.md5(F.concat(F.lit(salt), F.col("visitorid").cast("string"))) < "8"
    return (
        visitor_rankers.groupBy("visitorid")
        .count()
        .filter("count = 2")
        .select(
            "visitorid",
            F.when(in_control, CONTROL).otherwise(TREATMENT).alias("arm"),
            F.when(in_control, control).otherwise(treatment).alias("ranker"),
        )
    )


def summarize_ab_test(
    assignments: DataFrame,
    lists: DataFrame,
    events: DataFrame,
    catalog: DataFrame | None,
    k: int = DEFAULTS.top_k,
) -> DataFrame:
    """Report cumulative arm means and their difference for each day with an attributed purchase.

    A visitor's outcome is the position-weighted yield of the list they were served, or 0 if they
    bought nothing. ``std_error`` is Welch's standard error, and is null if an arm has fewer than
    two visitors. Each arm's sum and sum of squares are accumulated from daily deltas, which avoids
    a cross join of visitors and days. Materialize ``assignments``, as it is read several times.
    """
    served = join_skewed(lists, assignments, LIST_KEYS, "left_semi")
    attributed = Attribution(served, catalog, k).credit(select_purchases(events))
    daily_gains = attributed.groupBy(
        "visitorid", F.col("purchase_date").alias("readout_date")
    ).agg(F.sum("position_weighted_yield").alias("gain"))
    gain = F.col("gain")
    outcome = F.sum(gain).over(Window.partitionBy("visitorid").orderBy("readout_date"))
    deltas = daily_gains.withColumn("square_gain", gain * (2 * outcome - gain)).join(
        assignments, "visitorid"
    )

    def cumulative_sum(delta_col: str, arm: str) -> Column:
        # The unpartitioned window is safe: it only processes one row per calendar day.
        daily_total = F.sum(
            F.when(F.col("arm") == arm, F.col(delta_col)).otherwise(0.0)
        )
        return F.sum(daily_total).over(Window.orderBy("readout_date"))

    arm_sizes = dict.fromkeys(ARMS, 0) | dict(
        assignments.groupBy("arm").count().collect()
    )
    means, squared_std_errors = {}, []
    for arm, size in arm_sizes.items():
        total = cumulative_sum("gain", arm)
        sum_squares = cumulative_sum("square_gain", arm)
        means[arm] = F.try_divide(total, F.lit(size))
        squared_deviations = sum_squares - total * means[arm]
        squared_deviations = F.when(
            squared_deviations > EPSILON * sum_squares, squared_deviations
        ).otherwise(0.0)
        squared_std_errors.append(
            F.try_divide(squared_deviations, F.lit(size * (size - 1.0)))
        )
    return deltas.groupBy("readout_date").agg(
        *(
            F.lit(size).cast("long").alias(f"{arm}_visitors")
            for arm, size in arm_sizes.items()
        ),
        *(mean.alias(f"{arm}_mean") for arm, mean in means.items()),
        (means[TREATMENT] - means[CONTROL]).alias("mean_difference"),
        F.sqrt(sum(squared_std_errors)).alias("std_error"),
    )
