"""Statistical significance of lift, given the variance across visitors.

Both operators take one row per visitor with the yield under the ``baseline`` and ``decision``
rankings. They return one row, or no rows if there are no visitors.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import lift_percent, round_for_report
from shelfrank.operators.metrics import BASELINE, DECISION
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize

# Draws are aggregated map-side, so this many cost about as much as one shuffled row.
DRAWS_PER_ROW = 50


def paired_lift(yields: DataFrame) -> DataFrame:
    """Compute the lift between total yields rounded for reporting, and the paired t-statistic."""
    gain = F.col(DECISION) - F.col(BASELINE)
    baseline = round_for_report(F.sum(BASELINE), 2)
    decision = round_for_report(F.sum(DECISION), 2)
    std_error = F.try_divide(F.stddev_samp(gain), F.sqrt(F.count("*")))
    return yields.agg(
        F.count("*").alias("visitor_count"),
        baseline.alias("baseline_yield"),
        decision.alias("decision_yield"),
        lift_percent(baseline, decision).alias("lift_pct"),
        F.avg(gain).alias("mean_gain"),
        std_error.alias("std_error"),
        F.try_divide(F.avg(gain), std_error).alias("t_statistic"),
    ).filter(F.col("visitor_count") > 0)


def _poisson_draw(uniform: Column) -> Column:
    """Convert a uniform sample from [0, 1) to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum((uniform >= probability).cast("int") for probability in cdf)


def bootstrap_lift(
    yields: DataFrame, confidence: float = 0.95, resamples: int = 4000
) -> DataFrame:
    """Compute the exact lift and its percentile bootstrap confidence interval.

    Each resample weights every visitor by a Poisson count, which needs no coordination between
    tasks. Draws are hash-based, so they are deterministic across reruns and task retries.
    """
    yields = materialize(yields, "yields")
    nonzero = yields.filter((F.col(BASELINE) != 0) | (F.col(DECISION) != 0))
    draws = (
        repartition_for_fanout(
            nonzero, "visitorid", nonzero.count() * resamples // DRAWS_PER_ROW
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("uniform", F.xxhash64("visitorid", "resample") / 2.0**64 + 0.5)
        .withColumn("times", _poisson_draw(F.col("uniform")))
    )
    weighted_sums = (
        F.sum(F.col("times") * F.col(column)) for column in (BASELINE, DECISION)
    )
    lifts = draws.groupBy("resample").agg(lift_percent(*weighted_sums).alias("lift"))
    tail_prob = (1 - confidence) / 2
    bounds = lifts.agg(F.percentile("lift", [tail_prob, 1 - tail_prob])).scalar()
    overall = yields.agg(
        F.count("*").alias("visitor_count"),
        lift_percent(F.sum(BASELINE), F.sum(DECISION)).alias("lift_pct"),
    )
    return overall.filter(F.col("visitor_count") > 0).withColumns(
        {
            name: F.round(F.coalesce(bounds[index], F.lit(0.0)), 8)
            for index, name in enumerate(("lower_pct", "upper_pct"))
        }
    )
