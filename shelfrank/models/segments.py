"""Behavioral visitor segmentation using k-means on activity counts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import CART, PURCHASE, VIEW
from shelfrank.functions.events import DAY_MS, period_number
from shelfrank.sources.scratch import materialize

ACTIVITY_COLUMNS = [
    "view_count",
    "cart_count",
    "purchase_count",
    "item_count",
    "active_days",
]
FEATURE_INDICES = range(len(ACTIVITY_COLUMNS))

# Number of k-means runs with different initial centers. They share each scan of the points.
NUM_TRIALS = 12
# A trial has converged once at most this fraction of the visitors changes cluster.
CONVERGENCE_TOLERANCE = 0.002

CENTERS_TYPE = "array<array<double>>"
Centers = list[list[float]]


def activity(signals: DataFrame) -> DataFrame:
    """Count each visitor's signals by event type, distinct items and active days."""
    return signals.groupBy("visitorid").agg(
        *(
            F.count_if(F.col("event") == event).alias(name)
            for name, event in zip(ACTIVITY_COLUMNS, (VIEW, CART, PURCHASE))
        ),
        F.count_distinct("itemid").alias("item_count"),
        F.count_distinct(period_number(F.col("timestamp_ms"), DAY_MS)).alias(
            "active_days"
        ),
    )


def _literal(value: object, schema: str) -> Column:
    """Build a literal that codegen references rather than inlines, to avoid recompiling each pass."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _squared_distances_sql(centers_col: str, k: int) -> str:
    """Build SQL for the squared distances from the row's ``point`` to up to ``k`` centers."""
    squared_diffs = (
        [
            f"pow(point[{dim}] - get({centers_col}, {i})[{dim}], 2)"
            for dim in FEATURE_INDICES
        ]
        for i in range(k)
    )
    return f"array({', '.join(map(' + '.join, squared_diffs))})"


def _nearest_center(centers_col: str, k: int) -> Column:
    distances = _squared_distances_sql(centers_col, k)
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _explode_trials(
    points: DataFrame,
    centers: Mapping[int, Centers],
    prev_centers: Mapping[int, Centers],
) -> DataFrame:
    trials = [
        {"trial": i, "centers": current, "earlier": prev_centers.get(i, [])}
        for i, current in centers.items()
    ]
    schema = (
        f"array<struct<trial: int, centers: {CENTERS_TYPE}, earlier: {CENTERS_TYPE}>>"
    )
    return points.select("*", F.inline(_literal(trials, schema)))


def _init_centers(
    points: DataFrame, centers: dict[int, Centers], k: int, seeds: count
) -> None:
    """Fill each trial to ``k`` centers with k-means++, sampling by weight times squared distance."""
    while incomplete := {
        trial: current for trial, current in centers.items() if len(current) < k
    }:
        sampling_weight = F.expr(
            f"count * coalesce(array_min({_squared_distances_sql('centers', k)}), 1)"
        )
        random_bits = F.pmod(
            F.xxhash64("point", "trial", F.lit(next(seeds))), F.lit(2**50)
        )
        sampled_point = F.max_by(
            "point", sampling_weight / -F.log((random_bits + 0.5) / 2**50)
        )
        samples = (
            _explode_trials(points, incomplete, {}).groupBy("trial").agg(sampled_point)
        )
        for trial, point in samples.collect():
            centers[trial].append(point)


def _fit_kmeans(points: DataFrame, k: int) -> Centers:
    """Run Lloyd's algorithm until every trial converges, and return the lowest-cost centers."""
    weight, seeds = F.col("count"), count()
    mean = F.array(
        *(
            F.sum(weight * F.col("point")[dim]) / F.sum(weight)
            for dim in FEATURE_INDICES
        )
    )
    centers = {trial: [] for trial in range(NUM_TRIALS)}
    prev_centers = {}
    converged = []
    while centers:
        _init_centers(points, centers, k, seeds)
        assigned = _explode_trials(points, centers, prev_centers).withColumn(
            "group", _nearest_center("centers", k)
        )
        is_reassigned = ~F.col("group").eqNullSafe(_nearest_center("earlier", k))
        cluster_stats = assigned.groupBy("trial", "group").agg(
            mean.alias("mean"),
            F.sum(weight).alias("size"),
            F.sum(weight * is_reassigned.cast("int")).alias("moved"),
            F.sum(
                weight * F.expr(f"array_min({_squared_distances_sql('centers', k)})")
            ).alias("cost"),
        )
        prev_centers, centers = centers, {}
        for trial, trial_rows in groupby(
            sorted(cluster_stats.collect()), lambda row: row.trial
        ):
            _, _, means, sizes, reassigned, costs = zip(*trial_rows)
            if len(means) == k and sum(reassigned) <= CONVERGENCE_TOLERANCE * sum(
                sizes
            ):
                converged.append(
                    (float(f"{sum(costs):.9g}"), trial, prev_centers[trial])
                )
            else:
                centers[trial] = list(means)
    return min(converged)[2]


def cluster_visitors(counts: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster_id`` from 0, the least active cluster, up to ``k - 1``.

    Most visitors share their counts with thousands of others, so k-means runs on weighted distinct
    points. MLlib's initialization ignores weights and would waste its centers on a few bots.
    An empty cluster is reinitialized with a newly sampled center.
    """
    features = materialize(counts, "activity").withColumn(
        "point", F.array(*map(F.log1p, ACTIVITY_COLUMNS))
    )
    points = materialize(features.groupBy("point").count(), "points")
    k = min(k, points.count())
    if not k:
        return counts.withColumn("cluster_id", F.lit(0))
    centers = _literal(sorted(_fit_kmeans(points, k), key=sum), CENTERS_TYPE)
    cluster_id = _nearest_center("centers", k).alias("cluster_id")
    return features.withColumn("centers", centers).select(*counts.columns, cluster_id)
