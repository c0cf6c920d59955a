"""Tests that validate trained models against exact solutions and held-out purchases."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank import Settings
from shelfrank.models import segments
from shelfrank.operators.signals import PAIR_KEYS, preferences
from shelfrank.plans.tuning import neighboring_settings
from shelfrank.queries.evaluation_sql import HOLDOUT_RECOMMENDATIONS
from shelfrank.queries.log_sql import GROUND_TRUTH
from shelfrank.sources.scratch import materialize


def count_visitors_with_hits(lists: pd.DataFrame, ground_truth: pd.DataFrame) -> int:
    return lists.merge(ground_truth, on=PAIR_KEYS).visitorid.nunique()


def assert_ranked(
    df: pd.DataFrame, key: str, rank_col: str, score_col: str, length: int
) -> None:
    grouped = df.sort_values([key, rank_col]).groupby(key)
    assert (
        grouped[rank_col]
        .apply(lambda ranks: list(ranks) == list(range(1, length + 1)))
        .all()
    )
    assert (
        np.isfinite(df[score_col]).all()
        and grouped[score_col].is_monotonic_decreasing.all()
    )


def test_clustering_recovers_known_groups_from_many_distinct_points(spark):
    scale_expr = "pow(10, 1 + id % 5)"
    noisy_count_exprs = (
        f"bigint({scale_expr} * (1 + pmod(hash(id, '{column}'), 100) / 100)) AS {column}"
        for column in segments.ACTIVITY_COLUMNS
    )
    counts = spark.range(12_000).selectExpr("id AS visitorid", *noisy_count_exprs)
    assert (
        segments.cluster_visitors(counts, 5)
        .where("cluster_id != visitorid % 5")
        .isEmpty()
    )


def test_clustering_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    rows = [(visitor, 1 + visitor % 2 * 40, 0, 0, 1, 1) for visitor in range(6)]
    counts = spark.createDataFrame(rows, ["visitorid", *segments.ACTIVITY_COLUMNS])
    actual = segments.cluster_visitors(counts, 5)
    assert set(actual.select("view_count", "cluster_id").collect()) == {(1, 0), (41, 1)}


def test_neighboring_settings_are_valid():
    for config in neighboring_settings(Settings(), scale=1.0):
        weights = vars(config.weights).values()
        assert (
            min(weights) >= 0
            and sum(weights) == pytest.approx(1, abs=1e-3)
            and config.alpha >= 0
        )
