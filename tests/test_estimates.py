"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators.significance import bootstrap_lift
from shelfrank.operators.sketches import find_heavy_hitters
from shelfrank.queries.estimates_sql import (
    EXACT_CATEGORY_REACH,
    LISTED_MARGINS_AND_SCORES,
    TIMED_EVENTS,
)
from shelfrank.queries.evaluation_sql import PAIRED_YIELDS
from shelfrank.queries.log_sql import ITEM_POPULARITY
from tests.sql_check import run_sql

on_both_shops = pytest.mark.parametrize("shop", ["sample", "awkward"])


@on_both_shops
def test_reach_is_within_five_percent(result_of, shops, shop):
    exact = run_sql(EXACT_CATEGORY_REACH, shops[shop])
    actual = result_of("approx_category_reach", shop)
    merged = exact.to_pandas().merge(actual, "outer", validate="1:1")
    assert (merged.signal_count == merged.signals).all()
    error = (merged.visitor_estimate - merged.visitors).abs()
    assert (error <= np.maximum(0.05 * merged.visitors, 2)).all()


@on_both_shops
def test_popular_items_include_all_heavy_hitters_and_no_low_weight_items(
    result_of, shops, shop
):
    exact = run_sql(ITEM_POPULARITY, shops[shop]).to_pandas()
    weight = exact.set_index("itemid").weight_sum
    actual = result_of("approx_popular_items", shop)
    total = weight.sum()
    assert set(weight.index[weight >= total / 1000]) <= set(actual.itemid)
    assert (weight[actual.itemid] >= total / 2000).all()
    assert (
        abs(weight[actual.itemid].to_numpy() - actual.weight_estimate) <= total / 2000
    ).all()
    assert set(actual.total_weight) == {total}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    item_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS itemid"
    signals = spark.range(600_000, numPartitions=6).selectExpr(
        item_expr, "3D AS interaction_weight"
    )
    [actual] = find_heavy_hitters(signals, min_share=0.001).collect()
    assert actual == (-1, pytest.approx(1800, abs=900), 1_800_000)


@on_both_shops
def test_split_times_are_within_tolerance_and_counts_are_exact(result_of, shops, shop):
    events = run_sql(TIMED_EVENTS, shops[shop]).to_pandas()
    purchase_times = np.sort(events.timestamp_ms[events.event == "transaction"])
    actual = result_of("approx_split_time", shop)
    assert sorted(actual.test_percent) == [10, 20, 30]
    for row in actual.itertuples():
        target_rank = len(purchase_times) * (100 - row.test_percent) // 100
        rank_error = abs(
            np.flatnonzero(purchase_times == row.split_ms) - target_rank
        ).min()
        assert rank_error <= 0.001 * len(purchase_times) + 1
        assert row.train_rows == (events.timestamp_ms <= row.split_ms).sum()
        assert row.test_purchases == (purchase_times > row.split_ms).sum()


@on_both_shops
def test_thresholds_are_within_quantile_error_bounds(result_of, shops, shop):
    rows = run_sql(LISTED_MARGINS_AND_SCORES, shops[shop]).to_pandas()
    actual = result_of("approx_decision_thresholds", shop)
    assert len(actual) == 3 * rows.ranker.nunique()
    for row in actual.itertuples():
        column, percentile = row.threshold_name.split("_p")
        values = rows[column][rows.ranker == row.ranker].dropna()
        q = int(percentile) / 100
        assert row.value_count == len(values)
        assert (values < row.threshold).sum() <= (q + 0.001) * len(values) + 1
        assert (values <= row.threshold).sum() >= (q - 0.001) * len(values) - 1


def test_bootstrap_interval_contains_exact_lift(result_of, shops):
    yields = run_sql(PAIRED_YIELDS, shops["sample"]).to_pandas()
    [actual] = result_of("bootstrap_lift_interval", "sample").itertuples()
    assert actual.visitor_count == len(yields)
    assert 1 + actual.lift_pct / 100 == pytest.approx(
        yields.decision.sum() / yields.baseline.sum()
    )
    assert actual.lower_pct < actual.lift_pct < actual.upper_pct


def test_bootstrap_matches_naive_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(0)
    baseline = rng.exponential(30, 400) * (rng.random(400) < 0.25)
    decision = baseline * rng.lognormal(0.02, 0.2, 400)
    resamples = rng.integers(400, size=(20_000, 400))
    lifts = 100 * (
        decision[resamples].sum(axis=1) / baseline[resamples].sum(axis=1) - 1
    )
    lower, upper = np.quantile(lifts, [0.025, 0.975])
    yields = spark.createDataFrame(
        zip(range(400), baseline.tolist(), decision.tolist()),
        "visitorid long, baseline double, decision double",
    )
    actual = bootstrap_lift(yields).first()
    assert actual[2:] == pytest.approx((lower, upper), abs=(upper - lower) / 10)
    assert bootstrap_lift(yields.repartition(3)).first()[2:] == actual[2:]


def test_bootstrap_matches_normal_approximation_for_large_sample(spark):
    rng, visitors = np.random.default_rng(1), 100_000
    baseline = rng.exponential(30, visitors) * (rng.random(visitors) < 0.7)
    decision = baseline * rng.lognormal(0.02, 0.2, visitors)
    ratio = decision.sum() / baseline.sum()
    half_width = 196 * np.linalg.norm(decision - ratio * baseline) / baseline.sum()
    yields = pa.table(
        {"visitorid": range(visitors), "baseline": baseline, "decision": decision}
    )
    actual = bootstrap_lift(spark.createDataFrame(yields)).first()
    assert actual[2:] == pytest.approx(
        100 * (ratio - 1) + np.array([-half_width, half_width]), abs=half_width / 10
    )
