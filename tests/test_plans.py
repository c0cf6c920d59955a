"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.signals import distinct_pairs
from shelfrank.plans.recommend import Recommendations, recommend
from shelfrank.queries import inputs, log
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def run(spark, shops):
    return recommend(
        inputs.events(spark, shops["small"]), inputs.catalog(spark, shops["small"])
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shops, plan):
    plan_text = plan(log.ground_truth(spark, shops["small"]), "formatted")
    pushed = re.search(r"PushedFilters: .*", plan_text)[0]
    assert (
        "EqualTo(event,transaction)" in pushed and "GreaterThan(timestamp_ms" in pushed
    )
    assert "received_at" not in plan_text and "transactionid" not in plan_text


def test_lists_plan_has_no_cross_join_or_row_wise_python_udf(run, plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan(run.lists())
    )


def test_pooling_ranking_and_reranking_share_one_shuffle(run, plan):
    candidates = repartition_for_fanout(materialize(run.offers, "offers"), "visitorid")
    assert plan(Recommendations(candidates).lists()).count("Exchange") == 1


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan):
    session = spark.newSession()
    for option, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{option}", value)
    events = session.range(60_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS visitorid", "id AS itemid"
    )
    pairs = distinct_pairs(events)
    joined = join_skewed(pairs, pairs.groupBy("visitorid").count(), "visitorid")
    totals = joined.groupBy("visitorid").agg(F.max(F.col("itemid") + F.col("count")))
    assert dict(totals.collect())[0] == 59_998 + 30_000
    assert "skew=true" in plan(totals)
