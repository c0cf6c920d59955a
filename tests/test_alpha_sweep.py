"""Test that the alpha sweep marks hits and reranks lists without reshuffling them."""

from __future__ import annotations

from shelfrank.operators.metrics import mark_hits
from shelfrank.plans import experiments
from shelfrank.queries import evaluation_sql
from tests.sql_check import assert_matches_sql
from tests.stored_runs import get_shuffle_keys, stored_run


def test_mark_hits_by_visitor_matches_by_pair(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (None, 1)]
    lists_df = spark.createDataFrame(pairs, "visitorid long, itemid long")
    purchases = [(1, 1, 2.0), (1, 1, 3.0), (1, 3, 4.0), (1, None, 5.0), (None, 1, 6.0)]
    ground_truth_df = spark.createDataFrame(
        purchases, "visitorid long, itemid long, margin double"
    )
    actual, expected = (
        mark_hits(lists_df, ground_truth_df, by_visitor) for by_visitor in (True, False)
    )
    assert sorted(map(str, actual.collect())) == sorted(map(str, expected.collect()))


def test_lists_are_not_shuffled_by_item(spark, shops, capsys):
    sweep_df = experiments.sweep_alpha(stored_run(spark, shops["small"]))
    assert get_shuffle_keys(sweep_df, capsys) == ["_buyer", "alpha", "visitorid"]
    assert_matches_sql(sweep_df, evaluation_sql.ALPHA_SWEEP, shops["small"])
