"""Test that holdout purchases are materialized once and Bloom prefiltering drops most unmatched rows."""

from __future__ import annotations

from collections import Counter

from shelfrank.queries import inputs
from shelfrank.shuffles import bloom_prefilter


def test_materialized_holdout_matches_source_without_rescanning_event_log(spark, shops):
    holdout_df = inputs.holdout(spark, shops["small"]).split.test
    expected_df = inputs.held_out_rows(spark, shops["small"])
    assert not set(holdout_df.inputFiles()) & set(expected_df.inputFiles())
    assert Counter(holdout_df.collect()) == Counter(expected_df.collect())


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-5000, 5000)
    keys_df = df.filter("id % 10 = 0").selectExpr("int(id) AS id")
    filtered_ids = [
        row.id for row in bloom_prefilter(df, keys_df.union(keys_df), "id").collect()
    ]
    assert {*range(-5000, 5000, 10)} <= {*filtered_ids}
    assert len(filtered_ids) == len({*filtered_ids}) < 1100
