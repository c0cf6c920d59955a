"""Tests for fast, exact results on synthetic skew where a naive join would emit billions of pairs."""

from __future__ import annotations

from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from shelfrank import Settings
from shelfrank.operators.as_of import join_as_of
from shelfrank.operators.audience import find_similar_items
from shelfrank.operators.baskets import mine_association_rules
from shelfrank.operators.neighbors import index_neighbors, strongest_related
from shelfrank.operators.profiles import build_profiles
from shelfrank.operators.tiled_join import join_in_tiles
from shelfrank.sources.scratch import materialize_all

HOT_KEY_ROWS = 100_000


@pytest.mark.parametrize("shared", [1, 2, 5])
def test_strongest_related_handles_items_shared_by_all_visitors(spark, shared):
    pairs = spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS visitorid",
        f"explode(array_append(sequence(-{shared}L, -1L), id)) AS itemid",
        "1D AS user_preference_score",
        "0 AS last_ms",
    )
    profiles, index = materialize_all(
        profiles=build_profiles(pairs), index=index_neighbors(pairs)
    )
    actual = strongest_related(profiles, index, Settings(n_per_source=3))
    is_expected_row = F.expr(
        f"itemid = rank - IF(visitorid < rank, 0, 1) AND score = {shared}"
    )
    assert actual.agg(F.count("*"), F.bool_and(is_expected_row)).first() == (
        3 * HOT_KEY_ROWS,
        True,
    )


def test_similar_items_handles_bots_that_interact_with_every_item(spark):
    visitors_expr = "IF(id = 1, sequence(0, 2), sequence(3 * id, 3 * id + 2))"
    signals = spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS itemid", f"explode(concat(array(-1, -2), {visitors_expr})) AS visitorid"
    )
    assert find_similar_items(signals, min_jaccard=0.3, min_audience=5).collect() == [
        (0, 1, 5, 1.0)
    ]


def test_association_rules_handle_very_large_order(spark, table):
    large_order = spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS itemid",
        "1 AS transactionid",
        "'transaction' AS event",
        "0 AS timestamp_ms",
    )
    small_order = table(
        "shop_events", [(1, item, "transaction", 0, 2) for item in (5, 6, -1)]
    )
    rules = mine_association_rules(
        large_order.unionByName(small_order.select(*large_order.columns))
    )
    assert sorted(rules.collect()) == [(5, 6, 2, 1.0, 1.0), (6, 5, 2, 1.0, 1.0)]


def test_tiled_join_spreads_hot_key_across_tasks_without_duplicates(strained_spark):
    df = strained_spark.range(600).selectExpr("IF(id < 500, 0, id) AS key", "id")
    pairs = join_in_tiles(df, df, "key").selectExpr(
        "a.id", "b.id AS other", "spark_partition_id() AS task"
    )
    pairs = pairs.toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["id", "other"])) == 500**2 + 100
    cores = strained_spark.sparkContext.defaultParallelism
    assert pairs.task.value_counts().max() < len(pairs) * 1.5 / cores


def test_association_rules_handle_overlapping_bulk_orders(strained_spark):
    events = strained_spark.range(900).selectExpr(
        "id % 500 + IF(id < 500, 0, 200) AS itemid",
        "id DIV 500 AS transactionid",
        "'transaction' AS event",
        "0 AS timestamp_ms",
    )
    shared_pairs = permutations(range(200, 500), 2)
    assert sorted(mine_association_rules(events).collect()) == [
        (*pair, 2, 1.0, 1.0) for pair in shared_pairs
    ]


def test_similar_items_handles_bot_dominated_audiences(strained_spark):
    visitors_expr = "sequence(20 * id, 20 * id + IF(id < 200, 0, 11))"
    signals = strained_spark.range(300).selectExpr(
        "id AS itemid",
        f"explode(concat(sequence(-4L, -1L), {visitors_expr})) AS visitorid",
    )
    actual = find_similar_items(signals, min_jaccard=0.3, min_audience=5).collect()
    assert sorted(actual) == [(*pair, 4, 4 / 6) for pair in combinations(range(200), 2)]


def test_as_of_join_handles_hot_key_on_both_sides(spark):
    events = spark.range(2 * HOT_KEY_ROWS).selectExpr("1 AS itemid", "id AS time")
    facts = spark.range(HOT_KEY_ROWS).selectExpr(
        "1 AS itemid", "2 * id AS time", "id AS margin"
    )
    actual = join_as_of(events, facts, ["itemid"], "time", "margin")
    assert actual.where("margin = time DIV 2").count() == 2 * HOT_KEY_ROWS
