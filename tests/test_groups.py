"""Tests that skewed groups split across tasks give the same results as the small-group path."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.as_of import join_as_of
from shelfrank.operators.groups import (
    Groups,
    LargeGroups,
    transform_by_group_size,
    global_top_n,
    top_n,
)
from tests.sql_check import assert_same_table


@pytest.fixture(scope="module")
def rows(strained_spark):
    rng = random.Random(4)
    values = [None, -1.5, 0.0, 2.0, 2.0, 2.0, *(rng.random() for _ in range(40))]
    data = [
        (rng.choice("aaaaaaaabc"), index, rng.choice(values)) for index in range(300)
    ]
    data += [("lone", 300, 1.0), ("nulls", 301, None), ("nulls", 302, None)]
    session = strained_spark.newSession()
    session.conf.set("spark.shelfrank.maxGroupRows", "45")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.createDataFrame(data, "key string, id int, value double")


STEPS = {
    "rank": lambda df, groups: groups.with_rank(df, [F.desc("value"), "id"], "out"),
    "running": lambda df, groups: groups.with_running(df, ["id"], F.col("id"), "out"),
    "aggregates": lambda df, groups: groups.with_aggregates(
        df, {"out": F.max("value")}
    ),
    "quantiles": lambda df, groups: groups.with_quantiles(
        df,
        {
            f"q{index}": ("value", q)
            for index, q in enumerate((0.0, 0.33, 0.5, 0.9, 1.0))
        },
    ),
}


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("step", STEPS)
def test_large_groups_match_window_functions(rows, step, keys):
    expected = STEPS[step](rows, Groups(*keys))
    actual = STEPS[step](rows, LargeGroups(*keys)).select(*expected.columns)
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_only_hot_keys_use_large_group_strategy(rows):
    def label_strategy(df, groups):
        return df.select("key", F.lit(type(groups).__name__).alias("way")).distinct()

    strategy_by_key = dict(
        transform_by_group_size(rows, ["key"], label_strategy).collect()
    )
    assert strategy_by_key.pop("a") == "LargeGroups"
    assert strategy_by_key == dict.fromkeys(["b", "c", "lone", "nulls"], "Groups")


@pytest.mark.parametrize("n", [2, 5000])
def test_top_n_returns_first_n_rows_per_group(rows, n):
    actual = top_n(rows, ["key"], ["id"], n, "rank").toPandas()
    expected = rows.toPandas().sort_values("id").groupby("key").head(n)
    assert sorted(actual.id) == list(expected.id)
    assert list(actual.sort_values("id")["rank"]) == list(
        expected.groupby("key").cumcount() + 1
    )


def test_global_top_n_ranks_first_n_rows(rows):
    actual = global_top_n(rows, [-F.col("id")], 2, "rank")
    assert sorted(actual.select("rank", "id").collect()) == [(1, 302), (2, 301)]


def test_as_of_join_matches_latest_fact_for_regular_and_hot_keys(rows):
    spark, rng = rows.sparkSession, random.Random(1)
    facts = {(rng.choice("ab"), rng.randrange(-50, 50)): value for value in range(12)}
    lookups = [
        (rng.choice("aaaabc"), rng.randrange(-60, 60)) for _ in range(99)
    ] + list(facts)
    actual = join_as_of(
        spark.createDataFrame(lookups, "key string, time long"),
        spark.createDataFrame(
            [(*k, v) for k, v in facts.items()], ["key", "time", "value"]
        ),
        ["key"],
        "time",
        "value",
    )

    def get_latest(key, time):
        return facts.get(
            max((k for k in facts if k[0] == key and k[1] <= time), default=None)
        )

    assert sorted(map(tuple, actual.collect())) == sorted(
        (*row, get_latest(*row)) for row in lookups
    )
