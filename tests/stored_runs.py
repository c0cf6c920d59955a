"""Test helpers for inspecting an experiment's shuffles downstream of materialized offers."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.holdout import Holdout
from shelfrank.plans.recommend import Recommendations
from shelfrank.queries import inputs
from shelfrank.shuffles import repartition_for_fanout
from shelfrank.sources.scratch import materialize


@cache
def stored_run(spark: SparkSession, data_dir: str) -> Holdout:
    """Return a run with materialized offers, treating ground truth as too large to broadcast."""
    session = spark.newSession()
    run = inputs.holdout(session, data_dir)
    offers_df = repartition_for_fanout(
        materialize(run.recommendations.offers, "offers"), "visitorid"
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return replace(run, recommendations=Recommendations(offers_df))


def get_shuffle_keys(df: DataFrame, capsys) -> list[str]:
    """Return a sorted list of the partition keys of each hash shuffle in the plan of ``df``."""
    df.explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", capsys.readouterr().out)
    return sorted(",".join(re.findall(r"(\w+)#", keys)) for keys in shuffles)
