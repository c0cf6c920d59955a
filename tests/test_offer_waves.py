"""Tests that processing a large audience in batches (waves) produces the same rows."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from shelfrank.plans import retrieval
from shelfrank.plans.recommend import recommend
from shelfrank.sources.scratch import new_scratch_path, scratch_scope
from shelfrank.sources.stored import publish, publish_parts, read_published
from tests.sql_check import assert_matches_sql

WAVES = 2


@pytest.fixture
def check_waves(spark, shops, monkeypatch):
    """Return a helper asserting that a query writes once per wave and matches its reference SQL."""
    monkeypatch.setattr(retrieval, "WAVE_OFFERS_PER_CORE", 1)
    monkeypatch.setattr(retrieval, "MAX_WAVES", WAVES)

    def check(query, sql: str) -> None:
        df = query(spark.newSession(), shops["small"])
        write_ids = {re.search(r"/part-\d+-(\w+)", file)[1] for file in df.inputFiles()}
        assert len(write_ids) == WAVES
        assert_matches_sql(df, sql, shops["small"])

    return check


def test_publish_is_atomic_when_a_wave_fails(spark, tmp_path):
    session = spark.newSession()
    publish(session.range(1), tmp_path)
    failing_df = session.range(1).selectExpr(
        "nvl(bigint(raise_error('stopped')), 0) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        publish_parts([session.range(5, 9), failing_df], tmp_path)
    assert read_published(session, tmp_path).collect() == [(0,)]


@pytest.mark.usefixtures("check_waves")
def test_waves_do_not_recompute_neighbor_search(table, capsys):
    run = recommend(
        table("shop_events", [(1, 5, "view", 0), (1, 6, "view", 0), (2, 5, "view", 0)])
    )
    run.retrieval.waves()[1].explain()
    assert "InArrow" not in capsys.readouterr().out
