"""Tests that experiments reuse a run's results without reprocessing its event log or offers."""

from __future__ import annotations

import pytest

from shelfrank.plans import breakdowns, experiments
from shelfrank.queries import evaluation_sql, inputs
from tests.scratch_tables import counting_tables
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def run(spark, shops):
    return inputs.holdout(spark, shops["small"])


def test_margin_source_reads_only_pairs_of_evaluated_visitors(spark, shops, run):
    result = experiments.evaluate_margin_source(
        run, inputs.catalog(spark, shops["small"])
    )
    assert not set(result.inputFiles()) & set(run.totals.inputFiles())
    assert_matches_sql(result, evaluation_sql.MARGIN_SOURCE_TRIAL, shops["small"])


def test_recall_by_stage_does_not_materialize_offers(spark, shops, run):
    with counting_tables(spark) as written_tables:
        recall = breakdowns.recall_by_stage(run)
        assert_matches_sql(recall, evaluation_sql.CANDIDATE_RECALL, shops["small"])
    assert not written_tables
