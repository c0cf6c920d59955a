"""Test that results are unchanged when shuffle outputs are lost mid-job, as on executor failure."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from shelfrank.llm import queries
from shelfrank.llm.conversation_repair import repair_conversations
from shelfrank.llm.merkle import build_manifest, proof_to_hex
from shelfrank.llm.tables import read_corpus_table

POLL_SECONDS = 0.02


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister all shuffle outputs at most once per job, yielding the set of affected job IDs."""
    status = spark.sparkContext.statusTracker()
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event, affected_jobs = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            if (
                active_jobs := set(status.getActiveJobsIds())
            ) and not active_jobs & affected_jobs:
                output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )
                affected_jobs.update(active_jobs, status.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


def count_rounded_rows(rows: list) -> Counter:
    """Count occurrences of each row, rounding floats to ignore differences from summation order."""
    return Counter(
        tuple(f"{value:.5f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.language_predictions,
        queries.benchmark_matches,
        queries.byte_balanced_shards,
        queries.near_duplicate_classes,
        queries.repeated_window_removal,
        queries.quality_verdicts,
        queries.repeated_byte_removal,
        queries.exact_duplicate_groups,
    ],
)
def test_operators_recover_from_shuffle_loss(spark, corpora, rows_from, query):
    expected = count_rounded_rows(rows_from(query, "sample"))
    with losing_shuffles(spark) as jobs:
        actual = count_rounded_rows(query(spark, corpora["sample"]).collect())
    assert jobs and actual == expected


@pytest.mark.parametrize(
    ("table", "job"),
    [
        (
            "documents",
            lambda docs: build_manifest(docs).select("doc_id", "root", proof_to_hex()),
        ),
        (
            "conversations",
            lambda turns: repair_conversations(turns, segment_bytes=4000).report(),
        ),
    ],
)
def test_manifest_and_conversation_repair_recover_from_shuffle_loss(
    spark, corpora, table, job
):
    df = read_corpus_table(spark, corpora["sample"], table)
    expected = count_rounded_rows(job(df).collect())
    with losing_shuffles(spark) as jobs:
        actual = count_rounded_rows(job(df).collect())
    assert jobs and actual == expected


def test_shuffle_loss_triggers_stage_retries(spark):
    with losing_shuffles(spark) as jobs:
        df = spark.range(3000).repartition(300, "id")
        assert len(df.mapInArrow(lambda batches: batches, df.schema).collect()) == 3000
    status = spark.sparkContext.statusTracker()
    stages = [
        status.getStageInfo(stage_id)
        for job in jobs
        for stage_id in status.getJobInfo(job).stageIds
    ]
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)
