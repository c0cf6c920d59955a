"""Queries that read CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.signals import with_event_time
from shelfrank.plans import jobs
from shelfrank.sources.csv_exports import Exports, read_events, unpack_archive
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.tables import read_table


def _extract_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived exports to a scratch directory and return its path."""
    path = new_scratch_path(spark, "exports")
    unpack_archive(read_table(spark, data_dir, "event_csv_lines"), path)
    return path


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with valid timestamps from all accepted exports into one typed event log."""
    return with_event_time(
        read_events(spark, _extract_exports(spark, data_dir), skip_refused=True)
    )


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation status and line counts per export, and quarantine rejected lines."""
    exports = Exports.in_archive(read_table(spark, data_dir, "event_csv_lines"))
    return jobs.audit_exports(exports, new_scratch_path(spark, "audit"))["audit"]


def csv_to_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports' interaction log and preference matrix, and return the matrix."""
    shop = jobs.Shop(_extract_exports(spark, data_dir), skip_refused=True)
    return jobs.process_log(spark, shop, new_scratch_path(spark, "processed"))[
        "preferences"
    ]


def csv_to_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV exports to the six-metric report, using synthetic margins."""
    shop = jobs.Shop(_extract_exports(spark, data_dir), skip_refused=True)
    return jobs.evaluate_log(spark, shop, new_scratch_path(spark, "evaluation"))[
        "report"
    ]
