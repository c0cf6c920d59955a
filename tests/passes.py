"""Test helper for counting how many times a job scans an input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a callable giving its scan count (rows read / row count)."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count
