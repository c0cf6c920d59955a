"""Test helper for tracking the intermediate tables a job writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from shelfrank.sources.scratch import new_scratch_path, scratch_scope


@contextmanager
def counting_tables(spark: SparkSession) -> Iterator[Counter]:
    """Count, by label, the scratch tables that remain when the ``with`` block exits."""
    label_counts = Counter()
    with scratch_scope(spark):
        yield label_counts
        scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
        label_counts.update(
            table.name.rpartition("-")[0] for table in scratch_dir.iterdir()
        )
