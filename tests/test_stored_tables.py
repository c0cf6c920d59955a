"""Stored and scratch table operations are atomic, idempotent and preserve existing data."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from shelfrank.sources.scratch import materialize, scratch_scope, get_scratch_root
from shelfrank.sources.stored import StoredTable, publish, read_published

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"VALUES {', '.join(map(str, pairs))} AS t(key, value)"
    )


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_per_label_across_instances(spark, rows, tmp_path):
    label = f"s3a://made-up/{'long/' * 80}part 1.parquet"
    for _ in range(2):
        StoredTable(spark, tmp_path, SCHEMA).append(rows((1, 1)), label)
    assert collect_sorted(StoredTable(spark, tmp_path, SCHEMA).read()) == [(1, 1)]


@pytest.fixture
def many(spark):
    """Return a base DataFrame that is larger than a few small updates combined."""
    return spark.range(100, 5000).selectExpr("id AS key", "1 AS value")


def test_failed_write_leaves_published_table_unchanged(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    publish(rows((1, 1)), tmp_path)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(4).withColumn("value", F.raise_error("stopped").cast("int")),
            tmp_path,
        )
    assert collect_sorted(read_published(spark, tmp_path)) == [(1, 1)]
    publish(rows((2, 2)), tmp_path)
    assert collect_sorted(read_published(spark, tmp_path)) == [(2, 2)]
    assert (tmp_path / "notes.txt").exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_dir = get_table_dir(materialize(outer_df, "inner"))
        assert (
            inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
