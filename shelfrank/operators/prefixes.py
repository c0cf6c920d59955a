"""Prefix aggregation that avoids joining each prefix to all of its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _with_blocks(df: DataFrame, length_col: str, block_expr: str) -> DataFrame:
    """Explode rows into one ``level`` per bit of ``length_col``, keeping even ``block`` values."""
    levels = F.explode(F.sequence(F.lit(0), F.length(F.bin(length_col)) - 1))
    return (
        df.withColumn("level", levels)
        .withColumn("block", F.expr(block_expr))
        .filter("block % 2 = 0")
    )


def summarize_prefixes(
    rows: DataFrame,
    prefixes: DataFrame,
    key: str,
    summarize: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Join each prefix to the block summaries covering the first ``length`` rows of its key.

    Rows have a 1-based ``position``. As in a Fenwick tree, they are summarized in blocks whose
    sizes are powers of two, and a prefix consists of one block per set bit of its length.
    ``summarize`` receives the rows and the block key columns, and must return few rows per block.
    """
    max_lengths = prefixes.groupBy(key).agg(F.max("length").alias("longest"))
    in_range = join_skewed(rows, max_lengths, key).filter("position <= longest")
    block_keys = [key, "level", "block"]
    summaries = summarize(
        _with_blocks(in_range, "longest", "shiftright(position - 1, level)"), block_keys
    )
    prefix_blocks = _with_blocks(prefixes, "length", "shiftright(length, level) - 1")
    return join_skewed(
        prefix_blocks, materialize(summaries, "summaries"), block_keys
    ).drop("level", "block")
