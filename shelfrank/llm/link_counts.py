"""Count verified near-duplicate links within candidate groups without materializing the pairs.

Each text has one primary group (``home``), shared with the texts it most likely resembles. Primary
groups are hash-partitioned into parts, and a *tile* compares one pair of parts. Each pair of texts
is therefore compared in a single tile, however many candidate groups contain it, and a tile returns
one row per text.

In a large group, the texts close to the center (the shingles most members share) are all linked to
each other. This *core* becomes a separate primary group whose internal links are counted without
comparisons. If the non-core remainder is also large, only one representative of each set of
equivalent texts (see ``twins``) is sent to the tiles.

Within a large group, a text is shuffled as the few shingles by which it differs from the center.
The group then uses just enough parts to give every task a tile, so a text's replication factor
does not grow with the group until the differences exceed ``PART_BYTES`` per part.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.chosen_paths import merge_labels
from shelfrank.llm.shingles import Similarity
from shelfrank.llm.twins import EquivalentTexts
from shelfrank.operators.groups import top_n
from shelfrank.shuffles import join_skewed, repartition_for_fanout
from shelfrank.sources.scratch import materialize

PART_BYTES = 4 << 20
# Number of texts sampled to estimate a large group's center. The center does not affect the links.
CENTER_SAMPLE_SIZE = 7
# Finding equivalent texts costs as much as replicating each text to a few tiles, so it only pays
# off for non-core groups with more parts than this. The links are the same either way.
PART_COUNT_THRESHOLD = 16


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_parts(members: DataFrame, part_rows: int) -> DataFrame:
    """Count parts per primary group: ``n_parts`` for texts, ``n_inner_parts`` for differences."""
    n_parts = F.ceil(
        F.greatest(F.count("*") / part_rows, F.sum("n_bytes") / PART_BYTES)
    )
    n_by_tasks = F.least(
        n_parts, F.lit(math.ceil(math.sqrt(2 * _get_shuffle_partitions(members))))
    )
    n_by_size = F.ceil(F.sum(F.octet_length("difference")) / PART_BYTES)
    return members.groupBy("home").agg(
        n_parts.alias("n_parts"),
        F.greatest(n_by_tasks, n_by_size).alias("n_inner_parts"),
    )


def _assign_part(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), n_parts).alias("part")


def _explode_parts(n_parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part")


def _with_cores(
    members: DataFrame, similarity: Similarity, part_rows: int
) -> DataFrame:
    """Compute ``difference`` and ``excess`` in large groups and move central texts to the core."""
    large = materialize(
        _count_parts(members, part_rows).filter("n_parts > 1"), "crowded"
    )
    if large.isEmpty():
        return members

    def add_differences(part: pa.Table) -> pa.Table:
        sample = part.filter(pc.field("votes"))
        rows = part.filter(~pc.field("votes"))
        differences, excess = similarity.differences(rows["text"], sample["text"])
        return rows.append_column("difference", [differences]).append_column(
            "excess", [excess]
        )

    candidates = join_skewed(members.drop("difference", "excess"), large, "home")
    sample = top_n(candidates, ["home"], ["digest"], CENTER_SAMPLE_SIZE)
    parts = candidates.select(
        "*", _assign_part(F.col("n_parts")), F.lit(False).alias("votes")
    ).union(
        sample.select(
            *candidates.columns, _explode_parts(F.col("n_parts")), F.lit(True)
        )
    )
    schema = (
        StructType(list(parts.schema)).add("difference", "binary").add("excess", "long")
    )
    with_differences = parts.groupBy("home", "part").applyInArrow(
        add_differences, schema
    )
    primary_group = F.expr("struct(home.leader, excess <= 0 AS is_core)")
    updated = with_differences.withColumn("home", primary_group).select(
        *members.columns
    )
    return materialize(
        join_skewed(members, large, "home", "anti").unionByName(updated), "members"
    )


def _find_equivalent_texts(
    members: DataFrame, groups: DataFrame, similarity: Similarity, part_rows: int
) -> EquivalentTexts | None:
    """Find equivalent texts in large non-core groups, or return None if there is no such group.

    Equivalence is evaluated against every text that shares a candidate group with one of them.
    """
    sizes = _count_parts(members.filter("NOT home.is_core"), part_rows)
    large = sizes.filter(F.col("n_parts") > PART_COUNT_THRESHOLD)
    if large.isEmpty():
        return None
    non_core = join_skewed(members, large, "home", "semi")
    leaders = groups.join(non_core, "key", "semi").select("leader").distinct()
    neighbors = members.join(join_skewed(groups, leaders, "leader"), "key", "semi")
    return EquivalentTexts(non_core, neighbors, similarity)


def _count_core_links(members: DataFrame) -> DataFrame:
    cores = members.filter("home.is_core").select("home.leader", "key", "copies")
    totals = cores.groupBy("leader").agg(
        F.sum("copies").alias("n"), F.min("key").alias("reaches")
    )
    counts = join_skewed(cores, totals, "leader").selectExpr(
        "key", "n - copies AS links", "reaches"
    )
    return counts.filter("links > 0")


def _assign_tiles(members: DataFrame, groups: DataFrame, part_rows: int) -> DataFrame:
    """Replicate each text to every part of the primary groups it shares a candidate group with.

    Its ``side`` in a ``tile`` is -1 or 1, or 0 when a part is compared with itself.
    """
    sizes = _count_parts(members, part_rows)
    overlaps = join_skewed(groups, members, "key").select("leader", "home").distinct()
    targets = (
        join_skewed(groups, join_skewed(overlaps, sizes, "home"), "leader")
        .groupBy("key")
        .agg(F.collect_set(F.struct(*sizes.columns)).alias("homes"))
    )
    sources = join_skewed(members, sizes, "home").withColumn(
        "origin", F.struct(*sizes.columns)
    )
    replicas = (
        repartition_for_fanout(sources, "key")
        .join(targets, "key")
        .withColumn("goal", F.explode("homes"))
    )
    is_inner = F.expr("goal.home.leader = home.leader AND difference IS NOT NULL")

    def get_n_parts(col_name: str) -> Column:
        return F.when(is_inner, F.col(col_name).n_inner_parts).otherwise(
            F.col(col_name).n_parts
        )

    replicas = replicas.filter("NOT (goal.home = home AND home.is_core)")
    replicas = replicas.select("*", _explode_parts(get_n_parts("goal")))
    src = F.struct("home", _assign_part(get_n_parts("origin")))
    dst = F.struct("goal.home", "part")
    low = F.least(src, dst)
    high = F.greatest(src, dst)
    # Large groups have the biggest tiles, so assign them to tasks round-robin to avoid skew.
    n_tasks = _get_shuffle_partitions(members)
    indices = [2 * side.part + side.home.is_core.cast("int") for side in (src, dst)]
    offset = F.shiftright(
        F.greatest(*indices) * (F.greatest(*indices) + 1), 1
    ) + F.least(*indices)
    first_task = F.hash(low.home.leader, high.home.leader)
    return replicas.select(
        F.pmod(first_task + offset, F.lit(n_tasks)).cast("int").alias("task"),
        F.struct(low, high).cast("string").alias("tile"),
        F.when(src < dst, -1).when(src > dst, 1).otherwise(0).alias("side"),
        "key",
        "copies",
        "excess",
        F.when(is_inner, F.col("difference")).alias("difference"),
        F.when(~is_inner, F.col("text")).alias("text"),
    ).repartitionById(n_tasks, "task")


def _compare_tile(similarity: Similarity, batch_rows: int, tile: pa.Table) -> pa.Table:
    """Compare the sides of a tile, one pair of row batches at a time."""
    tile = tile.sort_by("key")
    keys, copies, sides = (tile[name].to_numpy() for name in ("key", "copies", "side"))
    batches = [
        batch
        for side_indices in (np.flatnonzero(sides == side) for side in np.unique(sides))
        for batch in np.array_split(
            side_indices, max(round(len(side_indices) / batch_rows), 1)
        )
    ]
    labels = np.arange(len(keys))
    links = np.zeros(len(keys), np.int64)
    for left, right in combinations_with_replacement(batches, 2):
        if sides[left[0]] != -sides[right[0]]:
            continue
        rows = tile.take(left if left is right else np.r_[left, right])
        if rows["text"].null_count:
            linked = similarity.links_by_difference(
                rows["difference"], rows["excess"].to_numpy()
            )
        else:
            linked = similarity.links(rows["text"])
        linked = np.triu(linked) if left is right else linked[: len(left), len(left) :]
        links[left] += linked @ copies[right]
        links[right] += copies[left] @ linked
        left_idx, right_idx = np.nonzero(linked)
        labels = merge_labels(labels, left[left_idx], right[right_idx])
    return pa.table({"key": keys, "links": links, "reaches": keys[labels]}).filter(
        links > 0
    )


class LinkCounter:
    """Counts links within ``groups`` (``leader``, ``key``), which should be materialized.

    ``texts`` has each key's ``digest``, number of ``copies``, ``text`` and the ``leader`` of its
    primary group.
    """

    def __init__(
        self,
        groups: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        part_rows: int,
    ):
        self._similarity = similarity
        self._part_rows = part_rows
        primary_group = F.struct("leader", F.lit(False).alias("is_core")).alias("home")
        members = texts.select(
            "key",
            primary_group,
            "digest",
            "copies",
            "text",
            F.octet_length("text").alias("n_bytes"),
            F.expr("binary(NULL) AS difference"),
            F.expr("bigint(NULL) AS excess"),
        )
        self._members = _with_cores(
            materialize(members, "members"), similarity, part_rows
        )
        self._twins = _find_equivalent_texts(
            self._members, groups, similarity, part_rows
        )
        if self._twins:
            self._members = materialize(self._twins.merge(self._members), "members")
            groups = materialize(self._twins.redirect(groups), "groups")
        self.tiles = _assign_tiles(self._members, groups, part_rows)

    def counts(self) -> DataFrame:
        """Return partial ``links`` counts per ``key``, with a connected key ``reaches <= key``."""
        similarity = self._similarity
        part_rows = self._part_rows
        tile_counts = self.tiles.groupBy("task", "tile").applyInArrow(
            lambda tile: _compare_tile(similarity, part_rows, tile),
            "key long, links long, reaches long",
        )
        counts = tile_counts.union(_count_core_links(self._members))
        return self._twins.hand_out(counts) if self._twins else counts
