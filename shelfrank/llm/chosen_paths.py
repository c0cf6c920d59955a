"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is first embedded as a fixed number of MinHash tokens. A run starts with all sets in one
bucket and splits it on randomly sampled tokens, ``1 / threshold`` of them on average, so that a
similar pair is expected to share one child bucket. Buckets are split recursively until they are
small, then compared pairwise on compact sketches. A dense bucket, a large one whose sets are mostly
similar, would not shrink, so it is emitted as a single candidate group. Runs are added until, given
the depths they actually reached, a pair at the threshold is found with the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_bounds, pack, iter_row_slices, unpack
from shelfrank.llm.columns import Arrays
from shelfrank.llm.words import mix, hash_multipliers
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

N_TOKENS = 128
N_VOTES = 64
EMBEDDING_SCHEMA = "tokens binary, sketch binary, votes long"
VALUES_IN_CACHE = 1 << 16
# A bucket that is still large after the first split shares a common passage and shrinks slowly, so
# split it this many times before recomputing bucket sizes.
LATER_SPLITS = 3
# A large bucket is dense if its mean similarity reaches this fraction of the threshold.
DENSE_BUCKET_RATIO = 0.8


def embed(elements: np.ndarray, bounds: np.ndarray) -> Arrays:
    """Compute MinHash ``tokens``, an 8-bit ``sketch`` and 1-bit ``votes`` for non-empty sets."""
    tokens = np.empty((len(bounds) - 1, N_TOKENS), np.uint32)
    for chunk in iter_row_slices(bounds, VALUES_IN_CACHE):
        values = elements[bounds[chunk.start] : bounds[chunk.stop]].astype(np.uint32)
        starts = bounds[chunk] - bounds[chunk.start]
        for token_idx, multiplier in enumerate(
            hash_multipliers(N_TOKENS).astype(np.uint32)
        ):
            tokens[chunk, token_idx] = np.minimum.reduceat(values * multiplier, starts)
    sketch = mix(tokens.astype(np.uint64)).astype(np.uint8)
    votes = np.packbits(sketch[:, :N_VOTES] & 1, axis=1).view(np.int64).ravel()
    row_bounds = np.arange(len(bounds)) * N_TOKENS
    return pack(tokens.ravel(), row_bounds), pack(sketch.ravel(), row_bounds), votes


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge connected components along the given edges, labeling each by its smallest member."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        left_roots = labels[left]
        right_roots = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


class RecallTracker:
    """Models the false negative rate for a pair at the threshold from its shared token count."""

    def __init__(self, threshold: float, recall: float):
        self._threshold = threshold
        self._allowed = 1 - recall
        self._chances = np.array(
            [
                math.comb(N_TOKENS, shared)
                * threshold**shared
                * (1 - threshold) ** (N_TOKENS - shared)
                for shared in range(N_TOKENS + 1)
            ]
        )
        # Allocate a quarter of the false negative budget to the sketch comparison.
        self.min_shared = int(
            np.searchsorted(np.cumsum(self._chances), self._allowed / 4)
        )

    def missed(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths all miss the pair."""
        agreement = np.arange(N_TOKENS + 1) / N_TOKENS
        min_branches, extra_prob = divmod(1 / self._threshold, 1)
        hit_probs = [np.ones(N_TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            branch_miss = 1 - agreement * hit_probs[-1]
            hit_probs.append(
                1
                - branch_miss**min_branches
                * (1 - extra_prob + extra_prob * branch_miss)
            )
        miss_probs = reduce(
            np.multiply,
            (1 - hit_probs[depth] for depth in depths),
            np.ones(N_TOKENS + 1),
        )
        miss_probs[: self.min_shared] = 1
        return float(self._chances @ miss_probs)

    def runs_needed(self, depths: list[int]) -> int:
        """Return how many more runs the target recall needs, assuming the maximum depth so far."""
        extra_runs = 0
        expected_depth = max(depths, default=1 + LATER_SPLITS)
        while self.missed(depths + [expected_depth] * extra_runs) > self._allowed:
            extra_runs += 1
        return extra_runs


def _split(members: DataFrame, threshold: float, n_splits: int) -> DataFrame:
    """Split each bucket ``n_splits`` times, on tokens sampled by hashing its ``path``."""
    min_branches, extra_prob = divmod(1 / threshold, 1)

    def hash_child_path(path: Column, branch: Column) -> Column:
        token_idx = F.pmod(F.xxhash64(path, branch), F.lit(N_TOKENS)).cast("int")
        return F.xxhash64(
            path, branch, F.substring("tokens", 4 * token_idx + 1, F.lit(4))
        )

    def expand_path(path: Column) -> Column:
        has_extra_branch = F.pmod(F.xxhash64(path), F.lit(1 << 20)) < extra_prob * (
            1 << 20
        )
        branches = F.sequence(
            F.lit(1), has_extra_branch.cast("int") + int(min_branches)
        )
        return F.transform(branches, lambda branch: hash_child_path(path, branch))

    paths = F.array("path")
    for _ in range(n_splits):
        paths = F.flatten(F.transform(paths, expand_path))
    return members.select("key", "votes", "run", F.explode(paths).alias("path"))


def _classify_buckets(large_buckets: DataFrame, threshold: float) -> DataFrame:
    """Return each bucket's minimum key (``leader``) and whether it is dense (``is_crowd``).

    The correlation of two sets' ``votes`` bits equals their similarity, so the mean square of a
    bucket's per-bit averages, scaled to [-1, 1], estimates its mean pairwise similarity.
    """
    bit_counts = [f"sum(getbit(votes, {bit}))" for bit in range(N_VOTES)]
    squares = (
        f"transform(array({', '.join(bit_counts)}), n -> pow(2 * n / size - 1, 2))"
    )
    similarity = F.expr(
        f"aggregate({squares}, 0D, (total, each) -> total + each) / {N_VOTES}"
    )
    return large_buckets.groupBy("run", "path", "size").agg(
        F.min("key").alias("leader"),
        (similarity >= DENSE_BUCKET_RATIO * threshold).alias("is_crowd"),
    )


def _compare_sketches(
    min_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each small bucket's members by pairwise sketch comparison, vectorized over buckets."""
    for batch in batches:
        keys, sketches = batch["members"].flatten().flatten()
        keys = keys.to_numpy()
        sketches = unpack(sketches)[0].reshape(-1, N_TOKENS)
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = lengths_to_bounds(sizes)[1:].repeat(sizes)
        rows = np.arange(len(keys))
        labels = np.arange(len(keys))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[rows + offset < bucket_ends[rows]]
            unmerged = rows[labels[rows] != labels[rows + offset]]
            n_shared = (sketches[unmerged] == sketches[unmerged + offset]).sum(
                axis=1, dtype=np.uint8
            )
            similar = unmerged[n_shared >= min_shared]
            labels = merge_labels(labels, similar, similar + offset)
        is_grouped = np.bincount(labels)[labels] > 1
        yield pa.record_batch(
            {"leader": keys[labels[is_grouped]], "key": keys[is_grouped]}
        )


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, max_bucket_size: int
) -> DataFrame:
    """Return candidate groups of similar sets as rows of ``leader`` and ``key``.

    ``sets`` needs a unique ``key`` and the columns from ``embed``. A set may be in several groups.
    """
    tracker, depths = RecallTracker(threshold, recall), []
    small_buckets, dense_groups = [], []
    while extra_runs := tracker.runs_needed(depths):
        active_runs = list(range(len(depths), len(depths) + extra_runs))
        depths += [0] * extra_runs
        members = sets.withColumn("run", F.explode(F.lit(active_runs))).withColumn(
            "path", F.col("run")
        )
        while active_runs:
            n_splits = LATER_SPLITS if depths[active_runs[0]] else 1
            depths = [
                depth + n_splits * (run in active_runs)
                for run, depth in enumerate(depths)
            ]
            assignments = materialize(_split(members, threshold, n_splits), "parts")
            sizes = (
                assignments.groupBy("path")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            buckets = materialize(join_skewed(assignments, sizes, "path"), "buckets")
            small_buckets.append(
                buckets.filter(F.col("size") <= max_bucket_size).select("path", "key")
            )
            large_buckets = buckets.filter(F.col("size") > max_bucket_size)
            if large_buckets.isEmpty():
                break
            bucket_stats = materialize(
                _classify_buckets(large_buckets, threshold), "verdicts"
            )
            classified = join_skewed(
                large_buckets, bucket_stats.select("path", "leader", "is_crowd"), "path"
            )
            dense_groups.append(classified.filter("is_crowd").select("leader", "key"))
            members = (
                classified.filter("NOT is_crowd")
                .select("key", "run", "path")
                .join(sets, "key")
            )
            active_runs = (
                bucket_stats.filter("NOT is_crowd").agg(F.collect_set("run")).first()[0]
            )

    sketches = reduce(DataFrame.union, small_buckets).join(
        sets.select("key", "sketch"), "key"
    )
    members = F.sort_array(F.collect_list(F.struct("key", "sketch"))).alias("members")
    compare = partial(_compare_sketches, tracker.min_shared)
    groups = (
        sketches.groupBy("path")
        .agg(members)
        .mapInArrow(compare, "leader long, key long")
    )
    return reduce(DataFrame.union, dense_groups, groups).distinct()
