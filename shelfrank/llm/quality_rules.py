"""Interpretable quality rules, learned from labelled documents by sequential covering.

As in IREP* (Cohen, 1995), a rule is grown one threshold at a time on two thirds of the examples
and pruned on the rest. The examples it covers are removed before the next rule is learned.
Each step aggregates all labelled rows in Spark and collects only a histogram. The decision list is
applied as a single ``CASE`` expression. Only the DataFrame API is used.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.sources.scratch import materialize, scratch_scope

BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features are integers so that a threshold splits the rows exactly as it splits their histogram.
FEATURES = {
    "symbols_per_1000_words": "1000 * n_symbols div greatest(n_words, 1)",
    "repeats_per_1000_words": "1000 * n_repeat_words div greatest(n_words, 1)",
    "capitals_per_1000_chars": "1000 * n_capitals div greatest(word_chars, 1)",
    "digits_per_1000_chars": "1000 * n_digits div greatest(word_chars, 1)",
    "copies_per_1000_lines": "1000 * n_dup_lines div greatest(n_lines, 1)",
    "distinct_per_1000_words": "1000 * n_distinct_words div greatest(n_words, 1)",
    "chars_per_10_words": "10 * word_chars div greatest(n_words, 1)",
    "words_per_line": "n_words div greatest(n_lines, 1)",
    "words": "n_words",
}


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature >= threshold`` or ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: int

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _matches_rule(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule), F.lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each of which rejects the documents that meet all its conditions."""

    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Return the rejection reason: ``base``, the first matching rule as text, or null."""
        reason = F.when(F.expr(BASE_REJECT_CONDITION), "base")
        for rule in self.rules:
            reason = reason.when(_matches_rule(rule), " AND ".join(map(str, rule)))
        return reason

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``rejected_by`` to rows with text statistics.

        The base rule is evaluated first. It rejects texts with fewer than 50 words, including null
        and empty ones, and texts with more than half their words in repeated windows.
        """
        return stats_df.withColumns(
            {
                "base_failed": F.expr(BASE_REJECT_CONDITION),
                "kept": self.rejected_by().isNull(),
                "rejected_by": self.rejected_by(),
            }
        )


def _truncate_to_two_significant_digits(value: int) -> int:
    return int(str(value)[:2].ljust(len(str(value)), "0"))


def _histogram(examples: DataFrame) -> list[Row]:
    """Count bad and good examples per feature, binned to two significant digits (90 per decade)."""
    values = F.posexplode(
        F.array(*(F.expr(sql).cast("string") for sql in FEATURES.values()))
    )
    binned = examples.select("is_bad", values.alias("feature", "value")).withColumn(
        "value", F.expr("CAST(rpad(left(value, 2), length(value), '0') AS long)")
    )
    n_bad = F.count_if("is_bad").alias("bad")
    n_good = F.count_if(~F.col("is_bad")).alias("good")
    return sorted(binned.groupBy("feature", "value").agg(n_bad, n_good).collect())


def _score_conditions(
    histogram: Sequence[Row],
) -> Iterator[tuple[float, float, int, Condition]]:
    """Yield (FOIL gain, threshold margin, good examples covered, condition) for each candidate."""
    for feature, (_, bins) in zip(
        FEATURES, groupby(histogram, lambda row: row.feature)
    ):
        bins = list(bins)
        total_bad = sum(row.bad for row in bins)
        total_good = sum(row.good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            good_below = good_below + lower.good
            midpoint = _truncate_to_two_significant_digits(
                (lower.value + upper.value) // 2
            )
            threshold = midpoint if midpoint > lower.value else upper.value
            margin = (upper.value + 1) / (lower.value + 1)
            below = (bad_below, good_below)
            above = (total_bad - bad_below, total_good - good_below)
            for at_least, (bad, good) in ((False, below), (True, above)):
                if bad * total_good > total_bad * good:
                    gain = bad * math.log2(
                        bad * (total_bad + total_good) / (total_bad * (bad + good))
                    )
                    yield gain, margin, good, Condition(feature, at_least, threshold)


def _grow_rule(examples: DataFrame) -> Rule:
    """Greedily add conditions until the rule covers no good examples or no condition has a gain."""
    rule: Rule = ()
    while candidates := list(
        _score_conditions(_histogram(examples.filter(_matches_rule(rule))))
    ):
        _, _, n_good_covered, condition = max(
            candidates, key=lambda candidate: candidate[:2]
        )
        rule += (condition,)
        if not n_good_covered:
            break
    return rule


def _prune_rule(
    examples: DataFrame, in_prune_set: Column, rule: Rule, min_coverage: float
) -> Rule:
    """Return the best prefix on the pruning set, or an empty rule if it scores too low."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    score = F.when(F.col("is_bad"), 1).otherwise(-1)
    prefix_scores = examples.agg(
        *(
            F.struct(
                F.sum(
                    F.when(_matches_rule(prefix) & in_prune_set, score).otherwise(0)
                ).alias("unseen"),
                F.sum(F.when(_matches_rule(prefix), score).otherwise(0)).alias(
                    "overall"
                ),
            )
            for prefix in prefixes
        )
    ).first()
    best_prefix, best_scores = max(
        zip(prefixes, prefix_scores), key=lambda pair: pair[1].unseen
    )
    return (
        best_prefix
        if best_scores.unseen >= 0 and best_scores.overall >= min_coverage
        else ()
    )


def learn_decision_list(
    stats_df: DataFrame,
    labels: DataFrame,
    min_coverage_ratio: float = 0.002,
    max_failures: int = 2,
) -> DecisionList:
    """Learn rules that reject documents that pass the base rule but are labelled as bad.

    ``labels`` has the columns ``doc_id`` and ``quality``, where 0 means bad.

    A rule's net coverage (bad minus good examples) must be at least 2 and at least
    ``min_coverage_ratio`` of all examples, and must not be negative on the pruning set. Training
    stops when too few bad examples remain, or after ``max_failures`` rules have failed, each on a
    different grow/prune split. Ties in gain are broken by the widest threshold margin, then by
    feature order. Ties in pruning go to the shortest prefix.

    Null labels and ids are ignored, and an id with several labels takes the lowest. Every row of a
    labelled id is an example; rows are not deduplicated. If there are no bad examples, the list is
    empty and only the base rule applies.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_bad")).dropna()
    )
    base_passed = stats_df.drop("text", "is_bad").filter(
        f"NOT ({BASE_REJECT_CONDITION})"
    )
    examples = base_passed.join(doc_labels, "doc_id")
    rules: list[Rule] = []
    with scratch_scope(stats_df.sparkSession):
        uncovered = materialize(examples, "examples")
        min_coverage, failures = max(min_coverage_ratio * uncovered.count(), 2), 0
        while (
            failures < max_failures
            and uncovered.filter("is_bad").count() >= min_coverage
        ):
            in_prune_set = (
                F.pmod(F.xxhash64("doc_id", F.lit(len(rules) + failures)), 3) == 0
            )
            grown_rule = _grow_rule(uncovered.filter(~in_prune_set))
            if rule := grown_rule and _prune_rule(
                uncovered, in_prune_set, grown_rule, min_coverage
            ):
                rules.append(rule)
                uncovered = uncovered.filter(~_matches_rule(rule))
            else:
                failures += 1
    return DecisionList(tuple(rules))
