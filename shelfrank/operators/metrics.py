"""Evaluate ranked lists against held-out purchases.

One join marks the hits, one aggregation scores each list, and a second summarizes the scores.
The systems being compared are identified by key columns and scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import position_discount, round_for_report, share
from shelfrank.operators.signals import PAIR_KEYS

BASELINE = "baseline"
DECISION = "decision"

# Rank column for each of the two rankings.
RANK_COLUMNS = {BASELINE: "behavioral_rank", DECISION: "decision_rank"}

# (column, report label, decimal places) for each metric.
REPORT_METRICS = (
    ("hit_rate", "Hit Rate @{k}", 4),
    ("precision_at_k", "Precision @{k}", 4),
    ("ndcg", "NDCG @{k}", 4),
    ("mrr", "MRR @{k}", 4),
    ("margin_yield", "Margin Yield ($)", 2),
    ("position_weighted_yield", "Position-Weighted Yield ($)", 2),
)
METRICS = [column for column, _, _ in REPORT_METRICS]


def mark_hits(
    lists: DataFrame, ground_truth: DataFrame, by_visitor: bool = False
) -> DataFrame:
    """Add each pair's ground-truth ``margin`` as ``earned``, which is null for a miss.

    Set ``by_visitor`` for short lists already partitioned by visitor, so that only the ground
    truth is shuffled.
    """
    ground_truth = ground_truth.select(*PAIR_KEYS, F.col("margin").alias("earned"))
    if not by_visitor:
        return lists.join(ground_truth, PAIR_KEYS, "left")
    # Spark would treat item equality as a second join key and shuffle the lists on both keys.
    is_hit = F.expr("visitorid = _buyer AND itemid >= _bought AND itemid <= _bought")
    marked = lists.join(
        ground_truth.toDF("_buyer", "_bought", "earned"), is_hit, "left"
    )
    return marked.drop("_buyer", "_bought")


def label_combinations(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Return the Cartesian product of small label sets, for report rows shown even without data."""
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(
        *(F.explode(F.lit(list(labels))).alias(name) for name, labels in values.items())
    )


def stack(
    df: DataFrame, label_col: str, value_col: str, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Unpivot ``columns`` into one label/value row per entry, keeping the original columns."""
    entries = (
        part for name, column in columns.items() for part in (F.lit(name), column)
    )
    return df.select("*", F.explode(F.create_map(*entries)).alias(label_col, value_col))


def unpivot_list_orders(lists: DataFrame) -> DataFrame:
    """Unpivot the two rank columns into ``list_order`` and ``position``."""
    return stack(lists, "list_order", "position", RANK_COLUMNS)


def score_lists(
    marked: DataFrame,
    keys: Sequence[str],
    k: int | Column,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Score the top ``k`` positions of each list, grouped by ``keys`` and visitor.

    Precision divides by ``k`` even for a shorter list. NDCG is normalized by the ideal ordering of
    the list's own hits, so it measures ordering and not coverage. Any ``extra`` aggregates are
    appended after the score columns.
    """
    cutoff = F.lit(k)
    is_hit = F.col("earned").isNotNull() & (F.col("position") <= cutoff)
    discount = position_discount(F.col("position"))

    def sum_over_hits(value: Column) -> Column:
        return F.sum(F.when(is_hit, value).otherwise(0.0))

    hits = F.count_if(is_hit)
    ideal_dcg = F.aggregate(
        F.sequence(F.lit(1), F.greatest(hits, F.lit(1))),
        F.lit(0.0),
        lambda acc, position: acc + position_discount(position),
    )
    return marked.groupBy(*keys, "visitorid").agg(
        hits.alias("hits"),
        (hits / F.max(cutoff)).alias("precision_at_k"),
        (sum_over_hits(discount) / ideal_dcg).alias("ndcg"),
        share(F.lit(1.0), F.min(F.when(is_hit, F.col("position")))).alias(
            "reciprocal_rank"
        ),
        sum_over_hits(F.col("earned")).alias("margin_yield"),
        sum_over_hits(F.col("earned") * discount).alias("position_weighted_yield"),
        *extra,
    )


def summarize(
    scores: DataFrame,
    keys: Sequence[str],
    every: DataFrame | None = None,
    total_visitors: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate list scores into ``visitor_count``, the six metrics and any ``extra`` aggregates.

    Key values in ``every`` get a zero-filled row if they have no lists. Rates are averaged over
    visitors with a list. Pass ``total_visitors`` to count visitors without one as misses.
    """
    if every is not None:
        scores = scores.unionByName(every, allowMissingColumns=True)
    visitor_count = F.count("visitorid")

    def mean(value: Column | str) -> Column:
        return share(
            F.sum(value), visitor_count if total_visitors is None else total_visitors
        )

    return scores.groupBy(*keys).agg(
        visitor_count.alias("visitor_count"),
        mean(F.signum("hits")).alias("hit_rate"),
        mean("precision_at_k").alias("precision_at_k"),
        mean("ndcg").alias("ndcg"),
        mean("reciprocal_rank").alias("mrr"),
        F.coalesce(F.sum("margin_yield"), F.lit(0.0)).alias("margin_yield"),
        F.coalesce(F.sum("position_weighted_yield"), F.lit(0.0)).alias(
            "position_weighted_yield"
        ),
        *extra,
    )


def comparison_report(
    summary: DataFrame,
    key: str,
    baseline: str,
    decision: str,
    k: int,
    keep_empty: bool = True,
) -> DataFrame:
    """Compare two summary rows as ``metric`` and rounded ``baseline`` and ``decision`` columns.

    A missing system scores 0. Without ``keep_empty``, an empty summary gives an empty report.
    """

    def metric_value(column: str, decimals: int, system: str) -> Column:
        value = F.max(F.when(F.col(key) == system, F.col(column)))
        return round_for_report(F.coalesce(value, F.lit(0.0)), decimals)

    metric_rows = (
        F.struct(
            F.lit(label.format(k=k)).alias("metric"),
            metric_value(column, decimals, baseline).alias(BASELINE),
            metric_value(column, decimals, decision).alias(DECISION),
        )
        for column, label, decimals in REPORT_METRICS
    )
    report = summary.agg(
        F.array(*metric_rows).alias("lines"), F.count("*").alias("systems")
    )
    return report.filter(F.lit(keep_empty) | (F.col("systems") > 0)).select(
        F.inline("lines")
    )


def average_precision_and_recall(
    lists: DataFrame, ground_truth: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Compute average precision and recall for each list of at most ``k`` positions.

    Both metrics penalize missed purchases. A duplicate item counts as a hit only at its first
    position. Visitors without purchases are excluded.
    """
    purchases = ground_truth.groupBy("visitorid").agg(F.count("*").alias("purchases"))
    first_positions = (
        lists.groupBy(*keys, *PAIR_KEYS)
        .agg(F.min("position").alias("position"))
        .join(
            ground_truth.select(*PAIR_KEYS, F.lit(True).alias("is_hit")),
            PAIR_KEYS,
            "left",
        )
    )
    hit_positions = F.sort_array(
        F.collect_list(F.when(F.col("is_hit"), F.col("position")))
    )
    precisions = F.transform("places", lambda position, i: (i + 1) / position)
    precision_sum = F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x)
    return (
        first_positions.groupBy(*keys, "visitorid")
        .agg(hit_positions.alias("places"))
        .join(purchases, "visitorid")
        .select(
            *keys,
            "visitorid",
            (precision_sum / F.least("purchases", F.lit(k))).alias("average_precision"),
            (F.size("places") / F.col("purchases")).alias("recall"),
        )
    )
