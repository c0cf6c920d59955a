"""Skew-tolerant ranks, aggregates and exact quantiles per group.

A window function sends each group to one task. That is fastest for small groups but fails on a
hot key, such as a bot with a third of the rows. :class:`Groups` uses window functions,
:class:`LargeGroups` gives the same results while distributing every group across the cluster, and
:func:`transform_by_group_size` routes each group to the right one. Keys must not be null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

Order = Sequence[Column | str]

MAX_GROUP_ROWS_OPTION = "spark.shelfrank.maxGroupRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_OPTION, "200000"))


class Accumulator(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


RUNNING_TOTAL = Accumulator(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
RUNNING_MAX = Accumulator(F.max, F.greatest)


class Groups:
    """Window operations for groups known to be small. All steps share one shuffle on the keys."""

    def __init__(self, *keys: str):
        self.keys = list(keys)

    def with_aggregates(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def with_quantiles(
        self, rows: DataFrame, quantiles: Mapping[str, tuple[str, float]]
    ) -> DataFrame:
        """Add exact quantiles, given as ``name: (column, fraction)``.

        Quantiles use linear interpolation and ignore nulls.
        """
        fractions = defaultdict(list)
        for column, fraction in quantiles.values():
            fractions[column].append(fraction)
        # One aggregate per column computes all of its quantiles with a single sort.
        percentiles = {
            f"_{column}": F.percentile(column, probs)
            for column, probs in fractions.items()
        }
        quantile_cols = {
            name: F.col(f"_{column}")[fractions[column].index(fraction)]
            for name, (column, fraction) in quantiles.items()
        }
        return (
            self.with_aggregates(rows, percentiles)
            .withColumns(quantile_cols)
            .drop(*percentiles)
        )

    def with_running(
        self,
        rows: DataFrame,
        order: Order,
        value: Column,
        name: str,
        accumulator: Accumulator = RUNNING_TOTAL,
    ) -> DataFrame:
        """Add a running aggregate of ``value`` within the group, including the current row."""
        return self.with_accumulated(rows, order, {name: (value, accumulator)})

    def with_accumulated(
        self,
        rows: DataFrame,
        order: Order,
        aggregates: Mapping[str, tuple[Column, Accumulator]],
        inclusive: bool = True,
    ) -> DataFrame:
        """Add several running aggregates, which include the current row only if ``inclusive``."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return rows.withColumns(
            {
                name: acc.aggregate(value).over(window)
                for name, (value, acc) in aggregates.items()
            }
        )

    def with_rank(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn(name, F.row_number().over(window))


class LargeGroups(Groups):
    """Distributed operations for groups of any size. With no keys, the whole table is one group."""

    def with_aggregates(self, rows, aggregates):
        """Aggregate with ``groupBy``, which combines map-side, and join the results back."""
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return self._attach(rows, rows.groupBy(*self.keys).agg(*agg_exprs))

    def with_quantiles(self, rows, quantiles):
        """Count the rows per value, and interpolate each quantile from the cumulative counts."""
        columns = sorted({column for column, _ in quantiles.values()})
        column_groups = LargeGroups(*self.keys, "_column")
        counts = (
            rows.unpivot(self.keys, columns, "_column", "_value")
            .filter(F.col("_value").isNotNull())
            .groupBy(*column_groups.keys, "_value")
            .count()
        )
        counts = column_groups.with_aggregates(
            materialize(counts, "values"), {"_size": F.sum("count")}
        )
        counts = column_groups.with_running(
            counts, ["_value"], F.col("count"), "_through"
        )

        def interpolate_quantile(column: str, fraction: float) -> Column:
            position = F.when(
                F.col("_column") == column, fraction * (F.col("_size") - 1)
            )
            lower = F.min(
                F.when(F.col("_through") > F.floor(position), F.col("_value"))
            )
            upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col("_value")))
            return lower + (upper - lower) * F.max(position % 1)

        agg_exprs = (
            interpolate_quantile(*spec).alias(name) for name, spec in quantiles.items()
        )
        return self._attach(rows, counts.groupBy(*self.keys).agg(*agg_exprs))

    def with_accumulated(self, rows, order, aggregates, inclusive=True):
        """Accumulate within range partitions, then combine with the preceding partitions' results."""
        partitioned = rows.repartitionByRange(*self.keys, *order)
        # Range bounds are sampled, so both sides of the join below must read one materialized copy.
        partitioned = materialize(
            partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
        )
        range_groups = Groups(*self.keys, "_range")

        # This window has one row per range partition, so it is small even without keys.
        preceding = Window.partitionBy(*self.keys).orderBy("_range")
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = F.struct(
            *(
                acc.aggregate(acc.aggregate(value)).over(preceding).alias(name)
                for name, (value, acc) in aggregates.items()
            )
        )
        combined = {
            name: acc.combine(F.col("_before")[name], F.col(name))
            for name, (_, acc) in aggregates.items()
        }
        return (
            range_groups.with_accumulated(partitioned, order, aggregates, inclusive)
            .join(
                partitioned.groupBy(*range_groups.keys).agg(
                    prefix_aggs.alias("_before")
                ),
                range_groups.keys,
            )
            .withColumns(combined)
            .drop("_range", "_before")
        )

    def with_rank(self, rows, order, name):
        """Compute the row number as a running count of rows."""
        ranked = self.with_running(rows, order, F.lit(1), name)
        return ranked.withColumn(name, F.col(name).cast("int"))

    def _attach(self, rows: DataFrame, group_stats: DataFrame) -> DataFrame:
        if self.keys:
            return join_skewed(
                rows, materialize(group_stats, "group-stats"), self.keys, "left"
            )
        global_stats = group_stats.select(F.struct("*")).scalar()
        return rows.withColumn("_stats", global_stats).select(*rows.columns, "_stats.*")


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    group_sizes: DataFrame | None = None,
    written: bool = False,
) -> DataFrame:
    """Apply ``transform`` with :class:`Groups` to small groups and :class:`LargeGroups` to hot keys.

    ``group_sizes`` has the keys and a ``count`` that is an upper bound on each group's size. Pass it
    when it is cheaper to compute than ``rows``. Set ``written`` if ``rows`` is already materialized,
    to avoid another copy.
    """
    keys = list(keys)
    if group_sizes is None:
        group_sizes = rows.groupBy(*keys).count()
    hot_keys = group_sizes.filter(
        F.col("count") > max_group_rows(rows.sparkSession)
    ).select(*keys)
    if hot_keys.isEmpty():
        return transform(rows, Groups(*keys))
    hot_keys = materialize(hot_keys, "hot-keys")
    rows = rows if written else materialize(rows, "mixed-groups")
    small_result = transform(rows.join(hot_keys, keys, "left_anti"), Groups(*keys))
    large_result = transform(
        join_skewed(rows, hot_keys, keys, "left_semi"), LargeGroups(*keys)
    )
    return small_result.unionByName(large_result)


def rank_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return transform_by_group_size(
        rows, keys, lambda df, groups: groups.with_rank(df, order, name), group_sizes
    )


def top_n(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, name: str | None = None
) -> DataFrame:
    """Keep each group's first ``n`` rows, numbered in the column ``name`` if one is given.

    Spark pushes a small limit below the shuffle, so a hot key shuffles at most ``n`` rows per input
    partition. Larger limits are not pushed down and fall back to :func:`rank_rows`.
    """
    rank_col = name or "_rank"
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = Groups(*keys).with_rank(rows, order, rank_col)
    else:
        ranked = rank_rows(rows, keys, order, rank_col)
    return ranked.filter(F.col(rank_col) <= n).drop("_rank")


def global_top_n(rows: DataFrame, sort_keys: Order, n: int, name: str) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered. Shuffles at most ``n`` per partition."""
    keyed = rows.select(F.struct(*sort_keys).alias("key"), F.struct("*").alias("row"))
    top_rows = (
        keyed.orderBy("key")
        .limit(n)
        .agg(F.collect_list(F.struct("key", "row")).alias("rows"))
    )
    numbered = top_rows.select(
        F.posexplode(F.sort_array("rows")["row"]).alias("index", "row")
    )
    return numbered.select("row.*", (F.col("index") + 1).alias(name))


def with_global_aggregates(
    summary: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add global aggregates to every row of a small summary, evaluating the summary only once."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = summary.agg(F.collect_list(F.struct("*")).alias("_rows"), *agg_exprs)
    return aggregated.select(F.inline("_rows"), *aggregates)
