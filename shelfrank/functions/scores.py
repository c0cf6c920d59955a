"""Numeric column expressions shared by the ranking, decision and evaluation operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.events import DAY_MS


def min_max_scale(
    value: Column, low: Column, high: Column, if_constant: float = 0.0
) -> Column:
    """Scale ``value`` from [low, high] to [0, 1], or return ``if_constant`` if low equals high."""
    return F.when(high == low, if_constant).otherwise((value - low) / (high - low))


def score_sort_key(score: Column, decimals: int = 12) -> Column:
    """Return a sort key that compares scores as if rounded to ``decimals`` places.

    This keeps floating-point noise from affecting the order. ``round`` would also work, but it
    allocates a decimal object for every row.
    """
    return F.rint(score * 10.0**decimals)


def decay(age_ms: Column, half_life_days: float | Column) -> Column:
    """Return the exponential decay factor: 1 at age 0, halving with every half-life."""
    return F.pow(0.5, age_ms / DAY_MS / half_life_days)


def position_discount(position: Column) -> Column:
    """Return the logarithmic (DCG) discount for a one-based list position."""
    return 1.0 / F.log2(position + 1)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of an array column."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def lift_percent(baseline: Column, treatment: Column) -> Column:
    """Return the percentage lift over the baseline, or 0 if the baseline is not positive."""
    return F.when(baseline > 0, 100 * (treatment - baseline) / baseline).otherwise(0.0)


def round_for_report(value: Column, decimals: int) -> Column:
    """Round half to even, after removing floating-point noise caused by summation order."""
    return F.bround(F.bround(value, decimals + 6), decimals)
