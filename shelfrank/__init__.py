"""Margin-aware product recommendations and their offline evaluation, on Apache Spark."""

from shelfrank.config import Settings, Weights

__all__ = ["Settings", "Weights"]
