"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Edges are stored as ``low`` and ``high`` ids and rewired toward smaller ids until each component is
a star centered on its minimum id. A path of ``n`` items takes about ``log n`` iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cooccurrence import EDGE
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize


def _with_min_neighbor(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add a ``least`` column with the minimum id among ``endpoint`` and its neighbors."""
    min_neighbors = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return join_skewed(edges, min_neighbors, endpoint, "left").withColumn(
        "least", F.coalesce("least", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each item's higher-id neighbors to the minimum id in its neighborhood."""
    return _with_min_neighbor(edges, "low").selectExpr("least AS low", "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each item and its lower-id neighbors to the minimum id in its neighborhood."""
    rewired = _with_min_neighbor(edges, "high").selectExpr(
        "least", "IF(low = least, high, low)"
    )
    return rewired.toDF("low", "high").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every item with a lower-id neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "itemid")
    )
    degrees = endpoints.groupBy("itemid").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each item in ``edges`` with its component's minimum item id and size."""
    ordered_edges = edges.select(
        F.least(*EDGE).alias("low"), F.greatest(*EDGE).alias("high")
    )
    stars = materialize(ordered_edges, "stars")
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)), "stars")
    sizes = stars.groupBy("low").agg((F.count("*") + 1).alias("component_size"))
    members = join_skewed(stars, sizes, "low").unionByName(
        sizes.withColumn("high", F.col("low"))
    )
    return members.selectExpr("high AS itemid", "low AS component_id", "component_size")
