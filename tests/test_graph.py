"""Tests for graph results with no SQL equivalent, using brute force and known graph structure."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from shelfrank.graph.components import connected_components

LINKS_SCHEMA = "item_id long, related_item_id long, strength long"


def modularity(edges: pd.DataFrame, communities: pd.Series) -> float:
    src_label = edges.item_id.map(communities)
    dst_label = edges.related_item_id.map(communities)
    weights = edges.strength / edges.strength.sum()
    return (
        weights[src_label == dst_label].sum()
        - (weights.groupby(src_label).sum() ** 2).sum()
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(-100, 900), 300)
    edges = [(src, dst, 1) for src, dst in zip(chain, chain[1:])] + [(1001, 1000, 1)]
    actual = connected_components(spark.createDataFrame(edges, LINKS_SCHEMA)).collect()
    expected = [(item, min(chain), 300) for item in chain] + [
        (1000, 1000, 2),
        (1001, 1000, 2),
    ]
    assert sorted(actual) == sorted(expected)
