"""PageRank joins ranks to edges without reshuffling the edges."""

from __future__ import annotations

import numpy as np

from shelfrank.graph import pagerank


def test_pagerank_matches_exact_solution_without_shuffling_edges(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    one_pass = pagerank._one_pass
    plans = []

    def one_pass_spy(cells, *args, **kwargs):
        state = one_pass(cells, *args, **kwargs)
        if cells.sparkSession is session:
            state.explain()
            plans.append(capsys.readouterr().out)
        return state

    monkeypatch.setattr(pagerank, "_one_pass", one_pass_spy)
    monkeypatch.setattr(pagerank, "ROW_EDGES", 3)
    rng = np.random.default_rng(0)
    ids = [-(2**63), *range(38), 2**63 - 1]
    strengths = np.triu(rng.choice([0, 0, 1, 7], (40, 40)))
    strengths += np.triu(strengths, 1).T
    edges = session.createDataFrame(
        [(ids[a], ids[b], int(strengths[a, b])) for a, b in np.argwhere(strengths)],
        "item_id long, related_item_id long, strength long",
    )
    actual = dict(pagerank.pagerank(edges).collect())
    transitions = strengths / strengths.sum(0)
    expected = np.linalg.solve(np.eye(40) - 0.85 * transitions, np.full(40, 0.15 / 40))
    np.testing.assert_allclose([actual[item] for item in ids], expected, rtol=0.01)
    assert (
        "Exchange"
        not in plans[-1].split("ShuffledHashJoin")[1].split("InMemoryTableScan")[0]
    )
