"""Item graph algorithms: connected components, communities, centrality and random walks.

Each iteration step is a join and an aggregation over edges, so a high-degree item's neighbors are
never collected in one place. Each step's result is materialized to truncate the lineage.
"""
