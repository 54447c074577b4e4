"""Compute link counts and duplicate groups for a similarity join without enumerating its pairs.

Exact duplicates are first collapsed into one ``node`` with a ``copies`` count. Each task then
processes the links within a bounded tile of nodes and emits one row per linked node, so a cluster
of a thousand near duplicates produces a thousand rows instead of half a million.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.llm.frames import materialize
from musterbook.operators.graph import contract
from musterbook.operators.joins import left_join_lookup

LINK_SUMMARY_SCHEMA = "node BIGINT, links BIGINT, root BIGINT"


def summarize_links(
    nodes: np.ndarray, copy_counts: np.ndarray, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Summarize a tile's adjacency matrix, in which a link may be set in one or both directions.

    Returns each linked ``node`` with its degree weighted by copy count (``links``) and the lowest
    node in its connected component within the tile (``root``).
    """
    adjacency = adjacency | adjacency.T
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    linked_indices = np.flatnonzero(unvisited)
    roots = nodes.copy()
    for start in linked_indices[np.argsort(nodes[linked_indices])]:
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    link_counts = np.array(
        [adjacency[row] @ copy_counts for row in linked_indices], np.int64
    )
    return {
        "node": nodes[linked_indices],
        "links": link_counts,
        "root": roots[linked_indices],
    }


def resolve_duplicate_groups(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each ``content`` with its ``n_links`` per copy and its group's minimum ``first``.

    ``nodes`` has ``content``, ``node``, ``copies`` and ``first``. Across ``summaries``, each link
    must be counted exactly once at each endpoint.
    """
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("node").agg(expr("sum(links) AS links"))
    edges = summaries.selectExpr("node AS a", "root AS b")
    components = contract(edges, materialize).join(link_counts, "node")
    labelled = materialize(
        nodes.join(components, "node", "left").selectExpr(
            "content",
            "first",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    representatives = labelled.groupBy("component").agg(expr("min(first) AS first"))
    return left_join_lookup(
        labelled.drop("first"), representatives, ["component"]
    ).drop("component")
