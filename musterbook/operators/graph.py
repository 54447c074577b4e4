"""Connected components and label propagation over DataFrames of 64-bit node IDs.

Both algorithms iterate until convergence and checkpoint each iteration to the shared directory.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import (
    broadcast_if_small,
    left_join_lookup,
    never_broadcast,
    semi_join,
    hint_join_by_size,
    splittable_join,
)
from musterbook.operators.ranking import deduplicate_by_key
from musterbook.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to the minimum node ID in its ``component``."""
    components = contract(edges)
    min_nodes = components.groupBy("component").agg(expr("min(node) AS smallest"))
    return left_join_lookup(components, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def contract(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to a representative node of its ``component``.

    Each iteration contracts the graph by relabelling every node with the lowest-ranked ID in its
    neighbourhood and dropping self-loops. The first iteration ranks by node ID, which collapses
    star graphs immediately. Later ones rank by hash, so that even a chain shrinks by a constant
    factor each time (Bögeholz, Brand and Todor, 2018). ``store`` truncates the lineage between
    iterations.
    """
    mappings = []
    while not (edges := store(_normalize_edges(edges))).isEmpty():
        rank = f"xxhash64({len(mappings)}, {{}})" if mappings else "{}"
        min_endpoint = f"IF({rank.format('a')} <= {rank.format('b')}, a, b)"
        components = (
            edges.selectExpr(
                "explode(array(a, b)) AS node", f"{min_endpoint} AS choice"
            )
            .groupBy("node")
            .agg(expr(f"min_by(choice, {rank.format('choice')}) AS component"))
        )
        mappings.append(store(components))
        edges = renamed(renamed(edges, "a", mappings[-1]), "b", mappings[-1])

    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = renamed(mapping, "component", components)
    return store(components) if mappings else components


def renamed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS _target")
    return left_join_lookup(df, lookup_df, [column]).selectExpr(
        *(f"coalesce(_target, {c}) AS {c}" if c == column else c for c in df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def propagate_labels(memberships: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Propagate ``seed_labels`` (``node``, ``label``) breadth-first by neighbour majority vote.

    ``memberships`` has distinct (``node``, ``tie``) rows; nodes sharing a ``tie`` are neighbours.
    In each iteration (``wave``, starting at 1), an unlabelled node takes the most common label
    among its labelled neighbours, or the smallest if counts are equal. Only newly labelled nodes
    are returned.

    Neighbour pairs are never materialized. The labelled nodes of each ``tie`` are aggregated into
    bitmaps per label, whose union counts a neighbour once however many ``tie`` values it shares.
    """
    frontier = broadcast_if_small(seed_labels)
    results = []
    unlabelled_df = checkpoint(
        splittable_join(memberships, frontier, ["node"], "left_anti")
    )
    memberships = checkpoint(semi_join(memberships, unlabelled_df, ["tie"]))
    for iteration in itertools.count(1):
        # Only the frontier can vote: nodes labelled earlier have no unlabelled neighbours left.
        label_bitmaps = (
            splittable_join(memberships, frontier, ["node"], "inner")
            .groupBy("tie", "label", expr("bitmap_bucket_number(node) AS bucket"))
            .agg(expr("bitmap_construct_agg(bitmap_bit_position(node)) AS voters"))
        )
        votes = (
            splittable_join(
                unlabelled_df, never_broadcast(label_bitmaps), ["tie"], "inner"
            )
            .groupBy("node", "label", "bucket")
            .agg(expr("bitmap_count(bitmap_or_agg(voters)) AS votes"))
            .groupBy("node", "label")
            .agg(expr("sum(votes) AS votes"))
        )
        new_labels = checkpoint(
            deduplicate_by_key(votes, ["node"], ["-votes", "label"]).drop("votes")
        )
        results.append(new_labels.selectExpr("node", "label", f"{iteration} AS wave"))
        if not (count := new_labels.count()):
            return union_by_name(*results)
        frontier = hint_join_by_size(new_labels, count)
        unlabelled_df = checkpoint(
            splittable_join(unlabelled_df, frontier, ["node"], "left_anti")
        )
