"""Exact near-duplicate detection for embeddings using dual-tree traversal.

The upper levels of the tree are Spark DataFrames. An oversized cell is split around pivots into
balls of half its radius and their outer shells, and covering radii are used to prune cell pairs or
accept them in full. For each remaining pair, both cells are shuffled as packed rows to a single
task, which builds a cover tree for each and continues the traversal locally.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.functions.sql import evaluate_once, quoted
from musterbook.llm.cover_tree import TOLERANCE, CoverTree, chord_distance, close_pairs
from musterbook.llm.frames import map_tiles, materialize
from musterbook.llm.links import (
    LINK_SUMMARY_SCHEMA,
    resolve_duplicate_groups,
    summarize_links,
)
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import left_join_lookup, splittable_join
from musterbook.operators.ranking import top_n_per_key

CELL_VECTORS = 2048

_MAX_PIVOTS = 32
# A cell is replicated for every pair it belongs to, so prefer fewer, fuller cells. These are the
# target fill factor for a split and the minimum fill factor required to create a new cell.
_AIMED_FILL, _LEAST_FILL = 0.85, 0.25


class CosineJoin:
    """A cosine similarity self-join of ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked if their similarity, computed in double precision, is at least
    ``min_cosine``. If ``within`` names a column, only rows with the same non-null value in it are
    compared. Vectors that are null, empty or zero, or have a null or non-finite component, are
    never linked, nor are vectors of different dimensions. Identical valid vectors, including
    duplicate rows, are always linked. Other columns are ignored. A task holds two cells of at most
    ``cell_vectors`` vectors each.
    """

    def __init__(
        self,
        vectors: DataFrame,
        min_cosine: float = 0.93,
        within: str | None = None,
        cell_vectors: int = CELL_VECTORS,
    ) -> None:
        if not -1 < min_cosine <= 1 or cell_vectors < 1:
            raise InputError(
                "min_cosine must be over -1 and at most 1, and cell_vectors positive"
            )
        self._min_cosine = min_cosine
        self._rows = materialize(_unit_vectors(vectors, within))
        agg_exprs = [
            "count(*) AS copies",
            "min(vec_id) AS first",
            "first(vector) AS vector",
        ]
        self._nodes = materialize(
            self._rows.filter("vector IS NOT NULL")
            .groupBy("content", "cell")
            .agg(*map(expr, agg_exprs))
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        self._points, self._cell_pairs = _partition_into_cells(
            self._nodes, chord_distance(min_cosine), cell_vectors
        )

    def groups(self) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts links to other rows. ``component_id`` is the lowest id in the row's
        connected component, and rows with that id are kept. A row with a null id is never kept.
        Empty input gives empty output.
        """
        candidate_tiles = self._tiles(self._cell_pairs.filter("NOT certain"))
        summaries = map_tiles(
            candidate_tiles,
            ["a", "b"],
            partial(_summarize_tile_links, self._min_cosine),
            LINK_SUMMARY_SCHEMA,
        )
        groups = resolve_duplicate_groups(
            self._nodes, summaries.union(self._tally_whole_cells())
        )
        return (
            left_join_lookup(
                self._rows.select("vec_id", "content"), groups, ["content"]
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first, vec_id) AS component_id",
            )
            .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
        )

    def pairs(self) -> DataFrame:
        """Return links as ``vec_a`` and ``vec_b``, collapsing identical vectors to their lowest id."""
        tiles = self._tiles(self._cell_pairs)
        pairs = map_tiles(
            tiles, ["a", "b"], partial(_list_pairs, self._min_cosine), "a LONG, b LONG"
        )
        for side in "ab":
            pairs = left_join_lookup(
                pairs,
                self._nodes.selectExpr(f"node {side}", f"first {side}_id"),
                [side],
            )
        return pairs.selectExpr("sort_array(array(a_id, b_id)) AS ids").selectExpr(
            "ids[0] AS vec_a", "ids[1] AS vec_b"
        )

    def _tiles(self, cell_pairs: DataFrame) -> DataFrame:
        """Return one row per distinct cell in each pair, with its points packed into arrays."""
        pair_cells = cell_pairs.selectExpr(
            "a", "b", "explode(array_distinct(array(a, b))) AS cell"
        )
        packed = (
            self._points.groupBy("cell")
            .agg(expr("collect_list(struct(node, copies, vector)) AS points"))
            .selectExpr(
                "cell",
                "points.node",
                "points.copies",
                "flatten(points.vector) AS vectors",
            )
        )
        return splittable_join(packed, pair_cells, ["cell"], "inner")

    def _tally_whole_cells(self) -> DataFrame:
        """Summarize links for cell pairs whose vectors all match, using only per-cell aggregates."""
        totals = self._points.groupBy(expr("cell AS facing")).agg(
            expr("sum(copies) AS links"), expr("min(node) AS root")
        )
        accepted_pairs = self._cell_pairs.filter("certain")
        edges = accepted_pairs.selectExpr("a AS cell", "b AS facing").union(
            accepted_pairs.select("b", "a")
        )
        edges = left_join_lookup(edges.distinct(), totals, ["facing"])
        neighbour_totals = edges.groupBy("cell").agg(
            *map(
                expr,
                ["sum(links) links", "min(root) root", "any(cell = facing) itself"],
            )
        )
        members = splittable_join(self._points, neighbour_totals, ["cell"], "inner")
        root_edges = left_join_lookup(
            edges, totals.selectExpr("facing AS cell", "root AS node"), ["cell"]
        )
        return members.selectExpr(
            "node", "links - IF(itself, copies, 0)", "root"
        ).union(root_edges.selectExpr("node", "0L", "root"))


def _unit_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return ``vec_id``, root ``cell``, ``content`` hash and unit ``vector`` (null if invalid)."""
    required_columns = ["vec_id", "embedding", *filter(None, [within])]
    is_valid = (
        "scope IS NOT NULL AND forall(raw, x -> x IS NOT NULL) "
        "AND largest > 0 AND largest < double('infinity')"
    )
    return (
        require_columns(vectors, required_columns, "the table of embeddings")
        .selectExpr(
            "vec_id",
            f"{quoted(within) if within else 0} AS scope",
            "CAST(embedding AS ARRAY<DOUBLE>) AS raw",
        )
        # Scale by the largest absolute component first so that squaring cannot overflow or underflow.
        .selectExpr(
            "*", f"{evaluate_once('array_max(transform(raw, x -> abs(x)))')} AS largest"
        )
        .selectExpr(
            "*", f"IF({is_valid}, transform(raw, x -> x / largest), NULL) AS scaled"
        )
        .selectExpr(
            "*",
            f"{evaluate_once('sqrt(aggregate(scaled, 0D, (sum, x) -> sum + x * x))')} AS norm",
        )
        .selectExpr(
            "vec_id",
            "xxhash64(scope, size(raw)) AS cell",
            "array(xxhash64(0, scope, scaled), xxhash64(1, scope, scaled)) AS content",
            "transform(scaled, x -> x / norm) AS vector",
        )
    )


def _distance(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d))"


def _partition_into_cells(
    nodes: DataFrame, max_distance: float, cell_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points assigned to size-bounded cells, and candidate cell pairs (``a``, ``b``)."""
    points = nodes.select("cell", "node", "copies", "vector").selectExpr(
        "*", "node AS pivot", "2D AS distance"
    )
    cells = (
        points.groupBy("cell").count().selectExpr("*", "2D AS radius", "false AS stuck")
    )
    pairs = cells.selectExpr("cell AS a", "cell AS b", "false AS certain")
    for level in count():
        if (oversized_cells := cells.filter(f"count > {cell_vectors}")).isEmpty():
            return points, pairs
        points = _split(points, oversized_cells, level, cell_vectors)
        cells = materialize(_summarize_cells(points, cells))
        for side in "ab":
            child_expr = f"struct(cell, centre, radius) AS {side}_child"
            pairs = splittable_join(
                pairs, cells.selectExpr(f"parent {side}", child_expr), [side], "inner"
            )
        pairs = materialize(
            pairs.filter("a != b OR a_child.cell <= b_child.cell")
            .selectExpr(
                "a_child.cell AS a",
                "b_child.cell AS b",
                f"a_child.radius + b_child.radius + {TOLERANCE} AS margin",
                f"{evaluate_once(_distance('a_child.centre', 'b_child.centre'))} AS gap",
            )
            .filter(f"gap - margin <= {max_distance}D")
            .selectExpr("a", "b", f"gap + margin <= {max_distance}D AS certain")
        )


def _split(
    points: DataFrame, oversized_cells: DataFrame, level: int, cell_vectors: int
) -> DataFrame:
    """Reassign the points in ``oversized_cells`` to the ball or shell of their nearest pivot.

    An undersized ball is merged with its shell, and undersized shells remain in the parent cell
    with its existing centre. If a split leaves most points in one cell, as with equidistant points,
    the next split assigns them to pivots by hash. Radii are computed after assignment, so the
    distance bounds hold in both cases.
    """
    oversized_cells = oversized_cells.select("cell", "count", "radius", "stuck")
    pivot_candidates = splittable_join(points, oversized_cells, ["cell"], "inner")
    pivots = (
        top_n_per_key(
            pivot_candidates,
            ["cell"],
            [f"xxhash64({level}, node)"],
            _MAX_PIVOTS,
            "rank",
        )
        .filter(f"rank <= ceil(count / {_AIMED_FILL * cell_vectors}D)")
        .groupBy("cell", "count", "radius", "stuck")
        .agg(expr("collect_list(struct(node, vector)) AS pivots"))
    )
    distances = f"transform(pivots, p -> {_distance('vector', 'p.vector')})"
    sort_key = (
        "named_struct('other', p.node != node, 'rank', IF(stuck, 0D, gap), "
        f"'draw', xxhash64({level}, node, p.node), 'pivot', p.node, 'distance', gap)"
    )
    assignments = materialize(
        left_join_lookup(points, pivots, ["cell"])
        .selectExpr(
            "*",
            f"array_min(zip_with(pivots, {distances}, (p, gap) -> {sort_key})) AS best",
        )
        .selectExpr(
            *("cell", "node", "copies", "vector", "pivot", "distance"),
            *("best.pivot AS nearest", "best.distance AS gap"),
            "best.distance <= radius / 2 AS near",
        )
    )
    min_cell_size = f"{_LEAST_FILL * cell_vectors}D"
    has_ball = f"count_if(near) >= {min_cell_size}"
    size_flags = assignments.groupBy("nearest").agg(
        expr(f"{has_ball} AS has_ball"),
        expr(
            f"count(*) - IF({has_ball}, count_if(near), 0) >= {min_cell_size} AS has_shell"
        ),
    )
    should_reassign = "near AND has_ball OR has_shell"
    return left_join_lookup(
        assignments, materialize(size_flags), ["nearest"]
    ).selectExpr(
        "cell AS parent",
        f"IF({should_reassign}, xxhash64({level}, nearest, near AND has_ball), cell) AS cell",
        *("node", "copies", "vector"),
        f"IF({should_reassign}, nearest, pivot) AS pivot",
        f"IF({should_reassign}, gap, distance) AS distance",
    )


def _summarize_cells(points: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``parent``, ``count``, ``centre`` and covering ``radius``."""
    cells = points.groupBy("parent", "cell").agg(
        *map(
            expr, ["count(*) AS count", "max(distance) AS radius", "min(pivot) AS node"]
        )
    )
    cells = left_join_lookup(
        cells, parents.selectExpr("cell AS parent", "count AS before"), ["parent"]
    )
    return (
        points.select("node", "vector")
        .join(cells, "node")
        .selectExpr(
            *("parent", "cell", "count", "radius"),
            "vector AS centre",
            "count > 0.75 * before AS stuck",
        )
    )


def _build_adjacency_matrix(min_cosine: float, tile: pa.Table) -> np.ndarray:
    """Build a square adjacency matrix of links within a tile's only cell or between its two cells."""
    first_tree, *other_trees = (
        CoverTree(vectors.values.to_numpy().reshape(len(nodes), -1))
        for vectors, nodes in zip(tile["vectors"], tile["node"])
    )
    if not other_trees:
        return np.triu(close_pairs(first_tree, first_tree, min_cosine), 1)
    cross_links = close_pairs(first_tree, other_trees[0], min_cosine)
    return np.pad(cross_links, [(0, cross_links.shape[1]), (cross_links.shape[0], 0)])


def _unpacked(tile: pa.Table, column: str) -> np.ndarray:
    return tile[column].combine_chunks().flatten().to_numpy()


def _summarize_tile_links(min_cosine: float, tile: pa.Table) -> dict:
    return summarize_links(
        _unpacked(tile, "node"),
        _unpacked(tile, "copies"),
        _build_adjacency_matrix(min_cosine, tile),
    )


def _list_pairs(min_cosine: float, tile: pa.Table) -> dict:
    nodes, (a, b) = _unpacked(tile, "node"), np.nonzero(
        _build_adjacency_matrix(min_cosine, tile)
    )
    return {"a": nodes[a], "b": nodes[b]}
