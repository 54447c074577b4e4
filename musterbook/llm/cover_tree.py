"""Cover trees over unit vectors, with a dual-tree traversal for finding all similar pairs.

See Beygelzimer, Kakade and Langford (2006), and Curtin et al. (2013).
"""

from __future__ import annotations

import numpy as np

from musterbook.llm.arrays import concat_ranges

# Widen distance bounds by this much so that rounding errors cannot prune or accept a pair.
TOLERANCE = 1e-6

_LEAF_POINTS = 16
_ROWS_PER_STEP = 128


def chord_distance(cosine):
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested balls whose covering radius halves at each level.

    Each node covers a contiguous range of ``points``, starting with its centre, which is also the
    centre of its first child. Levels with a single child are skipped, and a leaf is its own child.
    ``order`` maps each entry of ``points`` to its index in the input.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        # Each node is (start, size, measured radius, covering radius). The list grows in the loop.
        nodes = [(0, len(points), chord_distance((points @ points[0]).min()), 2.0)]
        children = []
        for node, (start, size, radius, scale) in enumerate(nodes):
            if size <= _LEAF_POINTS or min(radius, scale) < TOLERANCE:
                children.append((node, 1))
                continue
            while (scale := scale / 2) >= radius:
                pass
            members = self.order[start : start + size]
            centres, distances = _assign_centres(points[members], scale)
            sort_order = np.lexsort([centres != np.arange(size), centres])
            members[:] = members[sort_order]
            _, offsets, sizes = np.unique(
                centres[sort_order], return_index=True, return_counts=True
            )
            radii = np.maximum.reduceat(distances[sort_order], offsets)
            children.append((len(nodes), len(sizes)))
            nodes += zip(start + offsets, sizes, radii, [scale] * len(sizes))
        self.points = points[self.order]
        self.starts, self.sizes, self.radii, self.scales = map(np.array, zip(*nodes))
        self._first_child, self._child_count = map(np.array, zip(*children))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_child[nodes], self._child_count[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.starts[nodes]]

    def are_leaves(self, nodes: np.ndarray) -> bool:
        return bool((self._first_child[nodes] == nodes).all())


def _assign_centres(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedily cover all points with centres more than ``radius`` apart.

    Returns each point's centre index and its distance to that centre.
    """
    min_cosine = 1 - radius**2 / 2
    centres = np.empty(len(points), np.int64)
    best_cosines = np.empty(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_ROWS_PER_STEP]
        covers_later = np.triu(
            points[candidates] @ points[candidates].T >= min_cosine, 1
        )
        is_centre = np.ones(len(candidates), bool)
        for row in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers_later[row]
        new_centres = candidates[is_centre]
        cosines = points[uncovered] @ points[new_centres].T
        centres[uncovered], best_cosines[uncovered] = new_centres[
            cosines.argmax(axis=1)
        ], cosines.max(axis=1)
        centres[new_centres] = new_centres
        uncovered = uncovered[len(candidates) :]
        uncovered = uncovered[best_cosines[uncovered] < min_cosine]
    return centres, chord_distance(best_cosines)


def close_pairs(left: CoverTree, right: CoverTree, min_cosine: float) -> np.ndarray:
    """Return a boolean matrix marking pairs with a cosine similarity of at least ``min_cosine``.

    Rows are the points of ``left`` and columns the points of ``right``, both in input order. A node
    pair is pruned if its lower distance bound exceeds the threshold, and accepted in full if its
    upper bound is within it. Only the remaining pairs are expanded.
    """
    max_distance = chord_distance(min_cosine)
    adjacency = np.zeros((len(left.points), len(right.points)), bool)
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        distances = chord_distance(
            left.centres(left_nodes) @ right.centres(right_nodes).T
        )
        margins = left.radii[left_nodes, None] + (right.radii[right_nodes] + TOLERANCE)
        may_match = distances - margins <= max_distance
        for row in np.flatnonzero(may_match.any(axis=1)):
            node = left_nodes[row : row + 1]
            left_members = left.members(node)
            rows = left.order[left_members, None]
            all_match = distances[row] + margins[row] <= max_distance
            adjacency[rows, right.order[right.members(right_nodes[all_match])]] = True
            if not len(candidates := right_nodes[may_match[row] & ~all_match]):
                continue
            if left.are_leaves(node) and right.are_leaves(candidates):
                right_members = right.members(candidates)
                cosines = left.points[left_members] @ right.points[right_members].T
                adjacency[rows, right.order[right_members]] = cosines >= min_cosine
            else:
                left_children, right_children = left.children(node), right.children(
                    candidates
                )
                batch_starts = range(0, len(left_children), _ROWS_PER_STEP)
                stack += [
                    (left_children[i : i + _ROWS_PER_STEP], right_children)
                    for i in batch_starts
                ]
    return adjacency
