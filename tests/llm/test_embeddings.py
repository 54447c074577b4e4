"""Test cover trees and the cosine similarity join against an all-pairs comparison."""

import numpy as np
import pytest

from musterbook.llm import queries
from musterbook.llm.cover_tree import CoverTree, chord_distance, close_pairs
from musterbook.llm.embeddings import CosineJoin
from tests.compare import assert_same_rows
from tests.llm.brute_force import connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed, count, dimensions):
    """Generate clusters of vectors, ranging from nearly identical to widely spread."""
    rng = np.random.default_rng(seed)
    cluster = rng.integers(8, size=count)
    spread = np.array([1e-9, 1e-3, 0.03, 0.1, 0.2, 0.3, 0.5, 3])[cluster, None]
    return rng.normal(size=(8, dimensions))[cluster] + spread * rng.normal(
        size=(count, dimensions)
    )


def expected_rows(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    pairs = np.argwhere(np.triu(adjacency, 1)).tolist()
    roots = connected_components(len(vectors), pairs)
    return pairs, [
        (n, int(adjacency[n].sum()) - 1, root, root == n)
        for n, root in enumerate(roots)
    ]


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("cosine", [0.0, 0.93, 0.9999])
def test_dual_tree_traversal_matches_brute_force(dimensions, cosine):
    left, right = np.split(
        unit(make_clustered_vectors(dimensions, 1_500, dimensions)), [600]
    )
    actual = close_pairs(CoverTree(left), CoverTree(right), cosine)
    assert np.array_equal(actual, left @ right.T >= cosine)


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree(unit(make_clustered_vectors(0, 1_000, 4)))
    for node in np.arange(len(tree.sizes))[:, None]:
        max_distance = chord_distance(
            tree.points[tree.members(node)] @ tree.centres(node).T
        ).max()
        assert max_distance <= tree.radii[node] + 1e-7 <= tree.scales[node] + 2e-7
        if not tree.are_leaves(node):
            children = tree.children(node)
            (scale,) = set(tree.scales[children])
            assert np.log2(tree.scales[node] / scale) in range(1, 30)
            assert np.array_equal(tree.members(children), tree.members(node))
            distances = chord_distance(
                tree.centres(children) @ tree.centres(children).T
            )
            assert (distances[np.triu_indices(len(children), 1)] > scale).all()


@pytest.mark.parametrize("cell_vectors", [20, 2_048])
def test_cosine_join_is_exact_for_any_cell_size(spark, cell_vectors):
    vectors = make_clustered_vectors(1, 600, 6)
    labels = np.arange(600) % 3 // 2
    vectors[597:] = vectors[:3]
    df = spark.createDataFrame(
        list(zip(range(600), vectors.tolist(), labels.tolist())), SCHEMA
    )
    join = CosineJoin(df, within="label", cell_vectors=cell_vectors)
    pairs, rows = expected_rows(vectors, labels)
    assert_same_rows(join.groups(), rows)
    assert_same_rows(join.pairs(), [pair for pair in pairs if pair[1] < 597])


def test_unclustered_vectors_produce_balanced_cells(spark):
    vectors = np.random.default_rng(0).normal(size=(4_000, 64))
    rows = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    join = CosineJoin(spark.createDataFrame(rows, SCHEMA), cell_vectors=256)
    sizes = [size for _, size in join._points.groupBy("cell").count().collect()]
    assert len(sizes) <= 22 and min(sizes) >= 64 and max(sizes) <= 256
    assert join._tiles(join._cell_pairs).count() == len(sizes) ** 2


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0] * 4, 1)], SCHEMA
    )
    assert_same_rows(CosineJoin(df, min_cosine=0.5).pairs(), [(1, 2)])


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(20 + n, vector, 1) for n, vector in enumerate(invalid)]
    rows += [
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
        (9, [1.0, 0.0], 2),
        (10, [1.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e300, 1e299], 1), (1, [1e300, 1e299], 1), (2, [1e-300, 0.0], 1)]
    rows += [(None, [1.0, 0.2], 1), (None, [-1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 vector", "2 cell", "3 scope"
    )
    matched = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    groups = CosineJoin(df, within="label").groups()
    assert_same_rows(groups, [*singletons, *matched, (None, 0, None, False)])
    assert CosineJoin(df.limit(0)).groups().collect() == []


def test_embedding_duplicates_query_matches_brute_force(spark, tiny_dir):
    ids, vectors, labels = zip(
        *sorted(queries.read_table(spark, tiny_dir, "embeddings").collect())
    )
    _, rows = expected_rows(np.array(vectors), np.array(labels))
    expected = [
        (ids[n], degree, ids[root], is_root) for n, degree, root, is_root in rows
    ]
    assert_same_rows(queries.embedding_duplicates(spark, tiny_dir), expected)
