"""Test the Jaccard similarity join against an all-pairs comparison of synthetic texts."""

import random
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm import queries
from musterbook.llm.frames import materialize
from musterbook.llm.jaccard import JaccardJoin, JaccardSettings, likely_pairs
from musterbook.llm.shingles import compute_signatures
from musterbook.operators.graph import contract
from tests.compare import assert_same_rows
from tests.llm.brute_force import cluster_all_pairs, connected_components
from tests.llm.made_up import LONG_TEXT, documents, replace_random_words, generate_text


def shingles(text):
    words = text.lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def jaccard(a, b):
    return (overlap := len(a & b)) / (len(a) + len(b) - overlap)


def expected_groups(texts):
    pairs, roots = cluster_all_pairs(
        list(map(shingles, texts)), lambda a, b: jaccard(a, b) >= 0.8
    )
    degrees = Counter(chain.from_iterable(pairs))
    return pairs, [(n, roots[n], degrees[n]) for n in range(len(texts))]


def make_near_duplicate_texts():
    """Build a dense cluster, a chain, pairs at and below the threshold, short texts and duplicates."""
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    words = [f"w{n}" for n in range(500)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(words[a:b])
        for a, b in ((400, 409), (400, 408), (450, 458), (450, 457))
    ]
    texts += [
        "Two words",
        "two\n WORDS",
        "two",
        texts[0],
        texts[0].upper(),
        generate_text(2, 80),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(block_texts=7, block_words=600)]
)
def test_pairs_and_clusters_are_exact_for_any_block_size(spark, configured, settings):
    texts = make_near_duplicate_texts()
    pairs, groups = expected_groups(texts)
    normalized = [text.lower().split() for text in texts]
    first_ids = [normalized.index(words) for words in normalized]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        join = JaccardJoin(documents(spark, list(enumerate(texts))), settings)
        assert_same_rows(join.groups(), groups)
        assert_same_rows(join.representatives(), enumerate(first_ids))
        distinct_pairs = [
            (a, b) for a, b in pairs if first_ids[a] == a and first_ids[b] == b
        ]
        scored = [
            (a, b, jaccard(shingles(texts[a]), shingles(texts[b])))
            for a, b in distinct_pairs
        ]
        assert 0.8 in [pair[2] for pair in scored]
        assert_same_rows(join.pairs(), scored)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def measure_pass_rate(shift):
        word_lists = [[f"{pair}w{n}" for n in range(200)] for pair in range(500)]
        texts = [
            " ".join(words[start : start + 94])
            for words in word_lists
            for start in (0, shift)
        ]
        signatures = compute_signatures(pa.array(texts), 5, JaccardSettings().hashes)[2]
        estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
        exact = (90 - shift) / (90 + shift)
        assert estimates.mean() == pytest.approx(exact, abs=0.01)
        assert estimates.var() == pytest.approx(
            exact * (1 - exact) / JaccardSettings().hashes, rel=0.25
        )
        left = np.arange(0, 1000, 2)
        return (
            len(
                likely_pairs(signatures, left, left + 1, JaccardSettings().schedule())[
                    0
                ]
            )
            / 500
        )

    assert (measure_pass_rate(10), measure_pass_rate(35)) == (1, 0)


def test_clusters_and_deduplicates_edge_case_rows(spark, odd_docs, no_docs):
    extra_rows = [
        (10, replace_random_words(LONG_TEXT, 1, 500)),
        (11, LONG_TEXT[:400_000]),
        (12, generate_text(7, 60)),
    ]
    docs = odd_docs.union(documents(spark, extra_rows, clashing=True))
    join = JaccardJoin(docs)
    singletons = [(n, n, 0) for n in (1, 2, 3, 5, 5, None, 9, 11)]
    matched = [(4, 4, 1), (4, 4, 1), (8, 8, 1), (10, 8, 1), (None, 12, 1), (12, 12, 1)]
    assert_same_rows(join.groups(), singletons + matched)
    expected_df = docs.filter("doc_id != 10 OR text IS NULL").distinct()
    assert_same_rows(join.deduplicated(), expected_df)
    empty_join = JaccardJoin(no_docs)
    assert empty_join.deduplicated().collect() == empty_join.groups().collect() == []


def test_near_duplicate_classes_query_matches_brute_force(spark, tiny_dir):
    rows = sorted(
        queries.read_table(spark, tiny_dir).select("doc_id", "text").collect()
    )
    _, groups = expected_groups([row.text for row in rows])
    expected = [
        (rows[n].doc_id, rows[root].doc_id, degree) for n, root, degree in groups
    ]
    assert_same_rows(queries.near_duplicate_classes(spark, tiny_dir), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(99)] + [(199, n) for n in range(100, 199)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    labels = dict(
        contract(spark.createDataFrame(edges, "a long, b long"), materialize).collect()
    )
    roots = connected_components(400, edges)
    assert labels.keys() == set(chain.from_iterable(edges))
    assert all(labels[a] == labels[b] for a, b in edges)
    assert all(roots[node] == roots[label] for node, label in labels.items())
