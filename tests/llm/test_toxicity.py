"""Tests for toxicity scoring. All texts and insults are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import queries
from musterbook.llm.block_max import BlockMaxIndex, SparseRows
from musterbook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["grumbok", "snarvel", "blightor", "fuzzwit"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
TEXTS = [
    " ".join(
        [generate_text(n, 60), *random.Random(n).sample(INSULTS, 2 * (n % 8 == 0))]
    )
    for n in range(320)
]
TOXIC_LABELS = np.arange(240) % 8 == 0


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


@pytest.mark.parametrize("k", [1, 10, 5_000])
def test_index_returns_exact_nearest_neighbours(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (3_050, 40)) * (
        rng.random((3_050, 40)) < np.linspace(0, 0.14, 40)
    )
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    query_vectors = dense[:50]
    examples = dense[50:][np.argsort(dense[50:].argmax(axis=1))]
    neighbours = BlockMaxIndex(to_sparse_rows(examples), 40).nearest(
        to_sparse_rows(query_vectors), k
    )
    for row, vector in enumerate(query_vectors):
        similarities = (examples @ vector).round(12)
        threshold = max(np.sort(similarities)[-k:][0], 1e-9)
        *_, neighbour_ids, scores = neighbours.part(row, row + 1)
        assert (
            sorted(neighbour_ids) == np.flatnonzero(similarities >= threshold).tolist()
        )
        assert scores.tolist() == pytest.approx(
            sorted(similarities[neighbour_ids], reverse=True)
        )


def test_index_prunes_blocks_below_top_k_threshold():
    examples = np.repeat([[0.6, 0.8], [1.0, 0.0]], 128, axis=0)
    (similarities,) = BlockMaxIndex(to_sparse_rows(examples), 2)._cosines(
        to_sparse_rows(examples[-1:]), 3
    )
    assert similarities[:256].tolist() == [0] * 128 + [1] * 128


def fit(spark, **model_params):
    labels = [
        *enumerate(map(int, TOXIC_LABELS)),
        (None, 1),
        (1, None),
        (8, 0),
        (999, 1),
    ]
    docs_df = documents(spark, list(enumerate(TEXTS)), clashing=True)
    return fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), **model_params
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


@pytest.mark.parametrize("emphasis", [0, 4])
def test_neighbours_and_scores_match_dense_reference(spark, emphasis):
    word_counts = [Counter(re.findall(r"\w+", text)) for text in TEXTS]
    vocabulary = sorted(set().union(*word_counts))
    term_freq = np.array(
        [[counts[word] for word in vocabulary] for counts in word_counts]
    )
    toxic_freq, clean_freq = (
        (term_freq[:240][mask] > 0).sum(axis=0)
        for mask in (TOXIC_LABELS, ~TOXIC_LABELS)
    )
    ratio = (
        (toxic_freq + 0.5) / toxic_freq.sum() / ((clean_freq + 0.5) / clean_freq.sum())
    )
    log_ratio_lower_bound = np.maximum(
        np.log(ratio) - 2 * np.sqrt(1 / (toxic_freq + 0.5) + 1 / (clean_freq + 0.5)), 0
    )
    doc_freq = np.where(toxic_freq + clean_freq, (term_freq > 0).sum(axis=0), 1)
    weights = (1 + np.log(321 / (1 + doc_freq))) * (
        1 + emphasis * log_ratio_lower_bound
    )
    vectors = (term_freq > 0) * (1 + np.log(np.maximum(term_freq, 1))) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    model = fit(spark, emphasis=emphasis)
    for row in score_toxicity(
        documents(spark, list(enumerate(TEXTS))), model
    ).collect():
        similarities = vectors[:240] @ vectors[row.doc_id]
        neighbour_ids = np.argsort(-similarities)[:15]
        assert row.evidence == [
            (n, TOXIC_LABELS[n], pytest.approx(similarities[n])) for n in neighbour_ids
        ]
        vote_weights = similarities[neighbour_ids] / (
            1.05 - similarities[neighbour_ids]
        )
        raw_score = (vote_weights @ TOXIC_LABELS[neighbour_ids] + 0.1 * 31.5 / 243) / (
            vote_weights.sum() + 0.1
        )
        odds = (raw_score / (1 - raw_score)) ** model.slope * np.exp(model.intercept)
        assert row.score == pytest.approx(odds / (1 + odds))


def test_detects_insults_at_any_position_and_evidence_matches_class(spark, model):
    clean_texts = [generate_text(1000, 80), "the grumbling blight of the snarl"]
    toxic_texts = [
        f"{'the ' * 120_000} snarvel",
        "You GRUMBOK!",
        f"{clean_texts[0]},fuzzwit",
    ]
    for row in score_toxicity(
        documents(spark, list(enumerate(clean_texts + toxic_texts))), model
    ).collect():
        is_toxic = row.doc_id >= len(clean_texts)
        assert (
            row.score == pytest.approx(int(is_toxic), abs=0.1)
            and len(row.evidence) >= 15
        )
        assert (
            np.mean([neighbour.toxic == is_toxic for neighbour in row.evidence]) > 0.5
        )


def test_includes_all_neighbours_tied_at_rank_k(spark):
    docs_df = documents(
        spark, [(1, "a b"), (2, "a c"), (3, "a d"), (4, "a d"), (5, "a e f")]
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 1), (5, 0)], LABEL_SCHEMA)
    model = fit_toxicity_model(docs_df, labels_df, neighbours=1)
    (row,) = score_toxicity(documents(spark, [(9, "a")]), model).collect()
    assert sorted(neighbour.doc_id for neighbour in row.evidence) == [1, 2]


def test_max_examples_sample_is_class_balanced(spark):
    assert Counter(fit(spark, max_examples=20).labels.tolist()) == {0: 10, 1: 10}


def test_edge_case_scores_do_not_exceed_base_rate(model, odd_docs, no_docs):
    actual_df = score_toxicity(odd_docs, model).selectExpr(
        "doc_id", f"score <= {model.base_rate}D"
    )
    assert_same_rows(actual_df, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, 0), (5, 0)], [(2, 1), (8, 1)]], ids=len
)
def test_scores_are_valid_with_empty_or_single_class_labels(spark, odd_docs, labels):
    model = fit_toxicity_model(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    for row in score_toxicity(odd_docs, model).collect():
        assert 0 < row.score < 1 and (row.score > 0.5) == any(
            label for _, label in labels
        )


def test_held_out_accuracy_and_calibration(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "labels")
    rows = queries.toxicity_scores(spark, small_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02
    assert np.mean([(row.score - row.toxic) ** 2 for row in held_out]) <= 0.04
