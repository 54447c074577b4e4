"""Tests for the quality rules and label model. All texts, including corrupted ones, are synthetic."""

import re
from importlib.resources import files

import numpy as np
import pytest

from musterbook.llm import quality, queries
from musterbook.llm.quality import ABSTAIN, BAD, Rule
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_metrics_match_hand_computed_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \x0b\x0c\r\n\n \n \n": (0, 0, 0, 0, 0),
        "a\xa0b 😀\t<&>": (3, 7, 3, 0, 0),
        "x\nx\nx \nx\r\nx": (5, 5, 0, 2, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e - a b c d e f a b c d": (16, 16, 0, 0, 10),
        "a b c d e f\na b c d e f g": (13, 13, 0, 0, 12),
        "ab c d e f a bc d e f": (10, 12, 0, 0, 0),
    }
    metrics_df = quality.compute_text_metrics(
        documents(spark, list(enumerate(cases)))
    ).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        metrics_df, [(doc_id, *counts) for doc_id, counts in enumerate(cases.values())]
    )


def test_quality_verdicts_match_reference_sql_and_labels(spark, small_dir, executed):
    verdicts = []
    plans = executed(
        lambda: verdicts.append(queries.quality_verdicts(spark, small_dir))
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", "".join(plans))
    reference_sql = (files("musterbook.llm") / "sql" / "quality_counts.sql").read_text(
        "utf-8"
    )
    assert_matches_sql(verdicts[0].drop("kept", "quality"), reference_sql, small_dir)
    labels_df = queries.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", "quality = 1 good"
    )
    rows = verdicts[0].join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept == row.good for row in rows if not row.base_failed]) >= 0.99
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.75, 0.55])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where(rng.random((20_000, 5)) < accuracies, is_good, ~is_good).astype(
        int
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    rules = [Rule(str(n), "", "") for n in range(5)]
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = quality.fit_label_model(votes_df, rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)


def test_posteriors_and_verdicts_match_row_level_em(spark):
    rng = np.random.default_rng(1)
    is_good = rng.random((400, 1)) < 0.7
    votes = np.where(
        rng.random((400, 4)) < [0.9, 0.85, 0.8, 0.7], is_good, ~is_good
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    voted_bad = votes == BAD
    has_vote = votes != ABSTAIN
    posteriors = (voted_bad.sum(axis=1) < 2).astype(float)
    for _ in range(500):
        # The constants are prior pseudo-counts: five texts per class, with four votes per rule.
        likelihoods = []
        for weights, pseudo_count in ((1 - posteriors, 3), (posteriors, 0.5)):
            bad_vote_rates = (weights @ voted_bad + pseudo_count) / (
                weights @ has_vote + 4
            )
            vote_probs = np.where(
                has_vote, np.where(voted_bad, bad_vote_rates, 1 - bad_vote_rates), 1
            )
            likelihoods.append((weights.sum() + 5) * vote_probs.prod(axis=1))
        posteriors = likelihoods[1] / sum(likelihoods)

    rows = [(n, row, 9 + n % 9, 0) for n, row in enumerate(votes.tolist())]
    votes_df = spark.createDataFrame(
        rows, "n int, votes array<int>, n_words int, n_repeat_words int"
    )
    model = quality.fit_label_model(votes_df, [Rule(str(n), "", "") for n in range(4)])
    scored_rows = sorted(quality.apply_label_model(votes_df, model).collect())
    assert [row.quality for row in scored_rows] == pytest.approx(posteriors, abs=1e-6)
    assert [row.kept for row in scored_rows] == [
        p >= 0.5 and n % 9 > 0 for n, p in enumerate(posteriors)
    ]
    at_threshold_df = quality.apply_label_model(
        votes_df, model, min_probability=scored_rows[1].quality
    ).where("n = 1")
    assert at_threshold_df.first().kept


def test_quality_filter_plan_has_no_join(odd_docs, executed):
    assert "Join" not in "".join(
        executed(lambda: quality.filter_by_quality(odd_docs).count())
    )


def test_rejects_corrupted_texts_but_tolerates_one_bad_vote(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    unknown_language_text = re.sub(r"\b(the|of|and|to)\b", "ja", generate_text(99, 200))
    corrupted_texts = [
        corrupt(text)
        for text in clean_texts[:5]
        for corrupt in (
            lambda text: text.replace(" ", "### "),
            lambda text: text.upper().replace(" ", "!! "),
            lambda text: text.replace(" ", " | "),
            lambda text: text[:90] * 10,
        )
    ]
    docs_df = documents(
        spark, list(enumerate([unknown_language_text, *clean_texts, *corrupted_texts]))
    )
    rows = sorted(
        quality.assess_quality(docs_df).select("doc_id", "kept", "votes").collect()
    )
    assert [row.kept for row in rows] == [True] * 61 + [False] * 20
    assert BAD in rows[0].votes


def test_quality_filter_handles_edge_cases_without_modifying_rows(odd_docs, no_docs):
    expected = [
        (doc_id, bool(text) and len(text) > 20) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        quality.assess_quality(odd_docs).select("doc_id", "kept"), expected
    )
    assert_same_rows(
        quality.filter_by_quality(odd_docs), odd_docs.where("length(text) > 20")
    )
    assert quality.filter_by_quality(no_docs).collect() == []
