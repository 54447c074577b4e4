"""Quality filtering with weak supervision, using only DataFrame operations.

Heuristic labeling rules vote "good" or "bad" on each text, or abstain. Expectation-maximisation
(EM) uses their agreement across the corpus to estimate each rule's class-conditional vote
probabilities (Dawid and Skene, 1979). Texts are then classified by posterior probability, so a
single unreliable rule cannot reject a text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.functions.sql import listed, literal, text_array
from musterbook.llm.frames import DOCUMENT_KEY, checked, materialize

BAD, GOOD, ABSTAIN = 0, 1, 2
# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows reach the driver.
MAX_RULES = 12

WINDOW_WORDS = 5
# Hard filter: reject texts that are too short or too repetitive, regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with was
    de la le les et des un du en qui est pour
    der die und das den von zu mit ist nicht sich dem
    el que y los se del las por con una para no
""".split()

_IDENTITY = {"doc_id": "doc_id", "document": DOCUMENT_KEY}
_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """A labeling rule defined by two SQL predicates.

    Votes bad if ``bad`` is true, otherwise good if ``good`` is true, and otherwise abstains.
    """

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule("symbols", "n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    Rule("punctuation", "n_signs > 0.12 * word_chars", "n_signs < 0.07 * word_chars"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "plain_words", "n_sign_runs > 0.45 * n_words + 5", "n_sign_runs < 0.3 * n_words"
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 8 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words = 0 AND n_words >= 50",
        "n_function_words >= 3",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    # Vocabulary size in prose grows roughly with the square root of its length (Heaps' law).
    Rule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
)


class LabelModel(NamedTuple):
    """The class prior ``good_share`` and the vote probabilities ``rates[rule][label][vote]``."""

    rules: Sequence[Rule]
    good_share: float
    rates: list[list[list[float]]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        priors = {BAD: 1 - self.good_share, GOOD: self.good_share}
        return {
            rule.name: sum(
                prior * rates[label][label] for label, prior in priors.items()
            )
            / sum(
                prior * (1 - rates[label][ABSTAIN]) for label, prior in priors.items()
            )
            for rule, rates in zip(self.rules, self.rates)
        }

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log odds of a good text and log-likelihood ratios by rule and vote."""
        log_ratios = [
            [math.log(good / bad) for bad, good in zip(*rates)] for rates in self.rates
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text metrics, ``votes``, ``base_failed``, ``quality`` and ``kept``.

    The metrics come from :func:`compute_text_metrics`. ``quality`` is the posterior probability
    that the text is good. A text is kept if ``quality >= min_probability``, unless it matches
    :data:`BASE_FAILURE`, as null and empty texts do. Long texts are not truncated. Rows with a null
    id are scored normally, every duplicate row counts in the fit, and empty input returns no rows.
    """
    votes_df = apply_labeling_rules(materialize(compute_text_metrics(docs)), rules)
    return apply_label_model(
        votes_df, fit_label_model(votes_df, rules), min_probability
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, unchanged."""
    # Materialize the metrics with the original rows so that filtering never shuffles the text.
    votes_df = apply_labeling_rules(
        materialize(compute_text_metrics(docs, {"row": "struct(*)"})), rules
    )
    scored_df = apply_label_model(
        votes_df, fit_label_model(votes_df, rules), min_probability
    )
    return scored_df.filter("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame, passthrough_cols: Mapping[str, str] = _IDENTITY
) -> DataFrame:
    """Return ``passthrough_cols`` and the count metrics available to labeling rules.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than
    once in the text.
    """

    def char_count_sql(pattern: str) -> str:
        return (
            f"length(residue) - length(regexp_replace(residue, {literal(pattern)}, ''))"
        )

    punct_or_symbol = r"[\p{P}\p{S}]+"
    non_space = literal(r"\S")
    newline = literal("\n")
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": char_count_sql("[#*$%&|<>]+"),
        "n_signs": char_count_sql(punct_or_symbol),
        "n_sign_runs": f"regexp_count(residue, {literal(punct_or_symbol)})",
        "n_capitals": char_count_sql(r"\p{Lu}+"),
        "n_distinct_words": "size(vocabulary)",
        "n_function_words": f"size(array_intersect(vocabulary, {text_array(FUNCTION_WORDS)}))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "aggregate(covered, 0, (total, words) -> total + words)",
    }
    return (
        checked(docs)
        .selectExpr(
            *(f"{sql} AS {name}" for name, sql in passthrough_cols.items()),
            "coalesce(text, '') text",
        )
        .selectExpr(
            *passthrough_cols,
            r"array_remove(split(regexp_replace(text, r'[\t-\r]', ' '), ' '), '') AS words",
            f"filter(split(text, {newline}), line -> line RLIKE {non_space}) AS lines",
            # Collapse lowercase letters and spaces: they are most of a text, and the character
            # class counts do not need them.
            "regexp_replace(text, '[a-z ]+', ' ') AS residue",
        )
        .selectExpr("*", "array_distinct(words) AS vocabulary")
        .transform(_add_repeat_coverage)
        .selectExpr(
            *passthrough_cols,
            *(f"bigint({sql}) AS {name}" for name, sql in metrics.items()),
        )
    )


def _add_repeat_coverage(texts: DataFrame) -> DataFrame:
    """Add ``covered``: the number of words each repeated n-gram covers beyond the previous one.

    The n-grams are only sorted and compared for texts that contain a duplicate n-gram hash.
    """
    ngram_count = f"greatest(size(words) - {WINDOW_WORDS - 1}, 0)"
    shifted = listed(
        f"slice(words, {n + 1}, {ngram_count})" for n in range(WINDOW_WORDS)
    )
    hashes = f"transform(arrays_zip({shifted}), phrase -> xxhash64(phrase))"
    all_distinct = f"size(array_distinct({hashes})) = {ngram_count}"
    entry = "named_struct('hash', xxhash64(phrase), 'phrase', phrase, 'at', at)"
    sorted_ngrams = (
        f"sort_array(transform(arrays_zip({shifted}), (phrase, at) -> {entry}))"
    )
    is_repeated = (
        "w.phrase = get(ranked, n - 1).phrase OR w.phrase = get(ranked, n + 1).phrase"
    )
    new_word_count = f"least(start - get(repeats, n - 1), {WINDOW_WORDS})"
    return (
        texts.selectExpr("*", f"IF({all_distinct}, array(), {sorted_ngrams}) AS ranked")
        .selectExpr(
            "*", f"sort_array(filter(ranked, (w, n) -> {is_repeated}).at) AS repeats"
        )
        .selectExpr(
            "*", f"transform(repeats, (start, n) -> {new_word_count}) AS covered"
        )
    )


def apply_labeling_rules(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``votes`` array with :data:`BAD`, :data:`GOOD` or :data:`ABSTAIN` for each rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise InputError(f"there must be from 1 to {MAX_RULES} quality rules")
    votes = (
        f"IF({rule.bad}, {BAD}, IF({rule.good}, {GOOD}, {ABSTAIN}))" for rule in rules
    )
    return metrics_df.withColumn("votes", expr(f"array({listed(votes)})"))


def fit_label_model(votes_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's vote probabilities from ``votes``, without ground-truth labels.

    Rows with the same votes are interchangeable, so Spark aggregates by vote pattern and EM runs
    on those counts. EM is initialized by labeling texts with at least two bad votes as bad.
    """
    counts = dict(
        sorted((tuple(v), n) for v, n in votes_df.groupBy("votes").count().collect())
    )
    posteriors = {
        votes: float(votes.count(BAD) < min(2, len(rules))) for votes in counts
    }
    for _ in range(_MAX_STEPS):
        model = _maximization_step(rules, counts, posteriors)
        prior, log_ratios = model.log_odds()
        previous = posteriors
        posteriors = {
            votes: 1
            / (
                1
                + math.exp(-prior - sum(r[vote] for r, vote in zip(log_ratios, votes)))
            )
            for votes in counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
            for votes in counts
        ):
            break
    return model


def _maximization_step(
    rules: Sequence[Rule],
    counts: Mapping[tuple, int],
    posteriors: Mapping[tuple, float],
) -> LabelModel:
    """Re-estimate the model from each vote pattern's posterior probability of being good.

    Pseudocounts that assume every rule is mostly correct stabilize the fit on a small or entirely
    clean corpus.
    """
    confusion_matrices = [[[3.0, 1.0, 1.0], [0.5, 3.5, 1.0]] for _ in rules]
    for votes, count in counts.items():
        for matrix, vote in zip(confusion_matrices, votes):
            matrix[GOOD][vote] += count * posteriors[votes]
            matrix[BAD][vote] += count * (1 - posteriors[votes])
    n_bad, n_good = map(sum, confusion_matrices[0])
    rates = []
    for matrix in confusion_matrices:
        # Both classes share one abstain rate; otherwise they could drift into "short" and "long".
        p_abstain = (matrix[BAD][ABSTAIN] + matrix[GOOD][ABSTAIN]) / (n_bad + n_good)
        bad_vote_rates = [row[BAD] / (row[BAD] + row[GOOD]) for row in matrix]
        # Prevent label flipping: a bad vote must be at least as likely for bad texts as for good.
        bad_vote_rates[BAD] = max(bad_vote_rates)
        rates.append(
            [
                [(1 - p_abstain) * p, (1 - p_abstain) * (1 - p), p_abstain]
                for p in bad_vote_rates
            ]
        )
    return LabelModel(rules, n_good / (n_bad + n_good), rates)


def apply_label_model(
    votes_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` to rows with text metrics and ``votes``."""
    prior, log_ratios = model.log_odds()
    weights_sql = (
        listed(f"{weight!r}D" for weight in weights) for weights in log_ratios
    )
    terms = (f"array({weights})[votes[{i}]]" for i, weights in enumerate(weights_sql))
    return votes_df.selectExpr(
        "*",
        f"{BASE_FAILURE} AS base_failed",
        f"1 / (1 + exp(-({prior!r}D + {' + '.join(terms)}))) AS quality",
    ).selectExpr(
        "*", f"NOT base_failed AND quality >= {float(min_probability)!r}D AS kept"
    )
