"""Suggest regions for office names that match no keyword, training on the names that do match.

Names are compared by character n-grams, ignoring accents and case. An n-gram is a feature of a
keyword if it occurs in the matching names and disappears when the keyword is removed, which
excludes department names. N-grams that also occur in other keywords' names are down-weighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.functions.sql import listed
from musterbook.functions.text import fold, substrings
from musterbook.inputs import load
from musterbook.operators.joins import left_join_lookup, splittable_join
from musterbook.operators.keywords import KeywordRules, find_keyword_matches
from musterbook.operators.ranking import deduplicate_by_key
from musterbook.plans.workplaces import IS_OFFICE, count_by_workplace
from musterbook.session import checkpoint, new_work_folder
from musterbook.sinks.tables import Table

# Sample weight of the keyword itself, so it is learned even if no name spells it correctly.
KEYWORD_WEIGHT = 3

# Minimum fraction of a keyword's examples in which removing the keyword also removes the n-gram.
MIN_CONTRAST = 0.25

# A suggestion must match this many of a keyword's n-grams and exceed this share of its weight.
MIN_MATCHED_NGRAMS = 3
MIN_CONFIDENCE = 0.3

_KEYWORD_KEYS = ["region", "keyword"]


def _extract_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into distinct 3- and 4-grams (``piece``); spaces mark word boundaries."""
    padded_text = r"concat(' ', regexp_replace(text, r'\P{L}+', ' '), ' ')"
    ngrams = f"explode(concat({substrings(padded_text, 3)}, {substrings(padded_text, 4)})) AS piece"
    return df.selectExpr("* EXCEPT (text)", ngrams).filter(
        "NOT contains(trim(piece), ' ')"
    )


def fit_ngram_weights(offices: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each keyword's discriminative n-grams, with a ``weight`` that sums to 1 per keyword.

    ``offices`` holds upper-cased names in ``written``. Names matching several regions are ignored.
    """
    labelled_df = (
        find_keyword_matches(offices.selectExpr("written").distinct(), "written", rules)
        .groupBy("written")
        .agg(
            *map(
                expr,
                ["min(keyword) AS keyword", "min(label) AS one", "max(label) AS other"],
            )
        )
        .filter("one = other")
        .selectExpr("written", "keyword", "one AS region", "1 AS copies")
    )
    examples = checkpoint(
        labelled_df.union(
            rules.selectExpr("keyword", "keyword", "label", str(KEYWORD_WEIGHT))
        )
        .selectExpr(
            "region",
            f"{fold('keyword')} AS keyword",
            f"{fold('written')} AS whole",
            "copies",
        )
        .distinct()
    )
    text_variants = (
        "stack(2, whole, 1, replace(whole, keyword, ' '), -1) AS (text, sign)"
    )
    ngram_counts = (
        _extract_ngrams(examples.selectExpr(*_KEYWORD_KEYS, "copies", text_variants))
        .groupBy(*_KEYWORD_KEYS, "piece")
        .agg(
            expr("sum(IF(sign > 0, copies, 0)) AS held"),
            expr("sum(sign * copies) AS lost"),
        )
    )
    example_counts = examples.groupBy(*_KEYWORD_KEYS).agg(
        expr("sum(copies) AS examples")
    )
    raw_weight = (
        "pow(lost / examples, 2) / sum(held / examples) OVER (PARTITION BY piece)"
    )
    weight = f"strength / sum(strength) OVER (PARTITION BY {listed(_KEYWORD_KEYS)})"
    return (
        left_join_lookup(ngram_counts.filter("held > 0"), example_counts, _KEYWORD_KEYS)
        .selectExpr("*", f"{raw_weight} AS strength")
        .filter(f"lost >= {MIN_CONTRAST} * examples")
        .selectExpr(*_KEYWORD_KEYS, "piece", f"{weight} AS weight")
    )


def predict_regions(unmatched_df: DataFrame, ngram_weights: DataFrame) -> DataFrame:
    """Return the top-scoring keyword's region for each ``setor`` that meets the thresholds."""
    ngrams = _extract_ngrams(
        unmatched_df.selectExpr("setor", f"{fold('setor')} AS text")
    )
    candidates = (
        splittable_join(ngrams, ngram_weights, ["piece"], "inner")
        .groupBy("setor", expr("region AS suggested_region"), "keyword")
        .agg(expr("round(sum(weight), 4) AS confidence"), expr("count(*) AS clues"))
        .filter(f"clues >= {MIN_MATCHED_NGRAMS} AND confidence > {MIN_CONFIDENCE}")
    )
    return deduplicate_by_key(
        candidates, ["setor"], ["-confidence", "keyword", "suggested_region"]
    )


def run_office_model(
    attendance: DataFrame, rules: KeywordRules, output_dir: str
) -> DataFrame:
    """Write n-gram weights to ``<output_dir>/region_clues`` and score all unmatched office names.

    The suggestion is null for names that resemble a central office, or a school with leading
    whitespace.
    """
    offices = count_by_workplace(attendance.filter(IS_OFFICE))
    offices = checkpoint(offices.selectExpr("*", "upper(setor) AS written"))
    weights_table = Table(attendance.sparkSession, f"{output_dir}/region_clues")
    weights_table.replace(fit_ngram_weights(offices, rules.table))
    unmatched_df = rules.classify(offices, "written").filter("label IS NULL")
    suggestions = predict_regions(
        unmatched_df.filter(r"setor NOT RLIKE r'(?U)^\s*[0-9]'"), weights_table.read()
    )
    return unmatched_df.selectExpr("setor", "row_count").join(
        suggestions, "setor", "left"
    )


def suggest_admin_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely region for each office name that falls back to the central default."""
    attendance, rules = load(spark, data_dir, "undated_attendance", "rules")
    return run_office_model(attendance, rules, new_work_folder(spark, "offices"))
