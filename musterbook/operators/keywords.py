"""Classify text using ordered keyword rules.

Rules are rows of ``rule_no`` (lowest first), ``keyword`` and ``label``. Keywords match as exact
substrings, even inside a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.errors import InputError
from musterbook.functions.sql import listed, literal, text_array
from musterbook.functions.text import substrings
from musterbook.operators.joins import left_join_lookup, splittable_join
from musterbook.operators.ranking import deduplicate_by_key

MAX_INLINE_RULES = 200
_PREFIX_LENGTH = 3
_IS_INCOMPLETE = "rule_no IS NULL OR keyword IS NULL OR label IS NULL"


def find_keyword_matches(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every rule whose keyword occurs in ``text_col``.

    Each text is compared only with the keywords whose prefix matches one of its n-grams.
    """
    ngrams = listed(
        substrings(text_col, length) for length in range(1, _PREFIX_LENGTH + 1)
    )
    exploded = df.selectExpr("*", f"explode(concat(array(''), {ngrams})) AS _anchor")
    keywords = rules.selectExpr("*", f"left(keyword, {_PREFIX_LENGTH}) AS _anchor")
    has_keyword = f"contains({text_col}, keyword)"
    return splittable_join(exploded, keywords, ["_anchor"], "inner", has_keyword).drop(
        "_anchor"
    )


class KeywordRules:
    """A text classifier backed by a table of keyword rules.

    Up to ``max_inline`` rules are inlined as one ``CASE`` expression to avoid a shuffle. A larger
    table stays distributed and is joined with the distinct text values.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_RULES) -> None:
        self.table = table
        collected_rules = table.take(max_inline + 1)
        can_inline = len(collected_rules) <= max_inline
        rules_to_validate = (
            collected_rules if can_inline else table.filter(_IS_INCOMPLETE).take(1)
        )
        if any(value is None for rule in rules_to_validate for value in rule):
            raise InputError("every keyword rule needs a number, a keyword and a label")
        self._inline = (
            sorted(collected_rules, key=lambda rule: rule.rule_no) if can_inline else []
        )

    def classify(self, df: DataFrame, text_expr: str) -> DataFrame:
        """Add the columns of the first rule that matches ``text_expr``, or nulls if none matches."""
        df = df.selectExpr("*", f"{text_expr} AS _text")
        if not self._inline:
            matches = find_keyword_matches(
                df.select("_text").distinct(), "_text", self.table
            )
            first_matches = deduplicate_by_key(matches, ["_text"], ["rule_no"])
            return left_join_lookup(df, first_matches, ["_text"]).drop("_text")
        when_clauses = " ".join(
            f"WHEN contains(_text, {literal(rule.keyword)}) THEN {index}"
            for index, rule in enumerate(self._inline)
        )
        return df.selectExpr("*", f"CASE {when_clauses} END AS _rule").selectExpr(
            "* EXCEPT (_text, _rule)",
            f"get(array({listed(f'{rule.rule_no}L' for rule in self._inline)}), _rule) AS rule_no",
            f"get({text_array(rule.keyword for rule in self._inline)}, _rule) AS keyword",
            f"get({text_array(rule.label for rule in self._inline)}, _rule) AS label",
        )
