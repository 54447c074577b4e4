"""Check whether two lines are within a word-level edit distance, using only SQL functions.

``levenshtein`` operates on characters, so each word is hashed to a single character. Words whose
hashes collide within a pair get fallback characters, so the result is the true word-level distance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from musterbook.functions.sql import evaluate_once

# Words hash to supplementary-plane code points; hash collisions fall back to the spare range.
_FIRST_LETTER, _LETTERS = 0x10000, 1 << 20
_FIRST_SPARE, _LAST_SPARE = 0x3000, 0xD7FF

_SHORT_PART, _LONG_PART = 256, 2048
_STRETCHES = 8


def edit_budget(length: str, similarity: float) -> str:
    """Return SQL for the fractional edit count that ``similarity`` allows in ``length`` words."""
    return f"({length} * {1 - similarity!r}D + 1e-9)"


def words_per_edit(similarity: float) -> int:
    """Return the minimum word count whose :func:`edit_budget` allows one edit.

    If no edits are allowed, the result exceeds any feasible line length.
    """
    return math.ceil((1 - 1e-9) / max(1 - similarity, 2**-30))


def word_code(word: str) -> str:
    """Return SQL that hashes ``word`` to a code point."""
    return f"({_FIRST_LETTER} + (hash({word}) & {_LETTERS - 1}))"


def encode_words_as_chars(words: str, code_point: str = word_code("word")) -> str:
    """Return SQL that encodes each ``word`` in ``words`` as the character at ``code_point``.

    Hash collisions can only reduce the edit distance between encoded strings.
    """
    hex_digits = (
        f"array_join(transform({words}, word -> lpad(hex({code_point}), 8, '0')), '')"
    )
    return f"decode(unhex({hex_digits}), 'UTF-32')"


def filter_similar_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    """Keep the ``pairs`` whose space-delimited ``form`` and ``other_form`` meet ``similarity``.

    Linear-time bounds on the edit distance resolve most pairs. The upper bounds are the number of
    positional mismatches, aligned at either end, and the cost of a greedy alignment. The lower
    bounds count one edit for each word missing from the other line.
    """
    mismatch_count = (
        "size(array_remove(zip_with({}, {}, (x, y) -> x <=> y), true))".format
    )
    missing_count = "size(array_except({0}, {1})) + longer - size({0})".format
    bounds_check = f"""CASE
        WHEN {mismatch_count("ours", "theirs")} <= allowed OR {_greedy_upper_bound()} <= allowed THEN true
        WHEN {missing_count("ours", "theirs")} > allowed THEN false
        WHEN {missing_count("theirs", "ours")} > allowed THEN false
        WHEN {mismatch_count("reverse(ours)", "reverse(theirs)")} <= allowed THEN true
    END"""
    vocabulary = "IF(verdict IS NULL, array_union(ours, theirs), NULL)"
    sorted_entries = "sort_array(arrays_zip(codes, vocabulary))"
    by_code = (
        f"IF(size(array_distinct(codes)) = size(codes), array(), {sorted_entries})"
    )
    collisions = "filter(by_code, (entry, n) -> entry.codes = get(by_code, n - 1).codes).vocabulary"

    def encode(words: str, overflow_code: int) -> str:
        fallback_code = f"{_FIRST_SPARE} + array_position(clashing, word)"
        return encode_words_as_chars(
            f"IF(vocabulary IS NULL, NULL, {words})",
            f"""CASE WHEN NOT array_contains(clashing, word) THEN {word_code("word")}
                WHEN {fallback_code} <= {_LAST_SPARE} THEN {fallback_code} ELSE {overflow_code} END""",
        )

    return (
        pairs.selectExpr(
            "*", "split(form, ' ') AS ours", "split(other_form, ' ') AS theirs"
        )
        .selectExpr("*", "greatest(size(ours), size(theirs)) AS longer")
        .selectExpr("*", f"int({edit_budget('longer', similarity)}) AS allowed")
        .selectExpr("*", f"{bounds_check} AS verdict")
        .selectExpr("*", f"{vocabulary} AS vocabulary")
        .selectExpr("*", f"transform(vocabulary, word -> {word_code('word')}) AS codes")
        .selectExpr("*", f"{by_code} AS by_code")
        .selectExpr("*", f"{collisions} AS clashing")
        .selectExpr(
            "*",
            f"{encode('ours', 1)} AS letters",
            f"{encode('theirs', 2)} AS other_letters",
        )
        .selectExpr(
            "*",
            f"{evaluate_once(f'coalesce(verdict, {_within_edit_budget()})')} AS similar",
        )
        .filter("similar")
        .select(*pairs.columns)
    )


def _greedy_upper_bound() -> str:
    """Return SQL for an upper bound from a greedy alignment of ``ours`` with ``theirs``.

    The alignment handles single-word insertions and deletions. Its state is packed into one long:
    the position in ``theirs``, then the edit count, and in the lowest bit whether the previous
    word was a substitution. Only a substitution can be reinterpreted as a deletion.
    """
    position_step, edit_step = f"{1 << 32}L", 2
    peek = "get(theirs, int(state >> 32){})".format
    transition = f"""CASE
        WHEN word = {peek("")} THEN (state & -2L) + {position_step}
        WHEN state & 1L = 1L AND word = {peek(" - 1")} THEN state - 1
        WHEN word = {peek(" + 1")} THEN (state & -2L) + 2 * {position_step} + {edit_step}
        ELSE (state | 1L) + {position_step} + {edit_step}
    END"""
    total = f"state % {position_step} DIV {edit_step} + greatest(size(theirs) - (state >> 32), 0)"
    return f"aggregate(ours, 0L, (state, word) -> {transition}, state -> {total})"


def _within_edit_budget() -> str:
    """Return SQL that checks if ``letters`` and ``other_letters`` are within ``allowed`` edits.

    The full comparison is quadratic, so it runs on long pairs only if the bounds are inconclusive.
    """
    return f"""CASE
        WHEN longer > {_SHORT_PART} AND {_chunked_upper_bound(_SHORT_PART)} <= allowed THEN true
        WHEN longer > {_SHORT_PART} AND {_bigram_lower_bound()} > allowed THEN false
        WHEN longer > {_LONG_PART} AND {_chunked_upper_bound(_LONG_PART)} <= allowed THEN true
        ELSE levenshtein(letters, other_letters, allowed) >= 0
    END"""


def _chunked_upper_bound(chunk_size: int) -> str:
    """Return SQL for an upper bound: summed distances over chunks of about ``chunk_size`` words."""
    num_chunks = f"ceil(longer / {chunk_size})"
    left, right = (
        f"regexp_extract_all({column}, '.{{1,' || ceil(length({column}) / {num_chunks}) || '}}', 0)"
        for column in ("letters", "other_letters")
    )
    edits = f"zip_with({left}, {right}, (x, y) -> levenshtein(coalesce(x, ''), coalesce(y, '')))"
    return f"aggregate({edits}, 0, (total, more) -> total + more)"


def _bigram_lower_bound() -> str:
    """Return SQL for a lower bound: disjoint bigrams with no nearby match in the other line."""
    bigrams = "regexp_extract_all(substr({}, {}, {}), '..', 0)".format
    size = f"int(longer DIV {_STRETCHES} + 1)"
    start = f"greatest(n * {size} - allowed, 0)"
    length = f"{size} + 2 * allowed"
    nearby = " || ".join(
        bigrams("other_letters", f"{start} + {shift}", length) for shift in (1, 2)
    )
    unmatched = (
        f"size(array_except({bigrams('letters', f'n * {size} + 1', size)}, {nearby}))"
    )
    return f"aggregate(sequence(0, {_STRETCHES - 1}), 0, (total, n) -> total + {unmatched})"
