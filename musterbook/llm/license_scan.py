"""Detect license names and notices by diagonal voting, using only DataFrame operations.

Each word n-gram is hashed and joined to its positions in the templates. Each match votes for a
diagonal: its position in the text minus its position in the template. An exact match puts all its
votes on one diagonal, and an inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are merged around each peak, and the span they cover is verified by word-level
edit distance (Pearson and Lipman, 1988). Votes store the words at and just after the match, so a
text is only re-read if a span has a gap between matches that those words do not cover.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from musterbook.errors import InputError
from musterbook.functions.sql import listed, literal, evaluate_once
from musterbook.llm.frames import DOCUMENT_KEY, materialize, select_texts
from musterbook.llm.license_texts import TEMPLATES, Template
from musterbook.operators.joins import (
    left_join_lookup,
    hint_join_by_size,
    splittable_join,
)

GRAM_WORDS = 3
# Shorter templates are license names and must match exactly: one word can change the license.
NOTICE_WORDS = 12
# Maximum context words stored with a vote after a run of matches. Does not affect results.
CARRIED_WORDS = 64
# Limits the size of the template broadcast. All published licenses combined have fewer words.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_MAP = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_WORDS = f"array_remove(split(translate(text, {listed(map(literal, _NORMALIZATION_MAP))}), ' '), '')"
_FIRST_LETTER = 0x10000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
    ngram_width: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched license ``spans`` and a ``score`` for each row.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A span
    extends from the first to the last matching n-gram of ``ngram_width`` words. It has 0-based word
    offsets ``start`` and ``stop``, the ``template``, its ``label`` and the ``similarity``: one
    minus the ratio of word edit distance to template length. A notice needs at least
    ``min_similarity``, and a name must match exactly. All exact matches are reported, but a fuzzy
    match is suppressed if a more similar span overlaps more than half of it. The score is the best
    similarity after discounting short templates: a two-word name scores 0.5.

    A null or empty text has no words, no spans and a score of 0. Long texts are not truncated. Null
    ids are preserved, duplicate rows each get the same result, other columns are ignored, and empty
    input yields empty output.
    """
    if not 0 < min_similarity <= 1 or ngram_width < 1:
        raise InputError(
            "min_similarity must be above 0 and at most 1, and gram_words positive"
        )
    templates_df, widths = _template_table(
        docs.sparkSession, templates, min_similarity, ngram_width
    )
    texts = select_texts(docs, [f"{evaluate_once(DOCUMENT_KEY)} AS document"])
    spans = _verify_candidates(
        _attach_span_words(
            _merge_diagonals(_count_diagonal_votes(texts, templates_df, widths)), texts
        ),
        templates_df,
    )
    span_expr = "struct(start, stop, template, label, similarity)"
    doc_matches = spans.groupBy("document").agg(
        expr(f"sort_array(collect_set({span_expr})) AS spans"),
        expr("max(similarity * (1 - pow(0.5D, length / 2))) AS score"),
    )
    overlap_expr = "least(ours.stop, rival.stop) - greatest(ours.start, rival.start)"
    suppress_cond = f"rival.similarity > ours.similarity AND 2 * ({overlap_expr}) > ours.stop - ours.start"
    keep_cond = f"ours.similarity = 1 OR NOT exists(spans, rival -> {suppress_cond})"
    n_words_expr = (
        f"bigint(coalesce(regexp_count(text, {literal(_WORD)}), 0)) AS n_words"
    )
    return left_join_lookup(
        texts.selectExpr("document", n_words_expr), doc_matches, ["document"]
    ).selectExpr(
        "document.id AS doc_id",
        "n_words",
        f"coalesce(filter(spans, ours -> {keep_cond}), array()) AS spans",
        "coalesce(score, 0D) AS score",
    )


def _template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    min_similarity: float,
    ngram_width: int,
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame with one row per template, and the distinct n-gram widths in use.

    A template shorter than ``ngram_width`` is a single n-gram. ``levenshtein`` operates on
    characters, so ``letters`` maps each distinct word of a template to one character.
    """
    rows, total_words = [], 0
    for template_id, (name, label, text) in enumerate(templates):
        if not (
            words := list(
                filter(
                    None, text.translate(str.maketrans(*_NORMALIZATION_MAP)).split(" ")
                )
            )
        ):
            raise InputError(f"the template {name} has no words")
        if (total_words := total_words + len(words)) > MAX_TEMPLATE_WORDS:
            raise InputError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        word_to_char = {
            word: chr(_FIRST_LETTER + i) for i, word in enumerate(dict.fromkeys(words))
        }
        max_edits = (
            int((1 - min_similarity) * len(words) + 1e-9)
            if len(words) >= NOTICE_WORDS
            else 0
        )
        rows.append(
            (
                template_id,
                name,
                label,
                words,
                word_to_char,
                max_edits,
                min(ngram_width, len(words)),
            )
        )
    if not rows:
        raise InputError("there must be at least one template")
    schema = """number INT, template STRING, label STRING, words ARRAY<STRING>,
        letters MAP<STRING, STRING>, allowed INT, width INT"""
    templates_df = (
        spark.createDataFrame(rows, schema)
        .coalesce(1)
        .selectExpr("*", "size(words) AS length")
    )
    return templates_df, sorted({row[-1] for row in rows})


def _ngram_hash(width: int) -> str:
    """Return a SQL expression that hashes the ``width`` words starting at position ``at``."""
    return f"xxhash64({listed(f'get(words, at + {i})' for i in range(width))}, {width})"


def _count_diagonal_votes(
    texts: DataFrame, templates_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Collect ``votes`` by document, template and ``diagonal``, at most one per template ``place``.

    Each vote stores the first word of its n-gram. The last vote in a run of matches also stores the
    following words, to cover the gap that the allowed edits could leave before the next vote.
    """
    width_cases = " ".join(
        f"WHEN {width} THEN {_ngram_hash(width)}" for width in widths
    )
    template_ngrams = templates_df.selectExpr(
        "*", "explode(sequence(0, length - width)) AS at"
    ).selectExpr(
        *("number", "width", "allowed", "length", "at AS place"),
        "get(words, at + width) AS next_word",
        f"CASE width {width_cases} END AS gram",
    )
    max_gap_expr = f"least(width * allowed, {CARRIED_WORDS})"
    context_expr = f"slice(words, at + 1, IF(get(words, at + width) = next_word, 1, width + {max_gap_expr}))"
    vote_expr = f"struct(place, at, {context_expr} AS piece)"
    # Do not add SQL lambdas between the explode and the join. The two must share a whole-stage
    # codegen stage so that a text's words are passed by reference.
    return (
        texts.selectExpr("document", f"{evaluate_once(_WORDS)} AS words")
        .selectExpr("*", "posexplode(words) AS (at, word)")
        .selectExpr("*", f"explode(array({listed(map(_ngram_hash, widths))})) AS gram")
        .join(broadcast(template_ngrams), "gram")
        .selectExpr(
            "*", "at - place AS diagonal", f"{evaluate_once(vote_expr)} AS vote"
        )
        .groupBy("document", "number", "width", "allowed", "length", "diagonal")
        .agg(expr("sort_array(collect_set(vote)) AS votes"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes around each peak diagonal into a ``band`` and compute the span they cover.

    An edit removes at most ``width`` votes, so a band with too few cannot contain a match. The span
    extends from the vote for the earliest template position to the vote for the latest.
    """
    # Scale the sort key so that diagonals reachable within the allowed edits are at most 1 apart.
    band_window = """OVER (PARTITION BY document, number ORDER BY diagonal / (allowed + 0.5D)
        RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

    def boundary_expr(sign: str) -> str:
        peak_distance = "abs(vote.at - vote.place - diagonal)"
        return f"array_min(transform(band, vote -> struct({sign}vote.place, {peak_distance}, vote.at))).at"

    return (
        diagonals.selectExpr(
            "*", "struct(size(votes) AS votes, -diagonal AS lead) AS strength"
        )
        .selectExpr(
            "*",
            f"max(strength) {band_window} AS peak",
            f"flatten(collect_list(votes) {band_window}) AS band",
        )
        .filter("strength = peak")
        .filter("size(array_distinct(band.place)) > length - width * (allowed + 1)")
        .selectExpr(
            *("document", "number", "band"),
            f"{boundary_expr('+')} AS start",
            f"{boundary_expr('-')} + width AS stop",
        )
        .filter("start < stop")
    )


def _attach_span_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's words as ``quote``, rebuilt from its votes or, if incomplete, its text."""
    indexed_words = (
        "transform(vote.piece, (word, n) -> struct(vote.at + n AS at, word AS word))"
    )
    band_words = (
        f"sort_array(array_distinct(flatten(transform(band, vote -> {indexed_words}))))"
    )
    quote_expr = (
        f"filter({band_words}, w -> w.at >= start AND w.at < stop).word AS quote"
    )
    spans = materialize(
        candidates.selectExpr("document", "number", "start", "stop", quote_expr)
    )
    incomplete_spans = spans.filter("size(quote) < stop - start")
    if not (n_incomplete := incomplete_spans.count()):
        return spans
    spans_to_fetch = incomplete_spans.groupBy("document").agg(
        expr("collect_list(struct(number, start, stop)) AS wanted")
    )
    span_expr = (
        "struct(s.number, s.start, s.stop, slice(words, s.start + 1, s.stop - s.start))"
    )
    fetched_spans = (
        splittable_join(
            texts,
            hint_join_by_size(spans_to_fetch, n_incomplete),
            ["document"],
            "inner",
        )
        .selectExpr("document", "wanted", f"{evaluate_once(_WORDS)} AS words")
        .selectExpr("document", f"inline(transform(wanted, s -> {span_expr}))")
    )
    return spans.filter("size(quote) = stop - start").union(fetched_spans)


def _verify_candidates(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep the candidates whose ``quote`` is within the allowed edit distance of their template."""
    encode_words = (
        "array_join(transform({}, word -> nvl(letters[word], '?')), '')".format
    )
    distance_expr = f"IF(quote = words, 0, levenshtein({encode_words('quote')}, {encode_words('words')}, allowed))"
    return (
        candidates.join(broadcast(templates_df), "number")
        .selectExpr("*", f"{evaluate_once(distance_expr)} AS edits")
        .filter("edits >= 0")
        .selectExpr("*", "1 - edits / length AS similarity")
    )
