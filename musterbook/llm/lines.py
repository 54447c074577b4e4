"""Fuzzy deduplication of lines across a corpus, using only DataFrame operations.

Lines are normalised and fingerprinted with SimHash, and those that share a fingerprint block become
candidate pairs. Each pair is verified by word-level edit similarity (Lee et al., 2022), and one
occurrence is kept per connected component.
"""

from __future__ import annotations

from itertools import accumulate
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from musterbook.errors import InputError
from musterbook.functions.sql import literal, evaluate_once
from musterbook.llm.frames import (
    DOCUMENT_KEY,
    checked,
    materialize,
    materialized,
    join_document_attributes,
)
from musterbook.llm.line_keys import prefix_filter_features, simhash_blocks
from musterbook.llm.line_links import find_similar_components
from musterbook.llm.line_pages import drop_singleton_buckets, marked
from musterbook.llm.word_edits import words_per_edit
from musterbook.operators.joins import left_join_lookup, splittable_join

MIN_BLOCKS = 16

# Match the most common characters first to skip the Unicode table lookup. Listing them
# individually lets the regex engine match them in a single step.
_PHRASE = literal(rf"(?U)(?:\w[{ascii_lowercase}{digits} ]*)++")
_WORD = literal(r"(?U)[[a-z]\w]+")
_NEWLINE = literal("\n")
_WORDS = "split(form, ' ')"
_DIGESTS = ["digest", "second_digest"]
_LINE_POSITION = "struct(document, line_no) AS place"

_BYTES_PER_NUMBER = 1024
# monotonically_increasing_id() stores the partition id from this bit upwards.
_TASK_SHIFT = 33


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, min_blocks: int | None = MIN_BLOCKS
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are normalised to lowercase words, ignoring punctuation, symbols and spacing. Two lines
    match if they share a block and ``1 - word edit distance / longer length`` is at least
    ``min_similarity``. Each connected component keeps its first occurrence, ordered by ``doc_id``
    and then line number.

    Each line has at least ``min_blocks`` blocks. Exact duplicates always match and there are no
    false positives, but a pair near the threshold may share no block. More blocks improve recall.
    ``None`` uses prefix filtering on the rarest bigrams, which is exact but several times costlier.

    Returns every input row with its ``text`` rewritten, plus ``n_lines`` and ``removed_lines``
    (zero-based line numbers), which overwrite any input columns with those names.

    A null text stays null and has no lines. Lines without words are always kept, and a text with
    every line removed becomes empty. Long lines are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document, and
    each gets that document's result. Empty input produces empty output.
    """
    row = (
        col("row")
        .withField("text", col("rewritten"))
        .withField("n_lines", expr("bigint(coalesce(array_size(lines), 0))"))
        .withField("removed_lines", expr("coalesce(removed, array())"))
    )
    return (
        _rewrite_documents(docs, min_similarity, min_blocks)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    min_blocks: int | None = MIN_BLOCKS,
    min_words: int = 1,
) -> DataFrame:
    """Deduplicate like :func:`dedup_lines`, but add no columns and drop rows that become too short.

    A row is dropped only if it had lines removed and has fewer than ``min_words`` words left.
    """
    return (
        _rewrite_documents(docs, min_similarity, min_blocks)
        .filter(f"removed IS NULL OR regexp_count(rewritten, {_WORD}) >= {min_words}")
        .select(col("row").withField("text", col("rewritten")).alias("row"))
        .select("row.*")
    )


def get_original_texts(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Look up the ``text`` that each of ``docs`` had in ``sources`` before line deduplication.

    A source text matches if it has the document's id and contains its first remaining line. The
    output ``doc_id`` is the full document key after deduplication.
    """
    first_line_hash = (
        f"xxhash64(substring_index(trim(LEADING {_NEWLINE} FROM text), {_NEWLINE}, 1))"
    )
    lookup_keys = checked(docs).selectExpr(
        "doc_id", f"{DOCUMENT_KEY} AS document", f"{first_line_hash} AS mark"
    )
    has_first_line = f"exists(split(text, {_NEWLINE}), line -> xxhash64(line) = mark)"
    texts = checked(sources).select("doc_id", "text")
    matches = splittable_join(
        texts, materialize(lookup_keys.distinct()), ["doc_id"], "inner", has_first_line
    )
    return matches.selectExpr("document AS doc_id", "text")


def _rewrite_documents(
    docs: DataFrame, similarity: float, min_blocks: int | None
) -> DataFrame:
    """Return each ``row`` with its ``lines``, ``removed`` line numbers and ``rewritten`` text."""
    if not 0 < similarity <= 1:
        raise InputError("min_similarity must be above 0 and at most 1")
    with materialized(_extract_line_occurrences(docs)) as extracted:
        occurrences, node_limit = _assign_node_ids(extracted)
        normalised = occurrences.select("node", "form")
        duplicates = _find_exact_duplicates(occurrences)
        components = find_similar_components(
            *_find_near_duplicate_candidates(
                normalised, duplicates, node_limit, similarity, min_blocks
            ),
            similarity,
        )
        removals = materialize(
            _find_lines_to_remove(occurrences, duplicates, components, node_limit)
        )

    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    rewritten = f"array_join(transform({retained_indices}, number -> lines[number]), {_NEWLINE})"
    return (
        join_document_attributes(docs, removals, "left")
        .selectExpr("row", "removed", f"split(row.text, {_NEWLINE}) AS lines")
        .selectExpr(
            "*",
            f"{evaluate_once(f'IF(removed IS NULL, row.text, {rewritten})')} AS rewritten",
        )
    )


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return each line's ``occurrence`` id, position, normalised ``form`` and two digests.

    Lines without words are skipped. A long line reserves several ids, which bounds the amount of
    text in a page of ids.
    """
    cleaned = f"trim(array_join(regexp_extract_all(lower(line), {_PHRASE}, 0), ' '))"
    normalised = "IF(contains(spaced, '  '), regexp_replace(spaced, ' +', ' '), spaced)"
    id_slots = f"sequence(0L, octet_length(spaced) DIV {_BYTES_PER_NUMBER})"
    return (
        checked(docs)
        .selectExpr(f"{evaluate_once(DOCUMENT_KEY)} AS document", "text")
        .selectExpr(
            "document", f"posexplode(split(text, {_NEWLINE})) AS (line_no, line)"
        )
        .selectExpr("document", "line_no", f"{evaluate_once(cleaned)} AS spaced")
        .filter("spaced != ''")
        .selectExpr("*", f"explode({id_slots}) AS turn")
        .selectExpr("*", "monotonically_increasing_id() AS occurrence")
        .filter("turn = 0")
        .selectExpr("document", "line_no", "occurrence", f"{normalised} AS form")
        .selectExpr(
            "*", *(f"xxhash64({n}, form) AS {name}" for n, name in enumerate(_DIGESTS))
        )
    )


def _assign_node_ids(occurrences: DataFrame) -> tuple[DataFrame, int]:
    """Assign ``node`` ids to materialized occurrences, with no gaps between partitions.

    Returns the DataFrame and the exclusive upper bound of its node ids.
    """
    partition_id = f"int(occurrence >> {_TASK_SHIFT})"
    local_id = f"(occurrence & ~(-1L << {_TASK_SHIFT}))"
    id_counts = dict(
        occurrences.groupBy(expr(partition_id))
        .agg(expr(f"max({local_id}) + 1"))
        .collect()
    )
    offsets = [
        0,
        *accumulate(id_counts.get(n, 0) for n in range(max(id_counts, default=0) + 1)),
    ]
    offset = f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)[{partition_id}]"
    return occurrences.selectExpr("*", f"{offset} + {local_id} AS node"), offsets[-1]


def _find_exact_duplicates(occurrences: DataFrame) -> DataFrame:
    """Return ``place``, ``node`` and the canonical node (``original``) of each duplicated line."""
    digest_counts = occurrences.groupBy(*_DIGESTS).agg(
        expr("min(node) AS original"), expr("count(*) AS copies")
    )
    duplicate_keys = materialize(
        digest_counts.filter("copies > 1").drop("copies")
    ).hint("shuffle_hash")
    duplicates = splittable_join(occurrences, duplicate_keys, _DIGESTS, "inner")
    return materialize(duplicates.selectExpr(_LINE_POSITION, "node", "original"))


def _find_near_duplicate_candidates(
    normalised: DataFrame,
    duplicates: DataFrame,
    node_limit: int,
    similarity: float,
    min_blocks: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the members of buckets shared by distinct lines, and the texts of those members.

    Exact duplicates are represented only by their canonical node (``original``).
    """
    lines = marked(
        normalised, duplicates.filter("node != original"), node_limit
    ).filter("NOT marked")
    # A line too short to allow even one inserted word can only match its exact duplicates.
    word_cutoff = max(words_per_edit(similarity) - 2, 0)
    lines = lines.filter(f"substring_index(form, ' ', {word_cutoff}) != form")
    lines = lines.selectExpr("node", f"{_WORDS} AS words")
    if min_blocks is None:
        keys = prefix_filter_features(lines, similarity)
    else:
        keys = simhash_blocks(lines, similarity, min_blocks)
    candidates = materialize(drop_singleton_buckets(keys, node_limit))
    texts = marked(normalised, candidates, node_limit).filter("marked")
    texts = materialize(texts.selectExpr("node", "form", f"size({_WORDS}) AS length"))
    return materialize(candidates.join(texts.select("node", "length"), "node")), texts


def _find_lines_to_remove(
    occurrences: DataFrame,
    duplicates: DataFrame,
    components: DataFrame,
    node_limit: int,
) -> DataFrame:
    """Return ``removed`` line numbers per ``document``: all but the first of each component."""
    near_duplicates = (
        marked(occurrences, components, node_limit)
        .filter("marked")
        .selectExpr(_LINE_POSITION, "node")
    )
    all_duplicates = near_duplicates.unionByName(
        duplicates.selectExpr("place", "original AS node")
    )
    component = "coalesce(component, node) AS component"
    positions = materialize(
        left_join_lookup(all_duplicates, components, ["node"]).selectExpr(
            "place", component
        )
    )
    first_positions = positions.groupBy("component").agg(expr("min(place) AS place"))
    # Each line has its own position, so even a huge component does not skew this join.
    return (
        positions.join(first_positions.hint("shuffle_hash"), "place", "left_anti")
        .groupBy("place.document")
        .agg(expr("sort_array(collect_set(place.line_no)) AS removed"))
    )
