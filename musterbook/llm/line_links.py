"""Find connected components of similar lines that share a bucket, without enumerating all pairs.

A spanning forest is enough to identify the components. Each round compares every bucket member
with one leader and contracts the matches, which merges large clusters in linear work. Any edge
still missing has an endpoint outside its bucket's largest group. Those members are then compared
with all members of other groups, in bounded-size tiles that emit only the matches.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.llm.frames import materialize, materialized
from musterbook.llm.word_edits import (
    encode_words_as_chars,
    edit_budget,
    filter_similar_pairs,
    word_code,
)
from musterbook.operators.graph import contract, renamed
from musterbook.operators.joins import left_join_lookup, splittable_join

TILE_LINES = 1024

# Run more rounds while the remaining comparisons per member exceed this and the total is falling.
# The stopping point affects performance, not results.
_FEW_PARTNERS = 16
_NEXT_ROUND_THRESHOLD = 0.8

# A line is replicated to each of its buckets, so its text is only inlined up to this many words.
_MAX_INLINE_WORDS = 512
_BITMAP = [f"bits{n}" for n in range(8)]


def find_similar_components(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is similar to another in a shared bucket.

    ``members`` has ``bucket``, ``node`` and ``length``, and ``texts`` has each node's ``form``.
    """
    members = members.selectExpr("*", "node AS a")
    mappings = []
    prev_comparisons = math.inf
    for round_no in itertools.count():
        mappings.append(
            _merge_similar_groups(
                _leader_pairs(members, round_no, similarity), texts, similarity
            )
        )
        members = _unresolved_bucket_members(members, mappings[-1])
        num_members, comparisons = members.selectExpr(
            "count(*)", "coalesce(sum(double(strays)), 0)"
        ).first()
        if (
            comparisons <= _FEW_PARTNERS * num_members
            or comparisons > _NEXT_ROUND_THRESHOLD * prev_comparisons
        ):
            break
        prev_comparisons = comparisons
    if num_members:
        mappings.append(
            _merge_similar_groups(
                _cross_group_pairs(members, texts, similarity), texts, similarity
            )
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        new_nodes = components.join(mapping, "node", "left_anti")
        components = materialize(
            renamed(mapping, "component", components).unionByName(new_nodes)
        )
    return components


def _max_edits(similarity: float) -> str:
    return f"int({edit_budget('greatest(length, other_length)', similarity)})"


def _passes_length_filter(similarity: float) -> str:
    return f"greatest(abs(length - other_length), 1) <= {_max_edits(similarity)}"


def _leader_pairs(members: DataFrame, round_no: int, similarity: float) -> DataFrame:
    """Pair each member with its bucket's leader.

    The first leader is the shortest line: among lines sharing a passage, it has the least unique
    text and so the most matches. Later leaders are random members outside the largest group.
    """
    random_key = f"xxhash64({round_no}, node)"
    shortest_first = f"(bigint(length) << 32) + ({random_key} >>> 32)"
    rank = f"IF(a = largest, NULL, {random_key})" if round_no else shortest_first
    aliases = {"node": "other", "length": "other_length", "a": "b"}
    leaders = members.groupBy("bucket").agg(
        *(expr(f"min_by({col}, {rank}) AS {alias}") for col, alias in aliases.items())
    )
    return splittable_join(
        members,
        leaders,
        ["bucket"],
        "inner",
        f"a != b AND {_passes_length_filter(similarity)}",
    )


def _merge_similar_groups(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Merge groups ``a`` and ``b`` for each pair whose ``node`` and ``other`` are similar."""
    pairs = pairs.select("node", "other", "a", "b").distinct()
    text_lookup = texts.select("node", "form")
    pairs = left_join_lookup(
        pairs, text_lookup.toDF("other", "other_form").hint("shuffle_hash"), ["other"]
    )
    pairs = left_join_lookup(pairs, text_lookup.hint("shuffle_hash"), ["node"])
    return contract(filter_similar_pairs(pairs, similarity), materialize)


def _unresolved_bucket_members(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel groups using ``mapping`` and return the members of buckets with multiple groups.

    Adds each bucket's ``size``, its ``largest`` group and the count outside it (``strays``).
    """
    members = members.select("bucket", "node", "length", "a")
    with materialized(renamed(members, "a", mapping)) as relabelled:
        bucket_stats = (
            relabelled.groupBy("bucket", "a")
            .count()
            .groupBy("bucket")
            .agg(
                expr("max(struct(count, a)).a AS largest"),
                expr("sum(count) AS size"),
                expr("sum(count) - max(count) AS strays"),
            )
            .filter("strays > 0")
        )
        return materialize(
            splittable_join(relabelled, bucket_stats, ["bucket"], "inner")
        )


def _cross_group_pairs(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return candidate pairs from different groups of a bucket that pass the distance filters.

    Members outside the largest group are joined to all members. Both sides are hash-partitioned
    into blocks, and each pair of blocks is a tile. A pair that shares several buckets is compared
    in the lowest one.
    """
    with_sketches = left_join_lookup(
        members, _sketches(members, texts).hint("shuffle_hash"), ["node"]
    )

    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(node), {count_col} DIV {TILE_LINES} + 1) AS block_of_{count_col}",
            f"explode(sequence(0L, {other_count_col} DIV {TILE_LINES})) AS block_of_{other_count_col}",
        )

    join_keys = ["bucket", "block_of_strays", "block_of_size"]
    left = assign_tiles(with_sketches.filter("a != largest"), "strays", "size")
    right = assign_tiles(with_sketches, "size", "strays")
    aliases = {**dict(zip(join_keys, join_keys)), "node": "other", "a": "b"}
    right = right.toDF(*(aliases.get(name, f"other_{name}") for name in right.columns))
    prefilter = f"(b = largest OR a < b) AND {_passes_length_filter(similarity)} AND {_passes_bitmap_filter(similarity)}"
    condition = f"""CASE
        WHEN NOT ({prefilter}) THEN false
        WHEN letters IS NULL OR other_letters IS NULL THEN true
        WHEN bucket > array_min(array_intersect(buckets, other_buckets)) THEN false
        ELSE levenshtein(letters, other_letters, {_max_edits(similarity)}) >= 0
    END"""
    return splittable_join(
        left, right.hint("shuffle_hash"), join_keys, "inner", condition
    )


def _sketches(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Build a word bitmap per ``node``, plus ``letters`` and ``buckets`` for short lines."""
    bit = "IF((code >> 6) % {} = {}, 1L << (code & 63), 0L)".format
    bitmap_aggs = (
        expr(f"bit_or({bit(len(_BITMAP), n)}) AS {name}")
        for n, name in enumerate(_BITMAP)
    )
    is_short = f"length <= {_MAX_INLINE_WORDS}"
    encoded_words = f"IF({is_short}, {encode_words_as_chars('words')}, NULL) AS letters"
    lines = (
        members.groupBy("node")
        .agg(expr(f"collect_list(IF({is_short}, bucket, NULL)) AS buckets"))
        .join(texts, "node")
        .selectExpr("*", "split(form, ' ') AS words")
    )
    bitmaps = (
        lines.selectExpr("node", "explode_outer(words) AS word")
        .selectExpr("node", f"{word_code('word')} AS code")
        .groupBy("node")
        .agg(*bitmap_aggs)
    )
    return materialize(
        lines.selectExpr("node", "buckets", encoded_words).join(bitmaps, "node")
    )


def _passes_bitmap_filter(similarity: float) -> str:
    """Build a SQL predicate on the word bitmaps that never rejects a similar pair.

    Each bit set for only one line requires an edit that cannot lengthen that line.
    """
    return " AND ".join(
        " + ".join(
            f"bit_count({prefix}{col} & ~{other_prefix}{col})" for col in _BITMAP
        )
        + f" + greatest({other_prefix}length - {prefix}length, 0) <= {_max_edits(similarity)}"
        for prefix, other_prefix in (("", "other_"), ("other_", ""))
    )
