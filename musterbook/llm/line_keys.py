"""Blocking keys for similar lines: SimHash blocks (approximate) or prefix filtering (exact).

Both take lines with ``node`` and ``words`` columns and return ``node`` and ``bucket`` rows.
A line's features are its word bigrams, with a boundary token added at each end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.llm.word_edits import edit_budget

# A fingerprint's block count is the smallest power of two that gives at most this many features
# per block on average.
FEATURES_PER_BLOCK = 4
# Unrelated lines can collide in blocks with fewer features. The counters hold at most 7 votes.
MIN_VOTERS, MAX_VOTERS = 3, 7

# A long packs fifteen 4-bit counters, so four longs cover a block's 60 bits.
_COUNTER_BITS = 4
_EACH_COUNTER = f"{int('1' * 15, 16)}L"

# Word frequencies are only used to order the bigrams. The order affects speed, not results.
_WORD_COUNTERS = 1 << 16
_PAIR_BITS = 40


def simhash_blocks(lines: DataFrame, similarity: float, min_blocks: int) -> DataFrame:
    """Return each line's SimHash blocks, using enough fingerprints to reach ``min_blocks``.

    As in standard SimHash, each bit is a majority vote of feature hashes (Charikar, 2002). If every
    feature voted on every bit, an edit would flip bits throughout the fingerprint, and only blocks
    too short to be selective would still match. Each feature is therefore hashed to a single block
    (Li and Li, 2023). An edit then changes at most four blocks, and by the pigeonhole principle
    the two lines match in all the others.

    A line that could be similar to one with twice as many blocks is fingerprinted at both sizes.
    """

    def level_expr(feature_count: str) -> str:
        return f"int(greatest(ceil(log2({feature_count} / {FEATURES_PER_BLOCK}) - 1e-9), 0))"

    def in_same_block(offset: int) -> str:
        return f"((get(voters, at + {offset}) ^ voter) & ~(-1L >>> level) <=> 0)"

    boundary = "array('')"
    hashes = (
        f"zip_with({boundary} || line, line || {boundary}, (x, y) -> xxhash64(x, y))"
    )
    # Reference the words only once so that Spark computes them inline, without copying to a row.
    bigrams = f"array_distinct(transform(array(words), line -> {hashes})[0])"
    num_tables = f"greatest({min_blocks} >> {{}}, 1)".format
    rehashed = "IF(table = 0, pairs, transform(pairs, pair -> xxhash64(pair ^ table)))"
    votes = {
        f"ballot{n}": f"IF({in_same_block(n)}, xxhash64(voters[at + {n}]), 0L)"
        for n in range(MAX_VOTERS)
    }
    # Sorting the hashes makes each block's features adjacent. Avoid lambdas after the sort, so that
    # whole-stage codegen passes the array by reference. Use an outer explode: for an inner one,
    # Spark would sort the array again just to check that it is not empty.
    return (
        lines.selectExpr("node", f"{bigrams} AS pairs")
        .selectExpr(
            "*",
            f"{level_expr('size(pairs)')} AS low",
            f"{level_expr(f'size(pairs) / {similarity!r}D')} AS high",
        )
        .selectExpr("*", f"explode(sequence(0, {num_tables('low')} - 1)) AS table")
        .selectExpr("node", "low", "high", "table", f"sort_array({rehashed}) AS voters")
        .selectExpr("*", "explode(sequence(low, high)) AS level")
        .filter(f"table < {num_tables('level')}")
        .selectExpr("*", "posexplode_outer(voters) AS (at, voter)")
        .filter(f"NOT {in_same_block(-1)} AND {in_same_block(MIN_VOTERS - 1)}")
        .selectExpr(
            "node", "level", *(f"{vote} AS {name}" for name, vote in votes.items())
        )
        .selectExpr(
            "node", f"xxhash64(level, {_bitwise_majority(list(votes))}) AS bucket"
        )
    )


def _bitwise_majority(vote_cols: list[str]) -> str:
    """Build SQL for the bits set in more than half of ``vote_cols``, ignoring values of 0."""
    num_votes = " + ".join(f"int({col} != 0)" for col in vote_cols)
    # Bias each counter so that its top bit is set exactly when it reaches a majority.
    bias = f"({MAX_VOTERS} - (({num_votes}) >> 1)) * {_EACH_COUNTER}"
    majority_bits = []
    for shift in range(_COUNTER_BITS):
        counts = " + ".join(
            f"(({col} >>> {shift}) & {_EACH_COUNTER})" for col in vote_cols
        )
        majority = f"((({bias} + {counts}) >>> {_COUNTER_BITS - 1}) & {_EACH_COUNTER})"
        majority_bits.append(f"({majority} << {shift})")
    return " | ".join(majority_bits)


def prefix_filter_features(lines: DataFrame, similarity: float) -> DataFrame:
    """Return each line's rarest features for prefix filtering (Xiao, Wang and Lin, 2008).

    The prefix has one more feature than the allowed edits can change, so no match is missed. Below
    a similarity of 0.5, matching lines may share no bigram, so unigrams are used instead.
    """
    log_freqs = _log_word_frequencies(lines)
    hash_mask = f"{(1 << _PAIR_BITS) - 1}L"
    freq_lookup = (
        f"CAST(split('{','.join(map(str, log_freqs))}', ',') AS ARRAY<BIGINT>)"
    )
    freq_bits = (
        f"shiftleft({freq_lookup}[hash(word) & {_WORD_COUNTERS - 1}], {_PAIR_BITS})"
    )
    word_keys = (
        f"transform(words, word -> {freq_bits} | (xxhash64(word) & {hash_mask}))"
    )
    boundary = f"array({max(log_freqs) << _PAIR_BITS}L)"
    bigram = f"((x + y) & ~{hash_mask}) | (xxhash64(x, y) & {hash_mask})"
    # Spark sorts an array much faster when its elements are non-nullable.
    bigrams = f"zip_with({boundary} || ranked, ranked || {boundary}, (x, y) -> coalesce({bigram}, 0L))"
    keys, features_per_edit = (bigrams, 2) if similarity >= 0.5 else ("ranked", 1)
    max_changed = f"{features_per_edit} * {edit_budget('size(words)', similarity)}"
    return (
        lines.selectExpr(
            "node", f"int({max_changed}) AS lost", f"{word_keys} AS ranked"
        )
        .selectExpr(
            "node", f"array_distinct(slice(sort_array({keys}), 1, lost + 1)) AS rarest"
        )
        .selectExpr("node", "explode_outer(rarest) AS bucket")
    )


def _log_word_frequencies(lines: DataFrame) -> list[int]:
    """Return log-scaled word frequencies, indexed by the low bits of each word's hash."""
    counts = (
        lines.selectExpr("explode(words) AS word")
        .groupBy(expr(f"hash(word) & {_WORD_COUNTERS - 1}"))
        .agg(expr("int(2 * log2(count(*)))"))
    )
    log_freqs = dict(counts.collect())
    return [log_freqs.get(slot, 0) for slot in range(_WORD_COUNTERS)]
