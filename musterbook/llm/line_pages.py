"""Corpus-wide line operations that batch a page of consecutive node ids into one row.

Most lines have no near duplicate. Shuffling their texts and dozen or so keys as individual rows
would cost far more than comparing the few candidates. Both operations expect ``node`` ids in the
range ``[0, node_limit)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import listed, evaluate_once

PAGE_BITS = 12
# At one bit per node, this is a 32 MB broadcast.
MAX_BROADCAST_NODES = 1 << 28

# Use one bucket range per 65,536 nodes, with a minimum of 1,024 ranges.
_LOW_NODE_BITS, _MIN_RANGE_BITS = 16, 10
# Step size, in keys, when scanning for range boundaries.
_STRIDE = 8

_PAGE = f"node >> {PAGE_BITS} AS page"
_PAGE_OFFSET_MASK = f"{(1 << PAGE_BITS) - 1}L"


def marked(lines: DataFrame, nodes: DataFrame, node_limit: int) -> DataFrame:
    """Add a boolean ``marked`` column indicating whether each line's node is in ``nodes``.

    The nodes are broadcast as one bitmap per page to avoid shuffling ``lines``. Falls back to a
    shuffle hash join if the bitmaps are too large to broadcast.
    """
    word_indices = f"sequence(0L, {_PAGE_OFFSET_MASK} >> 6)"
    bitmaps = (
        nodes.groupBy(expr(_PAGE), expr(f"(node & {_PAGE_OFFSET_MASK}) >> 6 AS word"))
        .agg(expr("bit_or(1L << int(node & 63)) AS bits"))
        .groupBy("page")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS bits"))
        .selectExpr("page", f"transform({word_indices}, word -> bits[word]) AS bitmap")
        .hint("broadcast" if node_limit <= MAX_BROADCAST_NODES else "shuffle_hash")
    )
    bit = f"bit_get(bitmap[int((node & {_PAGE_OFFSET_MASK}) >> 6)], int(node & 63))"
    joined = lines.selectExpr("*", _PAGE).join(bitmaps, "page", "left")
    return joined.selectExpr(*lines.columns, f"{bit} <=> 1 AS marked")


def drop_singleton_buckets(keys: DataFrame, node_limit: int) -> DataFrame:
    """Drop single-member buckets from ``keys`` (``node``, ``bucket``) and assign new bucket ids.

    Each key is packed into one long, a 48-bit bucket hash followed by the node, so sorting a range
    of keys makes a bucket's members adjacent. Hash collisions add false candidates but never lose
    true ones. Buckets that contain only the same two nodes are deduplicated.
    """
    range_bits = max(node_limit.bit_length() - _LOW_NODE_BITS, _MIN_RANGE_BITS)
    node_bits = _LOW_NODE_BITS + range_bits
    num_partitions = max(
        node_limit >> _LOW_NODE_BITS, keys.sparkSession.sparkContext.defaultParallelism
    )

    def same_bucket(offset: int) -> str:
        return _high_bits_match("key", f"get(keys, n + {offset})", node_bits)

    def hash_pair(start: str) -> str:
        return f"xxhash64({listed(_extract_low_bits(f'keys[{start} + {n}]', node_bits) for n in (0, 1))})"

    node = f"({_extract_low_bits('key', range_bits)} << {_LOW_NODE_BITS})"
    node += f" | ({_extract_low_bits('key', node_bits)} >> {range_bits})"
    bucket = f"""CASE
        WHEN surplus_of IS NOT NULL OR {same_bucket(-2)} OR {same_bucket(2)} OR {same_bucket(-1)} AND {same_bucket(1)}
            THEN xxhash64(-1L, range, key >> {node_bits})
        WHEN {same_bucket(1)} THEN {hash_pair("n")}
        ELSE {hash_pair("n - 1")}
    END"""
    # Avoid lambdas after the sort, so that the steps stay in whole-stage codegen and pass the array
    # by reference.
    return (
        _trim_skewed_buckets(_group_by_bucket_range(keys, range_bits), node_bits)
        .repartition(num_partitions, "range", "surplus_of")
        .groupBy("range", "surplus_of")
        .agg(expr("sort_array(flatten(collect_list(keys))) AS keys"))
        .selectExpr("*", "posexplode(keys) AS (n, key)")
        .filter(f"surplus_of IS NOT NULL OR {same_bucket(-1)} OR {same_bucket(1)}")
        .selectExpr(f"{node} AS node", f"{bucket} AS bucket")
        .distinct()
    )


def _extract_low_bits(value: str, num_bits: int) -> str:
    return f"({value} & {(1 << num_bits) - 1}L)"


def _high_bits_match(left: str, right: str, low_bits: int) -> str:
    """Build a SQL predicate that both values are non-null and equal apart from their low bits."""
    return f"(shiftright({left} ^ {right}, {low_bits}) <=> 0L)"


def _group_by_bucket_range(keys: DataFrame, range_bits: int) -> DataFrame:
    """Return one chunk of sorted ``keys`` per page and bucket ``range``.

    ``usual`` is the expected chunk size. Within a page, keys omit the high bits of the node id.
    These are added back once the range bits have been shifted out.
    """

    def crosses_range(step: int) -> str:
        return f"NOT {_high_bits_match('get(keys, n - 1)', f'get(keys, n + {step - 1})', 64 - range_bits)}"

    key = f"(xxhash64(bucket) << {_LOW_NODE_BITS}) | {_extract_low_bits('node', _LOW_NODE_BITS)}"
    strides = (
        f"filter(sequence(0, size(keys), {_STRIDE}), n -> {crosses_range(_STRIDE)})"
    )
    positions = f"flatten(transform({strides}, n -> sequence(n, n + {_STRIDE - 1})))"
    # Spark sorts an array much faster when its elements are non-nullable.
    full_key = f"coalesce((key << {range_bits}) | high, 0L)"
    return (
        keys.selectExpr(_PAGE, f"{key} AS key")
        .groupBy("page")
        .agg(expr("sort_array(collect_list(key)) AS keys"))
        .selectExpr("*", f"filter({positions}, n -> {crosses_range(1)}) AS cuts")
        .selectExpr("*", "posexplode_outer(cuts) AS (n, cut)")
        .filter("cut < size(keys)")
        .selectExpr(
            f"keys[cut] >> {64 - range_bits} AS range",
            f"size(keys) >> {range_bits} AS usual",
            f"page >> {_LOW_NODE_BITS - PAGE_BITS} AS high",
            "slice(keys, cut + 1, cuts[n + 1] - cut) AS piece",
        )
        # Evaluate the slice separately from the lambda below to avoid copying the page per chunk.
        .selectExpr("range", "usual", "high", f"{evaluate_once('piece')} AS piece")
        .selectExpr("range", "usual", f"transform(piece, key -> {full_key}) AS keys")
    )


def _trim_skewed_buckets(chunks: DataFrame, node_bits: int) -> DataFrame:
    """Cap oversized chunks at three keys per bucket so that a hot bucket cannot skew its range.

    Three keys are enough to show that a bucket is larger than a pair. The overflow moves to a
    separate row, with ``surplus_of`` identifying its source chunk.
    """
    is_overflow = _high_bits_match("key", "get(keys, n - 3)", node_bits)
    whole_chunk = "array(struct(bigint(NULL) AS surplus_of, keys))"
    split_chunk = f"""array(
        struct(bigint(NULL) AS surplus_of, filter(keys, (key, n) -> NOT {is_overflow}) AS keys),
        struct(keys[0] AS surplus_of, filter(keys, (key, n) -> {is_overflow}) AS keys)
    )"""
    return chunks.selectExpr(
        "range", f"inline(IF(size(keys) > 2 * usual + 8, {split_chunk}, {whole_chunk}))"
    )
