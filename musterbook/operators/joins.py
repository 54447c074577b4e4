"""Joins that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed partition across tasks, but only if the join reads
both sides directly from its own shuffles and nothing downstream relies on their partitioning. An
ordinary join after ``distinct`` or before ``groupBy`` violates these conditions; these joins meet
both. Tables that already have one row per key need no skew handling and use ``DataFrame.join``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from musterbook.functions.sql import listed, quoted
from musterbook.session import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 16 << 20


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that grows with the input.

    Spark estimates sizes from compressed files and would otherwise broadcast millions of keys.
    """
    return df.hint("merge")


def hint_join_by_size(df: DataFrame, row_count: int, text_bytes: int = 0) -> DataFrame:
    """Choose a broadcast or sort-merge hint for a narrow DataFrame by row count and text size."""
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES
    )
    return broadcast(df) if can_broadcast else never_broadcast(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint and count a narrow DataFrame, then apply :func:`hint_join_by_size`."""
    df = checkpoint(df)
    return hint_join_by_size(df, df.count())


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Equi-join on ``keys`` and ``condition`` so that AQE can split skewed partitions.

    The hash of the keys is an extra join key. No adjacent operator is partitioned that way, so
    the join gets its own shuffles. Non-key column names must differ between the two sides.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_types = dict(left.dtypes)
    right = right.selectExpr(
        # Equal values have equal hashes only if their types also match.
        *(f"CAST({key} AS {key_types[key]}) AS {key_aliases[key]}" for key in keys),
        *(quoted(name) for name in right.columns if name not in key_aliases),
    )
    predicates = [
        f"hash({listed(key_aliases)}) = hash({listed(key_aliases.values())})",
        *(f"{key} = {right_key}" for key, right_key in key_aliases.items()),
        f"({condition})",
    ]
    return left.join(right, expr(" AND ".join(predicates)), how).drop(
        *key_aliases.values()
    )


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key; unmatched rows get nulls."""
    return splittable_join(df, lookup, keys, "left")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, preserving duplicates."""
    return splittable_join(left, _distinct_keys(right, keys), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, once each regardless of match count."""
    return splittable_join(left, _distinct_keys(right, keys), keys, "left_semi")


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return never_broadcast(df.selectExpr(*keys).distinct())
