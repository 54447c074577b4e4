"""Deduplication, top-N and row numbering per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import listed, quoted
from musterbook.operators.joins import broadcast_if_small, left_join_lookup
from musterbook.session import checkpoint

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, in ascending order of the ``order_by`` expressions.

    Null keys form one group. With partial aggregation, each task shuffles only one row per key.
    """
    value_cols = listed(quoted(name) for name in df.columns if name not in keys)
    first_row = expr(
        f"min_by(struct({value_cols}), struct({listed(order_by)})) AS _first"
    )
    return df.groupBy(*keys).agg(first_row).selectExpr(*keys, "_first.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` before the shuffle, so each task shuffles at most
    ``n`` rows per key (up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {listed(order_by)})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    slice_size: int = 1 << 16,
) -> DataFrame:
    """Number each key's rows from 1, ordered by ``position_col``, an integer unique within the key.

    Rows are numbered in parallel in slices of ``slice_size`` positions, then offset by the row
    count of the preceding slices. Keys must not be null. ``df`` is read twice, so checkpoint it
    first if it is expensive to compute.
    """
    slice_keys = [*keys, "_slice"]
    sliced = df.selectExpr("*", f"{position_col} DIV {slice_size} AS _slice")
    running_count = f"sum(count(*)) OVER (PARTITION BY {listed(keys)} ORDER BY _slice)"
    offsets = sliced.groupBy(*slice_keys).agg(
        expr(f"{running_count} - count(*) AS _before")
    )
    slice_row_number = (
        f"row_number() OVER (PARTITION BY {listed(slice_keys)} ORDER BY {position_col})"
    )
    return sliced.join(offsets, slice_keys).selectExpr(
        *map(quoted, df.columns), f"_before + {slice_row_number} AS {output_col}"
    )


def rank_rows(df: DataFrame, order_by: Sequence[str], group_by: str = "0") -> DataFrame:
    """Add each row's consecutive, zero-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` and ``group_by`` are SQL expressions of any sortable type; nulls sort first. Rows
    are range-partitioned evenly regardless of group size, and ranks are offset by the row counts
    of preceding partitions. Sorting reads ``df`` twice, so materialize it if it is expensive.
    """
    grouped = df.selectExpr("*", f"named_struct('key', {group_by}) AS _group")
    indexed = checkpoint(
        grouped.orderBy("_group", *map(expr, order_by))
        .selectExpr("*", "monotonically_increasing_id() AS _place")
        .selectExpr("*", f"shiftright(_place, {_ROW_BITS}) AS _range")
    )
    # These windows process only one row per group and range partition.
    running_count = "sum(count(*)) OVER (PARTITION BY _group ORDER BY _range)"
    offsets = indexed.groupBy("_group", "_range").agg(
        expr(f"{running_count} - 1 - max(_place) AS _shift"),
        expr("sum(count(*)) OVER (PARTITION BY _group) AS group_size"),
    )
    return left_join_lookup(
        indexed, broadcast_if_small(offsets), ["_group", "_range"]
    ).selectExpr(*map(quoted, df.columns), "_place + _shift AS rank", "group_size")
