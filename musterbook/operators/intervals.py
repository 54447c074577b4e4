"""Match dates to inclusive date intervals with the same key.

A plain range join compares every date of a key with every interval of that key, which is
quadratic for a hot key. Instead, dates are bucketed into 64-day blocks and each interval is encoded
as one bitmask per block it overlaps. A block has only 2,080 possible masks, so any number of
intervals can be aggregated to a bounded number of rows per key and block before the join.

Intervals are rows with ``start_date`` and ``end_date``. An interval with a null bound, or with its
start after its end, matches nothing.

Masks are built only for blocks that can contain points. ``within`` sets that scope: either a period
or the dates in a materialized table. If omitted, the points are checkpointed to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from musterbook.functions.sql import listed, literal
from musterbook.operators.joins import splittable_join
from musterbook.period import Period
from musterbook.session import checkpoint

_BLOCK_DAYS = 64
_BLOCK_SHIFT = 6
_ERA_SHIFT = 14

Scope = Period | DataFrame


def annotate_first_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    within: Scope | None = None,
) -> DataFrame:
    """Add columns from the first interval, by ``order_by``, that covers each point's date.

    ``value_exprs`` maps new column names to expressions over ``intervals``; the columns are null
    for unmatched points. No rows are added or removed.
    """
    points, scope = _resolve_scope(points, date_col, within)
    fields = [
        *order_by,
        *(f"{expr} AS _value_{name}" for name, expr in value_exprs.items()),
    ]
    candidates = intervals.selectExpr(
        *keys, "start_date", "end_date", f"struct({listed(fields)}) AS _claim"
    )
    preceding_mask = f"""coalesce(bit_or(_days) OVER (
        PARTITION BY {listed(keys)}, _block ORDER BY _claim, _days
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)"""
    # Clear the days covered by preceding intervals, so each point matches at most once.
    disjoint_masks = (
        _build_day_masks(candidates, scope)
        .groupBy(*keys, "_block", "_days")
        .agg(F.expr("min(_claim) AS _claim"))
        .selectExpr(*keys, "_block", "_claim", f"_days & ~{preceding_mask} AS _won")
        .filter("_won != 0")
        .selectExpr(
            *keys,
            "_block",
            "_won AS _days",
            *(f"_claim._value_{n} AS {n}" for n in value_exprs),
        )
    )
    return _join_masks(points, disjoint_masks, keys, date_col, "left")


def flag_covered(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    flag_col: str,
    within: Scope | None = None,
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if any interval covers the point's date."""
    points, scope = _resolve_scope(points, date_col, within)
    coverage_masks = (
        _build_day_masks(intervals, scope)
        .groupBy(*keys, "_block")
        .agg(F.expr("bit_or(_days) AS _days"), F.expr(f"true AS {flag_col}"))
    )
    flagged = _join_masks(points, coverage_masks, keys, date_col, "left")
    return flagged.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    within: Scope | None = None,
) -> DataFrame:
    """Inner-join each point to every interval that covers its date.

    With one point per key and date, an interval is compared with at most 64 points per block.
    """
    points, scope = _resolve_scope(points, date_col, within)
    return _join_masks(
        points, _build_day_masks(intervals, scope), keys, date_col, "inner"
    )


def count_covered_by_day(
    intervals: DataFrame,
    group_cols: Sequence[str],
    count_keys: Mapping[str, Sequence[str]],
    period: Period,
) -> DataFrame:
    """Count the distinct keys covered by an interval, per group and ``day`` of ``period``.

    ``count_keys`` maps each output column to the key columns whose distinct values it counts.
    Keys are deduplicated and counted as bitmasks; only the distinct masks are exploded into days.
    """
    id_cols = list(
        dict.fromkeys(name for key_cols in count_keys.values() for name in key_cols)
    )
    key_structs = listed(
        f"struct({literal(count_col)} AS _count, "
        + listed(f"IF({name in key_cols}, {name}, NULL) AS {name}" for name in id_cols)
        + ")"
        for count_col, key_cols in count_keys.items()
    )
    return (
        _build_day_masks(intervals, period)
        .selectExpr(*group_cols, "_block", "_days", f"inline(array({key_structs}))")
        .groupBy(*group_cols, "_block", "_count", *id_cols)
        .agg(F.expr("bit_or(_days) AS _days"))
        .groupBy(*group_cols, "_block", "_count", "_days")
        .agg(F.expr("count(*) AS _members"))
        .selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS _bit")
        .filter("bit_get(_days, _bit) = 1")
        .groupBy(
            F.expr(f"date_from_unix_date(_block * {_BLOCK_DAYS} + _bit) AS day"),
            *group_cols,
        )
        .agg(
            *(
                F.expr(f"sum(IF(_count = {literal(c)}, _members, 0)) AS {c}")
                for c in count_keys
            )
        )
    )


def _block_index(date_expr: str) -> str:
    return f"shiftright(unix_date({date_expr}), {_BLOCK_SHIFT})"


def _resolve_scope(
    points: DataFrame, date_col: str, within: Scope | None
) -> tuple[DataFrame, Scope]:
    """Return the points and the scope to build masks for: a period or a DataFrame of blocks.

    Each block includes its ``_era``, a bucket of about 45 years used as the join key to intervals.
    """
    if isinstance(within, Period):
        return points, within
    if within is None:
        points = within = checkpoint(points)
    blocks = within.selectExpr(f"{_block_index(date_col)} AS _block").distinct()
    era_expr = f"shiftright(_block, {_ERA_SHIFT - _BLOCK_SHIFT}) AS _era"
    return points, blocks.selectExpr("_block", era_expr)


def _build_day_masks(intervals: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per interval and ``_block`` in ``scope``, with the bitmask ``_days``.

    The scope prevents an interval ending in the year 9999 from exploding into 45,000 rows.
    """
    start, end = "start_date", "end_date"
    if isinstance(scope, Period):
        start = f"greatest(start_date, {literal(scope.start)})"
        end = f"least(end_date, {literal(scope.end)})"
    valid_intervals = intervals.filter(f"start_date <= end_date AND {start} <= {end}")

    def explode_buckets(shift: int) -> str:
        first, last = (
            f"shiftright(unix_date({bound}), {shift})" for bound in (start, end)
        )
        return f"explode(sequence({first}, {last}))"

    if isinstance(scope, Period):
        interval_blocks = valid_intervals.selectExpr(
            "*", f"{explode_buckets(_BLOCK_SHIFT)} AS _block"
        )
    else:
        # Four-digit years span fewer than 60,000 blocks, which bounds the broadcast size.
        interval_blocks = (
            valid_intervals.selectExpr("*", f"{explode_buckets(_ERA_SHIFT)} AS _era")
            .join(broadcast(scope), "_era")
            .filter(
                f"_block >= {_block_index(start)} AND _block <= {_block_index(end)}"
            )
            .drop("_era")
        )
    days_before = f"greatest(unix_date({start}) - _block * {_BLOCK_DAYS}, 0)"
    days_after = f"greatest((_block + 1) * {_BLOCK_DAYS} - 1 - unix_date({end}), 0)"
    return interval_blocks.selectExpr(
        "*",
        f"shiftleft(-1L, {days_before}) & shiftrightunsigned(-1L, {days_after}) AS _days",
    )


def _join_masks(
    points: DataFrame, masks: DataFrame, keys: Sequence[str], date_col: str, how: str
) -> DataFrame:
    bucketed = points.selectExpr("*", f"{_block_index(date_col)} AS _block")
    is_covered = f"bit_get(_days, pmod(unix_date({date_col}), {_BLOCK_DAYS})) = 1"
    return splittable_join(bucketed, masks, [*keys, "_block"], how, is_covered).drop(
        "_block", "_days"
    )
