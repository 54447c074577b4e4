"""Cross-check the leave annotation against all covering, nearest and open-ended leaves.

The functions take ``days``: one row per employee, contract and ``absence_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_KEY, CONTRACT_DAY_KEY
from musterbook.functions.sql import listed, literal
from musterbook.inputs import load
from musterbook.operators.columns import union_by_name
from musterbook.operators.intervals import annotate_first_interval, interval_join
from musterbook.operators.ranking import number_rows
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.leaves import IS_VALID, LEAVE_COLUMNS
from musterbook.plans.reconcile import aggregate_by_day, unposted_days
from musterbook.session import checkpoint
from musterbook.sources.exports import with_line_numbers


def match_all_leaves(
    days: DataFrame, leaves: DataFrame, within: Period | None = None
) -> DataFrame:
    """Join each day to every leave that covers it; the audit uses the leave with ``match_no`` 1."""
    leaves = with_line_numbers(leaves.selectExpr(*LEAVE_COLUMNS))
    matches = checkpoint(
        interval_join(days, leaves, CONTRACT_KEY, "absence_date", within)
    )
    numbered = number_rows(matches, CONTRACT_DAY_KEY, "line_no", "match_no")
    return numbered.withColumn("match_no", expr("int(match_no)"))


def find_nearest_leaves(days: DataFrame, leaves: DataFrame) -> DataFrame:
    """Find the previous and next valid leave for each day that no leave covers.

    Absences and leave boundaries are unioned into one timeline per contract, each contributing at
    most one row per calendar day. Window functions then scan it in ascending and descending order.
    """
    bounds = """stack(2, start_date, line_no, end_date, NULL, end_date, NULL, NULL, line_no)
        AS (absence_date, starting, reach, ending)"""
    leave_events = aggregate_by_day(
        leaves.filter(IS_VALID).selectExpr(*CONTRACT_KEY, bounds),
        "min(starting) AS starting",
        "max(reach) AS reach",
        "min(ending) AS ending",
    )
    asc_window = f"OVER (PARTITION BY {listed(CONTRACT_KEY)} ORDER BY absence_date)"
    desc_window = (
        f"OVER (PARTITION BY {listed(CONTRACT_KEY)} ORDER BY absence_date DESC)"
    )
    last_end = f"max(IF(ending IS NULL, NULL, absence_date)) {asc_window}"
    next_start = f"min(IF(starting IS NULL, NULL, absence_date)) {desc_window}"
    return (
        union_by_name(
            days.selectExpr(*CONTRACT_DAY_KEY, "true AS absent"), leave_events
        )
        .selectExpr(
            *CONTRACT_DAY_KEY,
            f"last(ending, true) {asc_window} AS previous_line_no",
            f"datediff(absence_date, {last_end}) AS days_since",
            f"last(starting, true) {desc_window} AS next_line_no",
            f"datediff({next_start}, absence_date) AS days_until",
            f"absent AND coalesce(max(reach) {asc_window} < absence_date, true) AS uncovered",
        )
        .filter("uncovered")
        .drop("uncovered")
    )


def find_open_ended_leave_days(
    days: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Return days covered by no valid leave but on or after the start of an open-ended one."""
    extended_leaves = leaves.selectExpr(
        "* EXCEPT (end_date)",
        "status = 'open' AS is_open",
        f"IF(status = 'open', {literal(period.end)}, end_date) AS end_date",
    )
    # Valid leaves sort first, so an open-ended leave is selected only if none covers the day.
    leave_columns = {
        name: name for name in ("is_open", "line_no", "leave_type", "start_date")
    }
    return (
        annotate_first_interval(
            days,
            extended_leaves,
            CONTRACT_KEY,
            "absence_date",
            ["is_open", "line_no"],
            leave_columns,
            period,
        )
        .filter("is_open")
        .selectExpr(
            "* EXCEPT (is_open)", "datediff(absence_date, start_date) AS days_open"
        )
    )


def _load_days_and_leaves(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame]:
    attendance, postings, leaves = load(
        spark, data_dir, "attendance", "postings", "leaves"
    )
    return unposted_days(attendance, postings, period), leaves


def absence_leave_matches(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return all leaves that cover each unposted day, ranked in the audit's priority order."""
    return match_all_leaves(*_load_days_and_leaves(spark, data_dir, period), period)


def nearest_leave(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Find the leaves before and after each uncovered unposted day; a close one may be misdated."""
    return find_nearest_leaves(*_load_days_and_leaves(spark, data_dir, period))


def open_leave_cover(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return unposted days that would be covered if open-ended leaves were treated as valid."""
    return find_open_ended_leave_days(
        *_load_days_and_leaves(spark, data_dir, period), period
    )
