"""Attendance over time per contract: streaks, peaks, monthly statements and workplace history.

Rows are first aggregated to one per contract and day, so the number of days bounds every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_KEY, CONTRACT_DAY_KEY
from musterbook.functions.days import (
    is_working_day,
    descending_time_key,
    month_start,
    working_day_no,
)
from musterbook.functions.sql import listed, evaluate_once
from musterbook.inputs import Inputs, load
from musterbook.operators.columns import union_by_name
from musterbook.plans.reconcile import (
    aggregate_by_day,
    filter_by_period,
    flag_posted,
    unexcused,
)
from musterbook.plans.report import flag_on_leave
from musterbook.plans.workplaces import WORKPLACE_KEY
from musterbook.session import checkpoint

CONTRACT_WINDOW = f"PARTITION BY {listed(CONTRACT_KEY)} ORDER BY absence_date"


def _latest_value(text: str) -> str:
    """Build a SQL aggregate for the most recently loaded ``text``, taking the smallest on ties."""
    return f"min(struct({descending_time_key('loaded_at')}, {text})).{text}"


def _count_distinct_days(condition: str = "true") -> str:
    """Build a SQL aggregate counting the distinct days that match ``condition`` within one month.

    Uses a bitmask, since ``count(DISTINCT ...)`` would shuffle a row for every day.
    """
    return f"bigint(bit_count(bit_or(IF({condition}, shiftleft(1L, day(absence_date)), 0L))))"


def find_streaks(
    attendance: DataFrame, postings: DataFrame, leaves: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive unexcused working days, ignoring weekends."""
    absence_days = aggregate_by_day(
        unexcused(attendance).filter(is_working_day("absence_date"))
    )
    streak_id = (
        f"{working_day_no('absence_date')} - row_number() OVER ({CONTRACT_WINDOW})"
    )
    return (
        flag_on_leave(flag_posted(absence_days, postings), leaves)
        .selectExpr("*", f"{streak_id} AS run_no")
        .groupBy(*CONTRACT_KEY, "run_no")
        .agg(
            expr("min(absence_date) AS first_day"),
            expr("max(absence_date) AS last_day"),
            expr("count(*) AS day_count"),
            expr("count_if(posted) AS posted_days"),
            expr("count_if(on_leave) AS leave_days"),
        )
        .filter(f"day_count >= {min_days}")
        .drop("run_no")
    )


def find_peak_windows(
    attendance: DataFrame, leaves: DataFrame, window_days: int = 30
) -> DataFrame:
    """Find each contract's earliest rolling window with the most unexcused days not on leave."""
    rolling_count = f"count(*) OVER ({CONTRACT_WINDOW} RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    return (
        flag_on_leave(aggregate_by_day(unexcused(attendance)), leaves)
        .filter("NOT on_leave")
        .selectExpr(*CONTRACT_DAY_KEY, f"{rolling_count} AS recent_days")
        .groupBy(*CONTRACT_KEY)
        .agg(
            expr("count(*) AS total_days"),
            expr("max(recent_days) AS peak_days"),
            expr(
                "min_by(absence_date, struct(-recent_days, absence_date)) AS peak_end"
            ),
        )
    )


def build_monthly_statement(
    attendance: DataFrame, postings: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Count unexcused days per contract and month as posted, on leave or open, in that precedence.

    Only unexcused days are joined to the ledger, and only unposted days to the leaves. All other
    rows are partially aggregated by month before the shuffle.
    """
    records = checkpoint(
        filter_by_period(attendance).select(
            *CONTRACT_DAY_KEY, "unexcused", "missing_minutes"
        )
    )
    absences = records.filter("unexcused")
    absence_days = aggregate_by_day(absences, "max(missing_minutes) AS minutes")
    unposted = flag_posted(absence_days, postings).filter("NOT posted")
    return (
        union_by_name(records, flag_on_leave(unposted, leaves, within=absences))
        .groupBy(*CONTRACT_KEY, expr(f"{month_start('absence_date')} AS month_start"))
        .agg(
            expr(f"{_count_distinct_days()} AS recorded_days"),
            expr(f"{_count_distinct_days('unexcused')} AS unexcused_days"),
            # on_leave is non-null only in the rows for unposted days.
            expr("count_if(on_leave) AS leave_days"),
            expr("count_if(NOT on_leave) AS open_days"),
            expr("coalesce(sum(IF(NOT on_leave, minutes, 0)), 0) AS open_minutes"),
        )
        .selectExpr(
            *CONTRACT_KEY,
            "month_start",
            "recorded_days",
            "unexcused_days",
            "unexcused_days - leave_days - open_days AS posted_days",
            "leave_days",
            "open_days",
            "open_minutes",
        )
    )


def find_conflicting_days(attendance: DataFrame) -> DataFrame:
    """Find days with both unexcused and other records, and report the latest occurrence."""
    return aggregate_by_day(
        filter_by_period(attendance).filter("occurrence != ''"),
        "count_if(unexcused) AS unexcused_rows",
        "count_if(NOT unexcused) AS other_rows",
        "count(DISTINCT export_name) AS exports",
        f"{_latest_value('occurrence')} AS latest_occurrence",
    ).filter("unexcused_rows > 0 AND other_rows > 0")


def build_workplace_history(attendance: DataFrame) -> DataFrame:
    """Build each contract's SCD Type 2 workplace history; a row ends the day before the next starts.

    Schools are keyed by code and offices by uppercased name, so spelling variations do not count
    as transfers. If a day has several workplaces, the most recently loaded one is used.
    """
    records = filter_by_period(attendance).selectExpr(
        "*", f"{evaluate_once(WORKPLACE_KEY)} AS workplace"
    )
    return (
        aggregate_by_day(
            records.filter("workplace != ''"),
            f"{_latest_value('workplace')} AS workplace",
        )
        .selectExpr(
            "*",
            f"workplace <=> lag(workplace) OVER ({CONTRACT_WINDOW}) AS stayed",
            f"row_number() OVER ({CONTRACT_WINDOW}) AS day_no",
            f"count(*) OVER (PARTITION BY {listed(CONTRACT_KEY)}) AS all_days",
        )
        .filter("NOT stayed")
        .selectExpr(
            *CONTRACT_KEY,
            "absence_date AS valid_from",
            f"lead(absence_date) OVER ({CONTRACT_WINDOW}) - 1 AS valid_to",
            "workplace",
            f"coalesce(lead(day_no) OVER ({CONTRACT_WINDOW}), all_days + 1) - day_no AS days_seen",
        )
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absences of 3+ consecutive working days: possible unrecorded leave or job abandonment."""
    return find_streaks(*load(spark, data_dir, "attendance", "postings", "leaves"))


def rolling_absence_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's 30-day window with the most unexcused absences not covered by leave."""
    return find_peak_windows(*load(spark, data_dir, "attendance", "leaves"))


def contract_month_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and still-open absence days per contract and month, for payroll."""
    return build_monthly_statement(
        *load(spark, data_dir, "attendance", "postings", "leaves")
    )


def contradictory_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with conflicting time clock records, whose findings may be stale."""
    return find_conflicting_days(Inputs(spark, data_dir).attendance)


def workplace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workplace was responsible for each contract over time."""
    return build_workplace_history(Inputs(spark, data_dir).attendance)
