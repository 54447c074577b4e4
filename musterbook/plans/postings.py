"""Check the ledger for unmatched, mistimed, mis-keyed and multi-day postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_KEY, CONTRACT_DAY_KEY
from musterbook.functions.sql import literal
from musterbook.inputs import load
from musterbook.operators.columns import union_by_name
from musterbook.operators.intervals import annotate_first_interval
from musterbook.operators.joins import left_join_lookup, never_broadcast
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import (
    aggregate_by_day,
    filter_by_period,
    get_first_postings,
    unexcused,
    unposted_days,
)
from musterbook.plans.report import annotate_leaves
from musterbook.session import checkpoint


def find_unmatched_postings(
    postings: DataFrame, attendance: DataFrame, period: Period
) -> DataFrame:
    """Return the period's postings whose day has no unexcused attendance row.

    ``reason`` is ``other_occurrence`` if the day has other attendance rows, else ``no_record``.
    """
    attendance_days = aggregate_by_day(
        filter_by_period(attendance, period), "bool_or(unexcused) AS supported"
    )
    reason = "IF(supported IS NULL, 'no_record', 'other_occurrence') AS reason"
    return (
        left_join_lookup(
            filter_by_period(postings, period),
            never_broadcast(attendance_days),
            CONTRACT_DAY_KEY,
        )
        .filter("supported IS NOT TRUE")
        .selectExpr("line_no", *CONTRACT_DAY_KEY, "entry_type", reason)
    )


def find_postings_during_leave(postings: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return postings covered by a leave; ``leave_known`` means the leave was already loaded."""
    postings = postings.select(
        "line_no", *CONTRACT_DAY_KEY, "entry_type", "quantity", "loaded_at"
    )
    annotated = annotate_leaves(
        postings, leaves, leave_line_no="line_no", known_at="loaded_at"
    )
    return annotated.filter("leave_line_no IS NOT NULL").selectExpr(
        "line_no",
        *CONTRACT_DAY_KEY,
        "entry_type",
        "quantity",
        "leave_line_no",
        "leave_type",
        "known_at <= loaded_at AS leave_known",
    )


def find_time_mismatches(postings: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return days whose first posting is part-day and differs in minutes from the time clock."""
    clock_minutes = aggregate_by_day(
        unexcused(attendance), "max(missing_minutes) AS clock_minutes"
    )
    return (
        get_first_postings(postings, "part_day", "amount AS posted_minutes")
        .join(never_broadcast(clock_minutes), CONTRACT_DAY_KEY)
        .filter(
            "part_day AND clock_minutes IS NOT NULL AND NOT posted_minutes <=> clock_minutes"
        )
        .selectExpr(
            "* EXCEPT (part_day)", "posted_minutes - clock_minutes AS difference"
        )
    )


def find_near_misses(
    attendance: DataFrame, postings: DataFrame, period: Period, max_days: int = 3
) -> DataFrame:
    """Pair each unposted day with the same employee's nearest posting that matches no absence.

    An unmatched posting is a candidate if it has the same date but a different contract, or the
    same contract and a date up to ``max_days`` away. Ties are broken by lowest line number.
    """
    combined = union_by_name(
        unexcused(attendance).selectExpr(*CONTRACT_DAY_KEY, "true AS absent"),
        filter_by_period(postings).selectExpr(
            *CONTRACT_DAY_KEY, "false AS absent", "line_no"
        ),
    )
    days = aggregate_by_day(
        combined, "bool_or(absent) AS absent", "min(line_no) AS line_no"
    )
    unmatched = checkpoint(days.filter("NOT absent OR line_no IS NULL"))
    unposted = filter_by_period(unmatched.filter("absent"), period).selectExpr(
        *CONTRACT_DAY_KEY
    )

    # Explode each unmatched posting into its candidate dates so both lookups are equi-joins.
    candidate_struct = "struct(abs(day_offset), line_no, contract_id AS posted_contract_id, day_offset)"
    candidates = (
        unmatched.filter("NOT absent")
        .selectExpr("*", f"explode(sequence({-max_days}, {max_days})) AS day_offset")
        .selectExpr(
            *CONTRACT_KEY,
            "absence_date - day_offset AS absence_date",
            f"{candidate_struct} AS offer",
        )
    )
    wrong_day = aggregate_by_day(
        candidates.filter("offer.day_offset != 0"), "min(offer) AS wrong_day"
    )
    wrong_contract = (
        candidates.filter("offer.day_offset = 0")
        .groupBy("employee_id", "absence_date")
        .agg(expr("min(offer) AS wrong_contract"))
    )
    return (
        left_join_lookup(
            unposted, never_broadcast(wrong_contract), ["employee_id", "absence_date"]
        )
        .join(never_broadcast(wrong_day), CONTRACT_DAY_KEY, "left")
        .selectExpr(*CONTRACT_DAY_KEY, "coalesce(wrong_contract, wrong_day) AS best")
        .filter("best IS NOT NULL")
        .selectExpr(
            *CONTRACT_DAY_KEY,
            "best.line_no",
            "best.posted_contract_id",
            "best.day_offset",
        )
    )


def build_posting_intervals(postings: DataFrame, period: Period) -> DataFrame:
    """Convert postings of two or more full days to intervals, clipped to the end of the period."""
    days_left = f"datediff({literal(period.end)}, absence_date)"
    return postings.filter("NOT part_day AND amount >= 2").selectExpr(
        "*",
        "absence_date AS start_date",
        f"absence_date + int(least(amount - 1, {days_left})) AS end_date",
    )


def find_days_in_posting_intervals(
    attendance: DataFrame, postings: DataFrame, period: Period
) -> DataFrame:
    """Return unposted days within the calendar-day interval of an earlier full-day posting."""
    intervals = build_posting_intervals(postings, period)
    posting_columns = {
        "line_no": "line_no",
        "posting_date": "start_date",
        "quantity": "amount",
    }
    days = unposted_days(attendance, postings, period)
    return annotate_first_interval(
        days,
        intervals,
        CONTRACT_KEY,
        "absence_date",
        ["line_no"],
        posting_columns,
        period,
    ).filter("line_no IS NOT NULL")


def postings_without_absence(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Run the reverse reconciliation: find postings with no unexcused absence on the time clock."""
    return find_unmatched_postings(
        *load(spark, data_dir, "postings", "attendance"), period
    )


def postings_during_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absences posted against staff who were on leave, which may have to be reversed."""
    return find_postings_during_leave(*load(spark, data_dir, "postings", "leaves"))


def posted_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part-day postings whose minutes are unparseable or differ from the time clock."""
    return find_time_mismatches(*load(spark, data_dir, "postings", "attendance"))


def near_miss_postings(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return unposted days that were probably posted under the wrong contract or date."""
    return find_near_misses(*load(spark, data_dir, "attendance", "postings"), period)


def multi_day_posting_cover(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return days that the audit flags only because several days were posted as a single entry."""
    return find_days_in_posting_intervals(
        *load(spark, data_dir, "attendance", "postings"), period
    )
