"""Convert unposted absences into import-ready ledger entries, as the last step of the audit.

Each entry results in a pay deduction, so a day is drafted only if it passes every check. The rest
are held for manual review. The ledger itself is never modified.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from musterbook.conventions import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    FULL_DAY_POSTING,
    IS_IDENTIFIED_EMPLOYEE,
    PART_DAY_POSTING,
    UNREADABLE_ID,
)
from musterbook.functions.parsing import parse_minutes
from musterbook.functions.sql import literal
from musterbook.inputs import Inputs
from musterbook.operators.columns import union_by_name
from musterbook.operators.intervals import annotate_first_interval
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.postings import build_posting_intervals
from musterbook.plans.reconcile import unposted_days
from musterbook.session import cached, run_concurrently, new_work_folder
from musterbook.sinks.csv_export import LedgerExport
from musterbook.sinks.tables import Table
from musterbook.sources.records import parse_postings

log = logging.getLogger(__name__)

IS_DRAFTED = "status IN ('whole_day', 'part_day')"


def classify_unposted_days(
    attendance: DataFrame, postings: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Return each unposted day with its ``missing_minutes`` and the first matching ``status``.

    - ``unidentified``: the ids do not identify a single contract.
    - ``on_leave``: a leave period covers the day.
    - ``in_span``: a multi-day posting covers the day.
    - ``whole_day``: at least one row shows zero time worked.
    - ``part_day``: time worked and time missed are both positive.
    - ``no_time``: none of the above applies.
    """
    worked_agg = f"min({parse_minutes('hours_worked')}) AS worked"
    days = unposted_days(
        attendance, postings, period, worked_agg, "max(missing_minutes) AS missed"
    )
    # Union the leave and posting intervals so that a single lookup covers both.
    interval_columns = [*CONTRACT_KEY, "start_date", "end_date"]
    intervals = leaves.selectExpr(
        *interval_columns, "1 AS priority", "'on_leave' AS hold"
    ).union(
        build_posting_intervals(postings, period).selectExpr(
            *interval_columns, "2", "'in_span'"
        )
    )
    status_expr = f"""CASE
        WHEN NOT {IS_IDENTIFIED_EMPLOYEE} OR contract_id = {UNREADABLE_ID} THEN 'unidentified'
        WHEN hold IS NOT NULL THEN hold
        WHEN worked = 0 THEN 'whole_day'
        WHEN worked > 0 AND missed > 0 THEN 'part_day'
        ELSE 'no_time'
    END"""
    return annotate_first_interval(
        days,
        intervals,
        CONTRACT_KEY,
        "absence_date",
        ["priority"],
        {"hold": "hold"},
        period,
    ).selectExpr(
        *CONTRACT_DAY_KEY, f"{status_expr} AS status", "missed AS missing_minutes"
    )


def to_ledger_entries(days: DataFrame) -> DataFrame:
    """Build a ledger entry for each drafted day, for either one full day or the minutes missed."""
    is_full = "status = 'whole_day'"
    return days.filter(IS_DRAFTED).selectExpr(
        f"IF({is_full}, {literal(FULL_DAY_POSTING)}, {literal(PART_DAY_POSTING)}) AS frequencia",
        "employee_id AS numfunc",
        "contract_id AS numvinc",
        "absence_date AS dtini",
        f"IF({is_full}, 1, missing_minutes) AS quantidade",
    )


def run_drafts(inputs: Inputs, period: Period, output: str) -> DataFrame:
    """Write the entries to ``<output>/draft_postings``, and the rest to ``<output>/held_back``.

    Returns every unposted day with its status and the fields of its entry, as read back from both.
    """
    ledger_export = LedgerExport(inputs.spark, f"{output}/draft_postings")
    held_back_table = Table(inputs.spark, f"{output}/held_back", ["status"])
    tables = inputs.load("attendance", "unordered_postings", "leaves")
    with cached(classify_unposted_days(*tables, period)) as days:
        log.info(
            "unposted days by status: %s",
            dict(days.groupBy("status").count().collect()),
        )
        run_concurrently(
            inputs.spark,
            lambda: ledger_export.replace(to_ledger_entries(days)),
            lambda: held_back_table.replace(days.filter(f"NOT {IS_DRAFTED}")),
        )
    status_expr = "IF(part_day, 'part_day', 'whole_day') AS status"
    drafts = parse_postings(ledger_export.read())
    return union_by_name(
        drafts.selectExpr(
            *CONTRACT_DAY_KEY, status_expr, "frequencia", "dtini", "quantidade"
        ),
        held_back_table.read().select(*CONTRACT_DAY_KEY, "status"),
    )


def draft_missing_postings(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return each unposted day with its draft ledger entry or the reason it is held for review."""
    return run_drafts(Inputs(spark, data_dir), period, new_work_folder(spark, "drafts"))
