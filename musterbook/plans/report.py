"""The main audit pipeline: reconcile absences, then annotate them with leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.conventions import CONTRACT_KEY, FINDING_COLUMNS
from musterbook.inputs import Inputs
from musterbook.operators.intervals import Scope, annotate_first_interval, flag_covered
from musterbook.period import Period
from musterbook.plans.reconcile import find_unposted_rows
from musterbook.plans.workplaces import place

RECONCILE_INPUTS = ("attendance", "unordered_postings", "placement", "rules")


def assign_absence_sections(inputs: Inputs, period: Period) -> DataFrame:
    """Return the period's unposted attendance rows, each with a section or a reason it has none."""
    attendance, postings, placement, rules = inputs.load(*RECONCILE_INPUTS)
    return place(find_unposted_rows(attendance, postings, period), placement, rules)


def to_findings(absences: DataFrame) -> DataFrame:
    """Return distinct report rows for the absences that were assigned a region."""
    return absences.filter("region IS NOT NULL").selectExpr(*FINDING_COLUMNS).distinct()


def reconcile(inputs: Inputs, period: Period) -> DataFrame:
    """Stage one: return the findings, which are the distinct unposted absences with a region."""
    return to_findings(assign_absence_sections(inputs, period))


def annotate_leaves(
    df: DataFrame, leaves: DataFrame, within: Scope | None = None, **extra_columns: str
) -> DataFrame:
    """Stage two: set each row's ``leave_type`` from the first leave that covers its day.

    The first leave in source order is used, even if it has no type. Covered rows are kept, and any
    existing ``leave_type`` is overwritten. ``extra_columns`` maps output names to additional
    columns to take from that leave.
    """
    leave_columns = {**extra_columns, "leave_type": "leave_type"}
    return annotate_first_interval(
        df.drop(*leave_columns),
        leaves,
        CONTRACT_KEY,
        "absence_date",
        ["line_no"],
        leave_columns,
        within,
    )


def flag_on_leave(
    df: DataFrame, leaves: DataFrame, within: Scope | None = None
) -> DataFrame:
    """Add the boolean ``on_leave``: whether any leave, even with no type, covers the row's day."""
    return flag_covered(df, leaves, CONTRACT_KEY, "absence_date", "on_leave", within)


def audit(inputs: Inputs, period: Period) -> DataFrame:
    """Build the annotated report, combining both stages in one lazy plan."""
    *_, leaves = inputs.load(*RECONCILE_INPUTS, "leaves")
    return annotate_leaves(reconcile(inputs, period), leaves, period)
