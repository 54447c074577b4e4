"""Analyze leave records: continuous periods, overlaps and daily headcounts.

A shared employee ID can have any number of leaves. To limit skew, leaves are aggregated by day
before any per-contract window runs, so the number of calendar days bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_KEY
from musterbook.functions.sql import listed
from musterbook.inputs import Inputs
from musterbook.operators.intervals import count_covered_by_day
from musterbook.operators.joins import semi_join, splittable_join
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.report import RECONCILE_INPUTS, reconcile
from musterbook.session import checkpoint

LEAVE_COLUMNS = ["line_no", *CONTRACT_KEY, "leave_type", "start_date", "end_date"]
IS_VALID = "start_date <= end_date"


def merge_periods(leaves: DataFrame) -> DataFrame:
    """Merge each contract's overlapping and adjacent valid leaves into continuous periods."""
    window_prefix = f"PARTITION BY {listed(CONTRACT_KEY)} ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING"
    previous_max_end = f"max(end_date) OVER ({window_prefix} AND 1 PRECEDING)"
    return (
        leaves.filter(IS_VALID)
        .groupBy(*CONTRACT_KEY, "start_date")
        .agg(
            expr("max(end_date) AS end_date"),
            expr("count(*) AS leaves"),
            expr("min(struct(line_no, leave_type)) AS earliest"),
        )
        .selectExpr("*", f"datediff(start_date, {previous_max_end}) > 1 AS after_gap")
        .selectExpr(
            "*",
            f"count_if(after_gap) OVER ({window_prefix} AND CURRENT ROW) AS period_no",
        )
        .groupBy(*CONTRACT_KEY, "period_no")
        .agg(
            expr("min(start_date) AS period_start"),
            expr("max(end_date) AS period_end"),
            expr("datediff(max(end_date), min(start_date)) + 1 AS day_count"),
            expr("sum(leaves) AS leave_count"),
            expr("min(earliest).leave_type AS leave_type"),
        )
        .drop("period_no")
    )


def count_overlaps(leaves: DataFrame) -> DataFrame:
    """Return valid leaves that overlap within a contract, with total and other-type counts.

    This avoids a pairwise self-join. The number of leaves intersecting a given leave is the number
    started by its end minus the number ended before its start, both running totals over the
    contract's days. The same totals per leave type give the same-type overlaps, which do not
    affect the audit.
    """
    # Count each leave in two scopes: all of its contract's leaves, and those of the same type.
    partition_cols = [*CONTRACT_KEY, "scope"]
    scopes = (
        "explode(array('all', coalesce('type ' || leave_type, 'no type'))) AS scope"
    )
    bounds = "stack(2, start_date, true, end_date, false) AS (day, is_start)"
    valid_leaves = checkpoint(leaves.filter(IS_VALID).selectExpr(*LEAVE_COLUMNS))
    events = valid_leaves.selectExpr("*", scopes, bounds)
    running_window = f"OVER (PARTITION BY {listed(partition_cols)} ORDER BY day)"
    running_totals = (
        events.groupBy(*partition_cols, "day")
        .agg(
            expr("count_if(is_start) AS starts"), expr("count_if(NOT is_start) AS ends")
        )
        .selectExpr(
            *partition_cols,
            "day",
            f"sum(starts) {running_window} AS started",
            f"sum(ends) {running_window} - ends AS ended",
        )
    )
    return (
        splittable_join(events, running_totals, [*partition_cols, "day"], "inner")
        .selectExpr("*", "IF(is_start, -ended, started) AS met")
        .groupBy(*LEAVE_COLUMNS)
        .agg(
            expr("sum(IF(scope = 'all', met, 0)) - 1 AS overlap_count"),
            expr("sum(IF(scope = 'all', met, -met)) AS other_type_count"),
        )
        .filter("overlap_count > 0")
    )


def count_staff_on_leave(leaves: DataFrame, period: Period) -> DataFrame:
    """Count distinct contracts and employees on leave per day of ``period`` and leave type."""
    distinct_keys = {"contracts": CONTRACT_KEY, "employees": ["employee_id"]}
    counts = count_covered_by_day(leaves, ["leave_type"], distinct_keys, period)
    return counts.withColumnRenamed("day", "leave_date")


def prepare_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed leave, with a status indicating whether it can cover any day."""
    day_count = f"IF({IS_VALID}, datediff(end_date, start_date) + 1, NULL) AS day_count"
    return Inputs(spark, data_dir).leaves.selectExpr(
        *LEAVE_COLUMNS, "status", day_count
    )


def leaves_of_flagged_staff(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return all leave records of employees with a finding, regardless of validity or contract."""
    inputs = Inputs(spark, data_dir)
    *_, leaves = inputs.load(*RECONCILE_INPUTS, "leaves")
    return semi_join(
        leaves.selectExpr(*LEAVE_COLUMNS), reconcile(inputs, period), ["employee_id"]
    )


def merge_leave_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's continuous leave periods, with the type of the first-listed leave."""
    return merge_periods(Inputs(spark, data_dir).leaves)


def overlapping_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping leaves, where source order determines the reported leave type."""
    return count_overlaps(Inputs(spark, data_dir).leaves)


def staff_on_leave_by_day(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Count the contracts and employees on leave each day, by leave type."""
    return count_staff_on_leave(Inputs(spark, data_dir).leaves, period)
