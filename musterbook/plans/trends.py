"""Track absence posting rates and backlog over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY
from musterbook.functions.days import month_start
from musterbook.functions.sql import literal
from musterbook.inputs import load
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import (
    aggregate_by_day,
    filter_by_period,
    flag_posted,
    posted_days,
    unexcused,
)
from musterbook.plans.report import RECONCILE_INPUTS
from musterbook.plans.workplaces import place

# Postings for the school year keep arriving through the following quarter.
FOLLOW_UP_END = date(2025, 3, 31)


def compute_monthly_posting_rates(
    absences: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute the share of absence days that have a posting, per assigned region and month.

    ``rate_change`` compares with the previous calendar month, and is null if that had no absences.
    """
    days = (
        absences.filter("region IS NOT NULL")
        .selectExpr("region", *CONTRACT_DAY_KEY)
        .distinct()
    )
    month_window = "OVER (PARTITION BY region ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {month_window} = add_months(month_start, -1)"
    rate_change = (
        f"IF({is_consecutive}, posting_rate - lag(posting_rate) {month_window}, NULL)"
    )
    return (
        flag_posted(days, postings)
        .groupBy("region", expr(f"{month_start('absence_date')} AS month_start"))
        .agg(
            expr("count(*) AS absence_days"),
            expr("count_if(posted) AS posted_days"),
            expr("count_if(posted) / count(*) AS posting_rate"),
        )
        .selectExpr("*", f"{rate_change} AS rate_change")
    )


def compute_backlog(
    attendance: DataFrame, postings: DataFrame, period: Period, until: date
) -> DataFrame:
    """Count the period's opened, closed and pending absence days for each date up to ``until``.

    A day opens when its first unexcused row is loaded and closes once its first posting is also
    loaded. Days opened before the period starts count toward the backlog from the first date.
    """
    report_period = Period(period.start, until)
    first_load_date = "date(min(loaded_at))"
    absence_days = aggregate_by_day(
        unexcused(attendance, period), f"{first_load_date} AS opened_on"
    ).join(
        posted_days(
            filter_by_period(postings, period), f"{first_load_date} AS posted_on"
        ),
        CONTRACT_DAY_KEY,
        "left",
    )
    closed_on = "IF(posted_on < opened_on, opened_on, posted_on)"
    events = absence_days.selectExpr(
        f"stack(2, opened_on, 1, 0, {closed_on}, 0, 1) AS (report_date, opens, closes)"
    )
    date_spine = attendance.sparkSession.sql(
        f"SELECT explode({report_period.days()}), 0, 0"
    )
    # The running total is over one row per calendar date.
    return (
        events.filter(f"report_date <= {literal(until)}")
        .union(date_spine)
        .groupBy("report_date")
        .agg(expr("sum(opens) AS opened"), expr("sum(closes) AS closed"))
        .selectExpr("*", "sum(opened - closed) OVER (ORDER BY report_date) AS backlog")
        .filter(report_period.holds("report_date"))
    )


def region_posting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of each region's unexcused absence days posted to the ledger."""
    attendance, postings, placement, rules = load(spark, data_dir, *RECONCILE_INPUTS)
    return compute_monthly_posting_rates(
        place(unexcused(attendance), placement, rules), postings
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    until: date = FOLLOW_UP_END,
) -> DataFrame:
    """Return the daily count of known unexcused absences awaiting a posting."""
    return compute_backlog(
        *load(spark, data_dir, "attendance", "postings"), period, until
    )
