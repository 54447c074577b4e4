"""Reconcile time clock attendance with ledger postings.

Any posting marks the whole day as posted for its employee and contract, regardless of quantity.
Unparseable IDs default to 0 on both sides and match each other, which can hide a finding;
``masked_absences`` lists where that may have happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import (
    ABSENCE_COLUMNS,
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    UNREADABLE_ID,
)
from musterbook.functions.parsing import parse_code
from musterbook.inputs import Inputs, load
from musterbook.operators.joins import (
    left_join_lookup,
    anti_join,
    never_broadcast,
    splittable_join,
)
from musterbook.operators.ranking import deduplicate_by_key
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.workplaces import (
    IS_OFFICE,
    IS_SCHOOL,
    build_lookup,
    assign_office_regions,
    parse_workplace,
)


def filter_by_period(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep rows whose ``absence_date`` is non-null and within ``period``, if one is given."""
    return df.filter(
        period.holds("absence_date") if period else "absence_date IS NOT NULL"
    )


def unexcused(attendance: DataFrame, period: Period | None = None) -> DataFrame:
    """Return unexcused attendance rows that pass :func:`filter_by_period`, including duplicates."""
    return filter_by_period(attendance.filter("unexcused"), period)


def aggregate_by_day(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row per employee, contract and day, with the given SQL aggregates.

    This removes skew from hot contract keys, leaving each at most one row per calendar day.
    """
    if not agg_exprs:
        return df.selectExpr(*CONTRACT_DAY_KEY).distinct()
    return df.groupBy(*CONTRACT_DAY_KEY).agg(*map(expr, agg_exprs))


def posted_days(postings: DataFrame, *agg_exprs: str) -> DataFrame:
    """Apply :func:`aggregate_by_day` to the postings for use as a non-broadcast join input."""
    return never_broadcast(aggregate_by_day(postings, *agg_exprs))


def flag_posted(days: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the boolean ``posted`` to rows already aggregated by :func:`aggregate_by_day`."""
    joined = days.join(
        posted_days(postings, "true AS posted"), CONTRACT_DAY_KEY, "left"
    )
    return joined.withColumn("posted", expr("posted IS NOT NULL"))


def find_unposted_rows(
    attendance: DataFrame, postings: DataFrame, period: Period
) -> DataFrame:
    """Return the period's unexcused attendance rows whose day has no posting."""
    return anti_join(
        unexcused(attendance, period),
        filter_by_period(postings, period),
        CONTRACT_DAY_KEY,
    )


def unposted_days(
    attendance: DataFrame, postings: DataFrame, period: Period, *agg_exprs: str
) -> DataFrame:
    """Return the period's unexcused days that have no posting, with aggregates over their rows."""
    days = aggregate_by_day(unexcused(attendance, period), *agg_exprs)
    return days.join(
        posted_days(filter_by_period(postings, period)), CONTRACT_DAY_KEY, "left_anti"
    )


def get_first_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``line_no`` and the given ``columns`` of the first posting per contract and day."""
    projected = postings.selectExpr(*CONTRACT_DAY_KEY, "line_no", *columns)
    return deduplicate_by_key(projected, CONTRACT_DAY_KEY, ["line_no"])


def candidate_absences(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return the audit's input: every unexcused row in the period, with normalized keys."""
    return unexcused(Inputs(spark, data_dir).attendance, period).selectExpr(
        "setor",
        "employee_name",
        *CONTRACT_KEY,
        "occurrence",
        "absence_date",
        "hours_worked",
        "missing_balance",
    )


def posted_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first posting per contract and day. Null dates form one group per contract."""
    return get_first_postings(
        Inputs(spark, data_dir).postings, "entry_type", "quantity"
    )


def unposted_absence_days(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return unexcused days not in the ledger, with their row count and maximum missing minutes."""
    attendance, postings = load(spark, data_dir, "attendance", "postings")
    agg_exprs = "count(*) AS row_count", "max(missing_minutes) AS missing_minutes"
    return unposted_days(attendance, postings, period, *agg_exprs)


def masked_absences(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return absences treated as posted only because an unparseable ID defaults to 0."""
    attendance, postings = load(spark, data_dir, "attendance", "postings")
    has_sentinel_id = f"{UNREADABLE_ID} IN (employee_id, contract_id)"

    def all_parseable(*columns: str) -> str:
        return " AND ".join(f"{parse_code(column)} IS NOT NULL" for column in columns)

    has_valid_posting = f"bool_or({all_parseable('numfunc', 'numvinc')}) AS sound"
    posted = posted_days(postings.filter(has_sentinel_id), has_valid_posting)
    absences = unexcused(attendance, period).filter(has_sentinel_id)
    is_unreliable_match = f"NOT (sound AND {all_parseable('matricula', 'vinculo')})"
    masked = splittable_join(
        absences, posted, CONTRACT_DAY_KEY, "left_semi", is_unreliable_match
    )
    return masked.selectExpr(
        "setor", "matricula", "vinculo", *ABSENCE_COLUMNS
    ).distinct()


def school_findings(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return distinct unposted absences at schools with a parseable code, even without a region."""
    attendance, postings, placement = load(
        spark, data_dir, "attendance", "postings", "placement"
    )
    absences = parse_workplace(
        find_unposted_rows(attendance.filter(IS_SCHOOL), postings, period)
    )
    return (
        left_join_lookup(
            absences.filter("unit_code IS NOT NULL"),
            build_lookup(placement),
            ["unit_code"],
        )
        .selectExpr(
            "unit_code", "unit", "unit_name", "region", "municipality", *ABSENCE_COLUMNS
        )
        .distinct()
    )


def admin_findings(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return distinct unposted absences at offices, with the region and its matching keyword."""
    attendance, postings, rules = load(
        spark, data_dir, "attendance", "postings", "rules"
    )
    absences = parse_workplace(
        find_unposted_rows(attendance.filter(IS_OFFICE), postings, period)
    )
    return (
        assign_office_regions(absences, rules)
        .selectExpr("office_region AS region", "keyword", "unit", *ABSENCE_COLUMNS)
        .distinct()
    )
