"""Approximate queries using sketches, for cases where exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY
from musterbook.functions.days import hours_since_midnight, month_start
from musterbook.inputs import Inputs, load
from musterbook.operators.sketches import BloomFilter, heavy_hitters
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import aggregate_by_day, filter_by_period, unexcused
from musterbook.plans.workplaces import place
from musterbook.session import new_work_folder
from musterbook.sinks.tables import Table
from musterbook.sources.records import IS_POSTING, parse_postings

# 2^14 HyperLogLog registers: about 8 KB per sketch, with a standard error of 0.8%.
STAFF_SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def store_staff_sketches(absences: DataFrame, output: str) -> DataFrame:
    """Write a HyperLogLog sketch of the employees in ``absences`` for each region and month."""
    table = Table(absences.sparkSession, f"{output}/staff_sketches")
    table.replace(
        absences.filter("region IS NOT NULL")
        .groupBy("region", expr(f"{month_start('absence_date')} AS month_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(employee_id, {STAFF_SKETCH_PRECISION}) AS staff"),
        )
    )
    return table.read()


def estimate_staff(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees per region, monthly and overall (``all``)."""
    labels_expr = (
        "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS period_label"
    )
    return (
        sketches.selectExpr("*", labels_expr)
        .groupBy("region", "period_label")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(staff)) AS employees"),
        )
    )


def estimate_delays(postings: DataFrame) -> DataFrame:
    """Estimate posting delay quantiles per month and entry type.

    The delay is the number of hours from the start of the absence date to the posting's load time.
    """
    delay_expr = hours_since_midnight("absence_date", "loaded_at")
    quantiles_expr = (
        f"percentile_approx({delay_expr}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        filter_by_period(postings)
        .groupBy(expr(f"{month_start('absence_date')} AS month_start"), "entry_type")
        .agg(expr("count(*) AS postings"), expr(f"{quantiles_expr} AS hours"))
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def find_heavy_hitters(attendance: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find employees and workplaces whose share of unexcused rows is at least ``min_support``.

    The error tolerance is one tenth of ``min_support``.
    """
    absences = attendance.filter("unexcused")
    items = absences.selectExpr("employee_id AS employee", "setor AS workplace")
    return heavy_hitters(items, min_support, tolerance=min_support / 10)


def store_posted_filter(ledger: DataFrame, output: str) -> None:
    """Write a Bloom filter of the raw ``ledger``'s posted days to ``<output>/posted_filter``."""
    bloom = BloomFilter.sized_for(CONTRACT_DAY_KEY, ledger.filter(IS_POSTING).count())
    table = Table(ledger.sparkSession, f"{output}/posted_filter")
    table.replace(
        bloom.build(filter_by_period(parse_postings(ledger))), blocks=bloom.blocks
    )


def screen_unposted(attendance: DataFrame, period: Period, output: str) -> DataFrame:
    """Return unexcused days in ``period`` that are definitely not in the stored Bloom filter."""
    table = Table(attendance.sparkSession, f"{output}/posted_filter")
    bits = table.read()
    days = aggregate_by_day(unexcused(attendance, period), "count(*) AS row_count")
    return BloomFilter(CONTRACT_DAY_KEY, table.notes["blocks"]).certainly_absent(
        days, bits
    )


def approx_absent_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of absent employees per region, monthly and overall."""
    attendance, placement, rules = load(
        spark, data_dir, "attendance", "placement", "rules"
    )
    absences = place(unexcused(attendance), placement, rules)
    return estimate_staff(
        store_staff_sketches(absences, new_work_folder(spark, "sketches"))
    )


def approx_posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay between an absence and its ledger posting."""
    return estimate_delays(Inputs(spark, data_dir).postings)


def approx_absence_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee IDs and workplaces that account for at least 0.5% of all unexcused rows."""
    return find_heavy_hitters(Inputs(spark, data_dir).undated_attendance)


def approx_unposted_screen(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Find unposted days using a Bloom filter of the ledger.

    False positives in the filter may hide a few unposted days, but a posted day is never returned.
    """
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "screen")
    store_posted_filter(inputs.table("ledger"), output)
    return screen_unposted(inputs.attendance, period, output)
