"""Summaries of the audit report for readers and reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY
from musterbook.functions.parsing import parse_minutes
from musterbook.inputs import Inputs
from musterbook.operators.profile import compute_column_widths
from musterbook.operators.ranking import top_n_per_key
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.report import audit, reconcile
from musterbook.session import checkpoint


def index_sections(report: DataFrame) -> DataFrame:
    """Return one row per region and kind, numbered by region (code point order), schools first.

    Two groups can share a section name, by truncation or because a region lacks ``DRE``.
    """
    # The windows process at most two rows per configured region, regardless of report size.
    return (
        report.groupBy("region", "kind", "section")
        .agg(expr("count(*) AS findings"))
        .selectExpr(
            "row_number() OVER (ORDER BY region, kind DESC) AS section_no",
            "*",
            "count(*) OVER (PARTITION BY section) > 1 AS name_shared",
            "bigint(size(collect_set(region) OVER ())) AS total_regions",
            "count(*) OVER () AS total_sections",
        )
    )


def count_annotated(report: DataFrame) -> DataFrame:
    """Count findings and leave-annotated findings per section, plus the overall annotated total."""
    # The unpartitioned window processes only one row per section.
    return report.groupBy("section").agg(
        expr("count(*) AS findings"),
        expr("count(leave_type) AS annotated"),
        expr("sum(count(leave_type)) OVER () AS total_annotated"),
    )


def roll_up_findings(report: DataFrame) -> DataFrame:
    """Compute workplace, municipality, region and grand totals, identified by ``level_name``."""
    rollup_cols = ["region", "municipality", "unit"]
    level = """CASE grouping_id()
        WHEN 0 THEN 'unit' WHEN 1 THEN 'municipality' WHEN 3 THEN 'region' ELSE 'total' END"""
    # Pre-aggregate by employee to limit the cost of the rollup's fourfold row expansion.
    per_employee = report.groupBy(*rollup_cols, "employee_id").agg(
        expr("count(*) AS findings"),
        expr("count(leave_type) AS annotated"),
        expr(
            f"sum(coalesce({parse_minutes('missing_balance')}, 0)) AS missing_minutes"
        ),
    )
    return (
        per_employee.rollup(*rollup_cols)
        .agg(
            expr(f"{level} AS level_name"),
            expr("sum(findings) AS findings"),
            expr("sum(annotated) AS annotated"),
            expr("count(DISTINCT employee_id) AS employees"),
            expr("sum(missing_minutes) AS missing_minutes"),
        )
        .filter("findings > 0")
        .selectExpr("level_name", "* EXCEPT (level_name)")
    )


def rank_units(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's ``top_n`` workplaces by number of findings without a leave type."""
    units = checkpoint(
        report.filter("leave_type IS NULL AND unit IS NOT NULL")
        .groupBy("region", "unit")
        .agg(
            expr("count(*) AS findings"),
            expr("count(DISTINCT employee_id) AS employees"),
        )
    )
    totals = units.groupBy("region").agg(expr("sum(findings) AS total"))
    return (
        top_n_per_key(units, ["region"], ["findings DESC", "unit"], top_n, "rank_no")
        .join(totals, "region")
        .selectExpr(
            "region",
            "rank_no",
            "unit",
            "findings",
            "employees",
            "findings / total AS region_share",
        )
    )


def sample_findings(report: DataFrame, sample_size: int = 25) -> DataFrame:
    """Sample up to ``sample_size`` absence days without a leave type from each section.

    Sampling selects the smallest SHA-256 digests of ``employee|contract|yyyy-MM-dd``, so it is
    reproducible. ``weight`` is the number of days that each sampled day represents.
    """
    days = checkpoint(
        report.filter("leave_type IS NULL")
        .selectExpr("section", *CONTRACT_DAY_KEY)
        .distinct()
    )
    key_hash = (
        "sha2(concat_ws('|', employee_id, contract_id, absence_date), 256) AS ticket"
    )
    return (
        top_n_per_key(
            days.selectExpr("*", key_hash),
            ["section"],
            ["ticket"],
            sample_size,
            "draw_no",
        )
        .join(days.groupBy("section").agg(expr("count(*) AS population")), "section")
        .selectExpr(
            "section",
            "draw_no",
            *CONTRACT_DAY_KEY,
            "population",
            f"population / least(population, {sample_size}) AS weight",
        )
    )


def section_index(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Build the report's table of contents, with the size of each section."""
    return index_sections(reconcile(Inputs(spark, data_dir), period))


def report_column_widths(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Compute the width each column needs to display its longest value, per section."""
    return compute_column_widths(audit(Inputs(spark, data_dir), period), "section")


def findings_rollup(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Roll up findings, employees and missing time from workplace level to the grand total."""
    return roll_up_findings(audit(Inputs(spark, data_dir), period))


def top_units_by_region(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return each region's top ten workplaces by unexplained findings, to prioritize review."""
    return rank_units(audit(Inputs(spark, data_dir), period))


def sample_findings_for_review(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return a reproducible sample of 25 unexplained absence days per section for manual review."""
    return sample_findings(audit(Inputs(spark, data_dir), period))
