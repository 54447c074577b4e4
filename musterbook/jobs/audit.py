"""Run the audit, or one of its stages, and write the report to ``<output>/report``."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY, FINDING_COLUMNS
from musterbook.functions.sql import listed, quoted
from musterbook.inputs import Inputs
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import anti_join
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import filter_by_period
from musterbook.plans.report import (
    RECONCILE_INPUTS,
    annotate_leaves,
    assign_absence_sections,
    reconcile,
    to_findings,
)
from musterbook.plans.summaries import count_annotated
from musterbook.plans.workplaces import explode_unit_codes, place
from musterbook.session import cached, run_concurrently, new_work_folder
from musterbook.sinks.tables import Report, Table
from musterbook.sources.exports import with_line_numbers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredReport:
    """A report read back from storage, with its summary statistics."""

    rows: DataFrame
    regions: list[str]
    sections: list[str]
    findings: int
    annotated: int


def open_report(spark: SparkSession, output: str) -> Report:
    """Return the report table in a job's output directory."""
    return Report(spark, f"{output}/report")


def store_report(report: DataFrame, output: str) -> StoredReport:
    """Overwrite the stored report with ``report`` and log its totals."""
    table = open_report(report.sparkSession, output)
    table.replace(report)
    stored_df = table.read()
    annotated_count = "count(leave_type)" if "leave_type" in report.columns else "0"
    # Safe to collect: there are at most two groups per configured region.
    section_counts = (
        stored_df.groupBy("region", "section")
        .agg(expr("count(*) AS findings"), expr(f"{annotated_count} AS annotated"))
        .collect()
    )
    stored = StoredReport(
        stored_df,
        regions=sorted({row.region for row in section_counts}),
        sections=sorted({row.section for row in section_counts}),
        findings=sum(row.findings for row in section_counts),
        annotated=sum(row.annotated for row in section_counts),
    )
    log.info("%d regions: %s", len(stored.regions), ", ".join(stored.regions))
    log.info("%d sections", len(stored.sections))
    log.info("%d findings, %d with a leave type", stored.findings, stored.annotated)
    return stored


def run_audit(inputs: Inputs, period: Period, output: str) -> StoredReport:
    """Write the annotated report, routing absences with no region to ``<output>/rejects``."""
    *_, leaves = inputs.load(*RECONCILE_INPUTS, "leaves")
    raw_columns = listed(map(quoted, inputs.attendance_columns))
    reject_expr = f"IF(region IS NULL, struct(reason, {raw_columns}), NULL) AS reject"
    rejects = Table(inputs.spark, f"{output}/rejects", ["reason"])
    # Cache so that both tables are written from a single scan of the inputs.
    with cached(
        assign_absence_sections(inputs, period).selectExpr(
            *FINDING_COLUMNS, reject_expr
        )
    ) as absences:
        stored, _ = run_concurrently(
            inputs.spark,
            lambda: store_report(
                annotate_leaves(to_findings(absences), leaves, period), output
            ),
            lambda: rejects.replace(
                absences.filter("region IS NULL").selectExpr("reject.*")
            ),
        )
    return stored


def run_reconcile(inputs: Inputs, period: Period, output: str) -> StoredReport:
    """Write the findings without leave annotations."""
    return store_report(reconcile(inputs, period), output)


def run_annotate(inputs: Inputs, output: str) -> StoredReport:
    """Annotate the report under ``output`` with leave types, overwriting any existing ones."""
    findings = open_report(inputs.spark, output).read()
    return store_report(
        annotate_leaves(findings, inputs.leaves, within=findings), output
    )


def run_rejects(inputs: Inputs, period: Period, output: str) -> DataFrame:
    """Write raw rows whose date or workplace cannot be resolved to ``<output>/quarantine``.

    These are unexcused rows with no valid date, the period's unposted absences with no region, and
    audited workplaces with an unparseable code. ``raw_value`` contains the invalid value.
    """
    attendance, postings, placement, rules = inputs.load(*RECONCILE_INPUTS)
    # Assign regions and filter first to reduce the shuffle in the ledger anti join. Rows with a
    # null date never match a posting.
    invalid = place(attendance.filter("unexcused"), placement, rules).filter(
        f"absence_date IS NULL OR region IS NULL AND {period.holds('absence_date')}"
    )
    absences = anti_join(
        invalid, filter_by_period(postings, period), CONTRACT_DAY_KEY
    ).selectExpr(
        "'attendance' AS source",
        "IF(absence_date IS NULL, 'bad_date', reason) AS reason",
        "IF(absence_date IS NULL, datafrequencia, setor) AS raw_value",
        *CONTRACT_DAY_KEY,
        *map(quoted, inputs.attendance_columns),
    )
    invalid_codes = explode_unit_codes(with_line_numbers(placement)).filter(
        "unit_code IS NULL"
    )
    workplaces = invalid_codes.selectExpr(
        "'placement' AS source",
        "'bad_code' AS reason",
        "code_text AS raw_value",
        *map(quoted, placement.columns),
    )
    quarantine = Table(inputs.spark, f"{output}/quarantine", ["reason"])
    quarantine.replace(union_by_name(absences, workplaces))
    return quarantine.read()


def absence_audit(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Run the full audit and return unposted unexcused absences by section, with leave types."""
    return run_audit(
        Inputs(spark, data_dir), period, new_work_folder(spark, "audit")
    ).rows


def reconcile_absences(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Run only the reconciliation stage and return the report without leave annotations."""
    return run_reconcile(
        Inputs(spark, data_dir), period, new_work_folder(spark, "reconcile")
    ).rows


def annotate_stored_report(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Reconcile, annotate the stored report and count findings with a leave type per section."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "annotate")
    run_reconcile(inputs, period, output)
    return count_annotated(run_annotate(inputs, output).rows)


def audit_rejects(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return the rows that the audit would otherwise drop silently, with their reject reasons."""
    rejects = run_rejects(
        Inputs(spark, data_dir), period, new_work_folder(spark, "rejects")
    )
    return rejects.selectExpr(
        "source", "reason", "raw_value", *CONTRACT_DAY_KEY, "line_no"
    )
