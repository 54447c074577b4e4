"""Export the report as CSV, a consolidated workbook, or per-region workbooks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import ANNOTATED_HEADERS, LOCAL_HEADERS
from musterbook.functions.headers import index_of
from musterbook.functions.sql import literal
from musterbook.inputs import Inputs
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.report import audit
from musterbook.session import new_work_folder
from musterbook.sinks.csv_export import CsvExport
from musterbook.sinks.workbooks import (
    MAX_SHEET_ROWS,
    ConsolidatedExport,
    WorkbookExport,
)


def export_csv(report: DataFrame, output: str) -> DataFrame:
    """Write ``report`` to ``<output>/csv`` and read it back."""
    export = CsvExport(report.sparkSession, f"{output}/csv")
    export.replace(report)
    return export.read()


def export_workbooks(report: DataFrame, output: str) -> DataFrame:
    """Write ``report`` to ``<output>/workbooks`` and return a summary of the written files."""
    export = WorkbookExport(report.sparkSession, f"{output}/workbooks")
    export.replace(report)
    return summarize_workbooks(export.read())


def export_consolidated(
    report: DataFrame, output: str, max_findings: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write ``report`` as the consolidated workbook in ``<output>/local_workbooks``.

    Returns one row per finding, read back from the files: ``workbook_no``, ``sheet_no``,
    ``sheet_name``, the sheet's ``headers``, then the cell values. Empty strings are read as null.
    """
    export = ConsolidatedExport(report.sparkSession, f"{output}/local_workbooks")
    export.replace(report, ANNOTATED_HEADERS, max_findings)
    fields = [
        (name, dtype)
        for name, dtype in report.dtypes
        if name in ANNOTATED_HEADERS["school"]
    ]
    casts = (
        f"CAST(get(cells, {i}) AS {dtype}) {name}"
        for i, (name, dtype) in enumerate(fields)
    )
    sheet_cols = ["workbook_no", "sheet_no", "sheet_name"]
    df = export.read().selectExpr(
        *sheet_cols, "array_join(header, ';') AS headers", "inline(rows)"
    )
    return df.selectExpr(*sheet_cols, "headers", *casts)


def export_for_offices(report: DataFrame, output: str) -> WorkbookExport:
    """Write ``report`` by region to ``<output>/office_workbooks``, using the offices' headers.

    The layout matches the manually maintained workbooks, so the review job can re-annotate them.
    """
    export = WorkbookExport(report.sparkSession, f"{output}/office_workbooks")
    export.replace(report, LOCAL_HEADERS)
    return export


def summarize_workbooks(
    sheets: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Return finding, annotation and file counts and the date range per region, kind and sheet.

    ``headers`` maps report column names to sheet headers. By default, the column names are used.
    """
    names = ("region", "absence_date", "leave_type")
    indices = (
        f"{index_of('header', literal(headers[n] if headers else n))} AS {n}_at"
        for n in names
    )
    kind = "substring_index(substring_index(file_name, '/', -1), '-', 1) AS kind"
    return (
        sheets.selectExpr("*", kind, *indices)
        .selectExpr("*", "inline(rows)")
        .selectExpr(
            "file_name",
            "sheet_name",
            "kind",
            *(f"get(cells, {n}_at) {n}" for n in names),
        )
        .groupBy(expr("coalesce(region, '') AS region"), "kind", "sheet_name")
        .agg(
            expr("count(*) AS findings"),
            expr("count(leave_type) AS annotated"),
            expr("min(date(absence_date)) AS first_date"),
            expr("max(date(absence_date)) AS last_date"),
            expr("count(DISTINCT file_name) AS workbook_count"),
        )
    )


def export_report_csv(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Export the annotated report to CSV and read it back."""
    return export_csv(
        audit(Inputs(spark, data_dir), period), new_work_folder(spark, "export")
    )


def export_local_workbooks(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    max_findings: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Export the consolidated workbook, the audit's final output, and read its findings back."""
    report = audit(Inputs(spark, data_dir), period)
    return export_consolidated(report, new_work_folder(spark, "export"), max_findings)


def export_region_workbooks(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Export workbooks for each regional office and summarize the written files."""
    return export_workbooks(
        audit(Inputs(spark, data_dir), period), new_work_folder(spark, "export")
    )


def export_office_workbooks(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Export per-region workbooks with the offices' headers and summarize the written files."""
    report = audit(Inputs(spark, data_dir), period)
    export = export_for_offices(report, new_work_folder(spark, "export"))
    return summarize_workbooks(export.read(), LOCAL_HEADERS["school"])
