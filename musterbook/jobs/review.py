"""Run leave annotation (stage two) on the regional offices' manually maintained absence workbooks.

A sheet is checked against the leave records if it has employee, contract and date columns. Other
sheets, such as notes, pass through unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY, LEAVE_HEADER
from musterbook.functions.headers import (
    clean_header,
    find_name,
    index_of,
    non_empty_names,
)
from musterbook.functions.parsing import normalize_id, parse_day
from musterbook.functions.sql import literal, evaluate_once
from musterbook.inputs import Inputs
from musterbook.plans.report import annotate_leaves
from musterbook.session import cached, run_concurrently, new_work_folder
from musterbook.sinks.tables import Table
from musterbook.sinks.workbooks import SheetExport
from musterbook.sources.workbooks import read_sheet_chunks

log = logging.getLogger(__name__)

# Review sheet headers after trimming and uppercasing. The name of the date column varies.
EMPLOYEE_HEADER = "MATRICULA"
CONTRACT_HEADER = "VINCULO"
DATE_HEADER_TOKENS = ("DATA", "FREQ")

_SHEET_KEY = ["file_id", "sheet_no", "sheet_name"]
# A chunk's rows, with the header prepended for the first chunk of each sheet.
_ALL_ROWS = (
    "IF(opens_sheet, array(struct(1 AS row_no, header AS cells)), array()) || rows"
)


def open_sheets(workbooks: DataFrame) -> DataFrame:
    """Read all sheets in chunks and add the indices of the employee, contract and date columns."""
    return (
        read_sheet_chunks(workbooks)
        .selectExpr("*", f"{clean_header('header', upper=True)} AS names")
        .selectExpr("*", f"{find_name('names', DATE_HEADER_TOKENS)} AS date_column")
        .selectExpr(
            "*",
            f"{index_of('names', literal(EMPLOYEE_HEADER))} AS employee_at",
            f"{index_of('names', literal(CONTRACT_HEADER))} AS contract_at",
            f"{index_of('names', 'date_column')} AS date_at",
        )
    )


def describe_sheets(sheets: DataFrame) -> DataFrame:
    """Return each sheet's dimensions, date column and status (``ok`` or the reason to skip it)."""
    status = """CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN NOT has_keys THEN 'no_keys'
        WHEN date_column IS NULL THEN 'no_date'
        ELSE 'ok'
    END"""
    return (
        sheets.filter("error IS NULL")
        .groupBy(
            *_SHEET_KEY,
            "date_column",
            expr(f"size({non_empty_names('names')}) AS column_count"),
            expr("least(employee_at, contract_at) >= 0 AS has_keys"),
        )
        .agg(expr("sum(size(rows)) AS row_count"))
        .selectExpr(
            *_SHEET_KEY,
            "column_count",
            "row_count",
            "date_column",
            f"{status} AS status",
        )
    )


def annotate_sheets(sheets: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return every sheet row with its ``cells`` and ``leave_type``, including the header as row 1.

    On checked sheets, existing leave columns are dropped from the cells and a new one is inserted
    after the last header.
    """
    df = (
        sheets.filter("error IS NULL")
        .selectExpr(
            "*", f"transform(names, name -> name = upper('{LEAVE_HEADER}')) AS outdated"
        )
        .selectExpr("*", f"inline({_ALL_ROWS})")
        .selectExpr(
            *_SHEET_KEY,
            "file_name",
            "row_no",
            "cells",
            "outdated",
            "least(employee_at, contract_at, date_at) >= 0 AS checked",
            f"IF(employee_at < 0, NULL, {normalize_id('get(cells, employee_at)')}) AS employee_id",
            f"IF(contract_at < 0, NULL, {normalize_id('get(cells, contract_at)')}) AS contract_id",
            f"{evaluate_once(parse_day('get(cells, date_at)'))} AS absence_date",
        )
    )
    new_cells = f"""array_insert(
        filter(cells, (cell, index) -> get(outdated, index) IS NOT TRUE),
        size(array_remove(outdated, true)) + 1,
        IF(row_no = 1, '{LEAVE_HEADER}', leave_type))"""
    # On unchecked sheets at least one of the three join keys is null, so no leave matches.
    return annotate_leaves(df, leaves).selectExpr(
        "file_id",
        "sheet_no",
        "row_no",
        "sheet_name",
        *CONTRACT_DAY_KEY,
        "checked",
        "leave_type",
        "file_name",
        f"IF(checked, {new_cells}, cells) AS cells",
    )


def run_review(inputs: Inputs, output: str) -> DataFrame:
    """Write the annotated sheets to ``<output>/sheets`` and quarantine unreadable workbooks."""
    table = Table(inputs.spark, f"{output}/sheets")
    quarantine = Table(inputs.spark, f"{output}/review_books/quarantine", ["reason"])
    with cached(open_sheets(inputs.files("review_books"))) as sheets:
        unreadable = sheets.filter("error IS NOT NULL").selectExpr(
            "file_id",
            "file_name",
            "'unreadable' AS reason",
            "error AS detail",
            "content",
        )
        run_concurrently(
            inputs.spark,
            lambda: table.replace(annotate_sheets(sheets, inputs.leaves)),
            lambda: quarantine.replace(unreadable),
        )
    return table.read()


def normalize_sheets(annotated_df: DataFrame) -> DataFrame:
    """Normalize the ``cells`` of checked sheets for export to the offices.

    Headers are trimmed and uppercased. The two IDs and the date are replaced by their parsed
    values, so an invalid ID becomes 0 and an invalid date becomes empty. The leave column moves
    after the sheet's last non-empty column. Annotation followed by normalization is idempotent.
    """
    # The file format limits the size of each window partition (one sheet), and the same task goes
    # on to write the sheet's workbook.
    sheet_window = "OVER (PARTITION BY file_id, sheet_no)"
    column_indices = f"""struct(
        {index_of("cells", literal(EMPLOYEE_HEADER))} AS employee,
        {index_of("cells", literal(CONTRACT_HEADER))} AS contract,
        {index_of("cells", find_name("cells", DATE_HEADER_TOKENS))} AS day,
        size(cells) - 1 AS leave)"""
    value = """CASE
        WHEN row_no = 1 THEN nullif(cell, '')
        WHEN at = places.employee THEN string(employee_id)
        WHEN at = places.contract THEN string(contract_id)
        WHEN at = places.day THEN string(absence_date)
        ELSE cell
    END"""
    new_cells = f"filter(transform(cells, (cell, at) -> {value}), (cell, at) -> at != places.leave)"
    row_width = "array_max(transform(cells, (cell, at) -> IF(cell IS NULL, 0, at + 1)))"
    leave_cell = f"IF(row_no = 1, {literal(LEAVE_HEADER)}, leave_type)"
    cells_with_leave = f"array_insert(slice(cells, 1, width), width + 1, {leave_cell})"

    def apply_if_checked(cells_expr: str, condition: str = "true") -> Column:
        return expr(f"IF(checked AND {condition}, {cells_expr}, cells)")

    return (
        annotated_df.repartition("file_id")
        .withColumn(
            "cells", apply_if_checked(clean_header("cells", upper=True), "row_no = 1")
        )
        .selectExpr(
            "*", f"max(IF(row_no = 1, {column_indices}, NULL)) {sheet_window} AS places"
        )
        .withColumn("cells", apply_if_checked(new_cells))
        .selectExpr("*", f"max({row_width}) {sheet_window} AS width")
        .withColumn("cells", apply_if_checked(cells_with_leave))
        .drop("places", "width")
    )


def write_workbooks(sheets: DataFrame, output: str) -> DataFrame:
    """Write the annotated ``sheets`` to ``<output>/reviewed_books``, one workbook per input file.

    Logs the number of rows with a leave type and returns the non-empty cells read back from the
    files. An empty sheet is represented by one placeholder row with ``row_no`` and ``column_no`` 0.
    """
    export = SheetExport(sheets.sparkSession, f"{output}/reviewed_books")
    with cached(normalize_sheets(sheets)) as normalized_df:
        export.replace(normalized_df)
    num_annotated = sheets.filter("leave_type IS NOT NULL").count()
    log.info(
        "%d workbooks, %d rows with a leave type",
        export.notes["workbooks"],
        num_annotated,
    )
    is_empty = "size(header) + size(rows) = 0"
    placeholder_row = "array(struct(0 AS row_no, array(string(NULL)) AS cells))"
    return (
        export.read()
        .selectExpr(
            *_SHEET_KEY, f"inline(IF({is_empty}, {placeholder_row}, {_ALL_ROWS}))"
        )
        .selectExpr("*", "posexplode(cells) AS (at, cell_text)")
        .filter("cell_text IS NOT NULL OR row_no = 0")
        .selectExpr(
            *(
                "file_id",
                "sheet_no",
                "row_no",
                "IF(row_no = 0, 0, at + 1) AS column_no",
            ),
            *("sheet_name", "cell_text"),
        )
    )


def inspect_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the review, reporting which sheets would be checked and their date columns."""
    return describe_sheets(open_sheets(Inputs(spark, data_dir).files("review_books")))


def annotate_review_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all review workbooks with the leave that covers each absence."""
    annotated_df = run_review(Inputs(spark, data_dir), new_work_folder(spark, "review"))
    return annotated_df.filter("row_no > 1").drop("file_name", "cells")


def export_review_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annotated workbooks for the offices and return the written cells."""
    output = new_work_folder(spark, "review")
    return write_workbooks(run_review(Inputs(spark, data_dir), output), output)
