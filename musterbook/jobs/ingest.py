"""Ingest, validate and audit the source files delivered by the offices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.functions.sql import literal
from musterbook.inputs import Inputs
from musterbook.jobs.audit import StoredReport, run_audit
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import left_join_lookup
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.session import cached, checkpoint, run_concurrently, new_work_folder
from musterbook.sinks.tables import Table
from musterbook.sources.delimited import UTF_8, DelimitedFiles
from musterbook.sources.layouts import ATTENDANCE, LEAVES, LEDGER
from musterbook.sources.workbooks import WorkbookFiles

# Reader factory for each kind of source file.
READERS = {
    "attendance_books": partial(WorkbookFiles, layout=ATTENDANCE),
    "ledger_files": partial(
        DelimitedFiles, layout=LEDGER, delimiter="semicolon", encoding=UTF_8
    ),
    "leave_files": partial(DelimitedFiles, layout=LEAVES),
}


def ingest(inputs: Inputs, kind: str, output: str) -> DataFrame:
    """Load source files of the given ``kind`` into ``<output>/<kind>/rows`` and return the records.

    Rejected files and records go to ``<output>/<kind>/quarantine`` and do not fail the job.
    """
    reader = READERS[kind](inputs.files(kind))
    table = Table(inputs.spark, f"{output}/{kind}/rows")
    quarantine = Table(inputs.spark, f"{output}/{kind}/quarantine", ["reason"])
    with cached(reader.opened):
        run_concurrently(
            inputs.spark,
            lambda: table.replace(reader.rows()),
            lambda: quarantine.replace(reader.quarantine()),
        )
    return table.read()


def check_files(inputs: Inputs, kind: str) -> DataFrame:
    """Return the validation status and record count for each file of the given ``kind``.

    For a duplicate file, ``copy_of`` is the lowest file ID with the same content digest.
    """
    checks = checkpoint(READERS[kind](inputs.files(kind)).checks())
    originals = checks.groupBy("digest").agg(expr("min(file_id) AS original"))
    return left_join_lookup(checks, originals, ["digest"]).selectExpr(
        f"{literal(kind)} AS source",
        "file_id",
        "status",
        "missing_columns",
        "IF(status IN ('ok', 'missing_columns'), record_count, NULL) AS record_count",
        "nullif(original, file_id) AS copy_of",
    )


def run_file_audit(inputs: Inputs, period: Period, output: str) -> StoredReport:
    """Ingest and audit the attendance, ledger and leave files, writing results under ``output``."""
    spark = inputs.spark
    attendance, ledger, leaves = run_concurrently(
        spark, *(partial(ingest, inputs, kind, output) for kind in READERS)
    )
    line_no_expr = "struct(file_id, record_no) AS line_no"
    ingested_inputs = inputs.replacing(
        attendance=attendance,
        ledger=ledger.selectExpr(line_no_expr, *LEDGER.columns),
        leaves=leaves.selectExpr(line_no_expr, *LEAVES.columns),
    )
    return run_audit(ingested_inputs, period, output)


def ingest_attendance_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all time-clock workbooks into one table, regardless of their column order."""
    return ingest(
        Inputs(spark, data_dir), "attendance_books", new_work_folder(spark, "ingest")
    )


def ingest_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ledger extracts into one table, with records numbered in source order."""
    return ingest(
        Inputs(spark, data_dir), "ledger_files", new_work_folder(spark, "ingest")
    )


def ingest_leave_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all leave files into one table, recording each file's encoding and delimiter."""
    return ingest(
        Inputs(spark, data_dir), "leave_files", new_work_folder(spark, "ingest")
    )


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source files before the audit, flagging corrupt, incomplete or duplicate files."""
    inputs = Inputs(spark, data_dir)
    checks = run_concurrently(
        spark, *(partial(check_files, inputs, kind) for kind in READERS)
    )
    return union_by_name(*checks)


def audit_from_files(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Run the full audit on the workbooks and CSV files delivered by the offices."""
    return run_file_audit(
        Inputs(spark, data_dir), period, new_work_folder(spark, "file-audit")
    ).rows
