"""Store attendance as a typed, deduplicated table so that later audits can skip parsing.

The table is partitioned by month and has a typed date column, so an audit reads only the files for
its period. Raw exports cannot be pruned this way because their dates are strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_KEY
from musterbook.functions.parsing import parse_minutes
from musterbook.inputs import Inputs
from musterbook.jobs.audit import StoredReport, run_audit
from musterbook.operators.columns import require_columns
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import unposted_days
from musterbook.session import get_setting_bytes, tuned, new_work_folder
from musterbook.sinks.tables import Table
from musterbook.sources.records import is_unexcused

UNDATED = "undated"

# Each task sorts its entire input split, and rows are at least 10x larger in memory than in Parquet.
MAX_SPLIT_BYTES = 8 << 20

_OBJECT_AGGREGATE = "spark.sql.execution.useObjectHashAggregateExec"
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def store_attendance(attendance: DataFrame, output: str) -> None:
    """Write deduplicated, typed rows to ``<output>/attendance``, with source counts in ``copies``.

    ``spellings`` preserves the raw ``missing_balance`` strings, which the report shows verbatim.
    """
    typed_df = require_columns(attendance, ["loaded_at"], "attendance").selectExpr(
        "setor",
        "employee_name",
        *CONTRACT_KEY,
        "occurrence",
        "absence_date",
        f"{parse_minutes('hours_worked')} AS worked_minutes",
        "missing_minutes",
        "missing_balance",
        "loaded_at",
    )
    deduplicated_df = (
        typed_df.groupBy(*typed_df.columns[:-2])
        .agg(
            expr("count(*) AS copies"),
            expr("min(loaded_at) AS first_loaded_at"),
            expr("collect_set(struct(missing_balance)) AS spellings"),
        )
        .selectExpr(
            "*", f"coalesce(left(string(absence_date), 7), '{UNDATED}') AS month"
        )
    )
    spark = attendance.sparkSession
    split_bytes = min(get_setting_bytes(spark, _SPLIT_SIZE), MAX_SPLIT_BYTES)
    # Above 128 groups, ObjectHashAggregate falls back to sorting each row with a copy of its
    # grouping key, which here is nearly the whole row. SortAggregate stores each row only once.
    with tuned(spark, _OBJECT_AGGREGATE, "false"), tuned(
        spark, _SPLIT_SIZE, str(split_bytes)
    ):
        Table(spark, f"{output}/attendance", ["month"]).replace(deduplicated_df)


def read_attendance(
    spark: SparkSession, output: str, period: Period | None = None
) -> DataFrame:
    """Read the stored attendance, optionally filtered to ``period`` with partition pruning."""
    df = Table(spark, f"{output}/attendance").read()
    if period:
        start_month, end_month = (
            day.isoformat()[:7] for day in (period.start, period.end)
        )
        df = df.filter(f"month >= '{start_month}' AND month <= '{end_month}'")
        df = df.filter(period.holds("absence_date"))
    return df.drop("month")


def read_absences(spark: SparkSession, output: str, period: Period) -> DataFrame:
    """Read the stored attendance for ``period`` and add the ``unexcused`` flag."""
    attendance = read_attendance(spark, output, period)
    return attendance.selectExpr("*", f"{is_unexcused('occurrence')} AS unexcused")


def run_store_audit(
    inputs: Inputs, store: str, period: Period, output: str
) -> StoredReport:
    """Run the full audit from the typed table under ``store``, without reading raw attendance."""
    absences = read_absences(inputs.spark, store, period)
    attendance = absences.selectExpr("* EXCEPT (spellings)", "inline(spellings)")
    return run_audit(inputs.with_typed_attendance(attendance), period, output)


def store_typed_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both exports in one table, deduplicating rows that differ only in formatting."""
    output = new_work_folder(spark, "typed")
    store_attendance(Inputs(spark, data_dir).attendance, output)
    return read_attendance(spark, output).drop("spellings")


def unposted_days_from_store(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    store: str | None = None,
) -> DataFrame:
    """Find unposted days from the typed table, building it first if ``store`` is not given."""
    inputs = Inputs(spark, data_dir)
    if store is None:
        store_attendance(inputs.attendance, store := new_work_folder(spark, "typed"))
    agg_exprs = "sum(copies) AS row_count", "max(missing_minutes) AS missing_minutes"
    absences = read_absences(spark, store, period)
    return unposted_days(absences, inputs.unordered_postings, period, *agg_exprs)
