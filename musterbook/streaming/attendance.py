"""Streaming jobs that use only attendance data: new absences, running totals and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.conventions import ABSENCE_COLUMNS, CONTRACT_KEY
from musterbook.functions.days import month_start
from musterbook.functions.sql import listed, evaluate_once
from musterbook.inputs import Inputs
from musterbook.operators.keywords import KeywordRules
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import filter_by_period, unexcused
from musterbook.plans.workplaces import place
from musterbook.session import new_work_folder
from musterbook.sinks.tables import GrowingTable, KeyedTable, Table
from musterbook.sources.records import parse_attendance
from musterbook.streaming.runner import start_table_updates, read_stream

ALERT_DAYS = 5

# Each attendance row's contribution to the metrics summed by region and day.
_METRIC_EXPRESSIONS = {
    "row_count": "1",
    "unexcused_rows": "IF(unexcused, 1, 0)",
    "missing_minutes": "IF(unexcused, coalesce(missing_minutes, 0), 0)",
    "late_rows": "IF(datediff(date(loaded_at), absence_date) > 1, 1, 0)",
}


def open_candidates(spark: SparkSession, output: str) -> GrowingTable:
    """Return the append-only table of distinct unexcused absences."""
    return GrowingTable(spark, f"{output}/candidates")


def start_candidate_feed(
    attendance: DataFrame, period: Period, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the period's unexcused absences and append each to a table when first seen.

    An absence is new if all of its rows have the same batch timestamp. Unlike streaming
    ``dropDuplicates``, this aggregation combines duplicates before the shuffle.
    """
    table = open_candidates(attendance.sparkSession, output)

    def append_batch(absences: DataFrame, batch_id: int) -> None:
        table.append(absences, batch=batch_id)

    new_absences = (
        unexcused(parse_attendance(attendance), period)
        .selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy("setor", *ABSENCE_COLUMNS)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_table_updates(new_absences, table, append_batch, every)


def open_totals(spark: SparkSession, output: str) -> Table:
    """Return the table of totals per region and day."""
    return Table(spark, f"{output}/region_days")


def start_region_totals(
    attendance: DataFrame,
    placement: DataFrame,
    rules: KeywordRules,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running totals per region and day, including arbitrarily late rows.

    The table has at most one row per region and calendar day, so it doubles as the aggregation
    state: each batch is added to the existing totals and the whole table is overwritten.
    """
    table = open_totals(attendance.sparkSession, output)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        df = place(batch_df, placement, rules).filter("region IS NOT NULL")
        df = df.selectExpr(
            "region",
            "absence_date AS occurrence_date",
            *(f"{expr} AS {metric}" for metric, expr in _METRIC_EXPRESSIONS.items()),
        )
        if table.exists:
            df = df.unionByName(table.read())
        sums = (F.expr(f"sum({metric}) AS {metric}") for metric in _METRIC_EXPRESSIONS)
        table.replace(
            df.groupBy("region", "occurrence_date").agg(*sums), batch=batch_id
        )

    df = filter_by_period(parse_attendance(attendance))
    df = df.selectExpr(
        "setor", "absence_date", "unexcused", "missing_minutes", "loaded_at"
    )
    return start_table_updates(df, table, update_totals, every)


def open_alerts(spark: SparkSession, output: str) -> KeyedTable:
    """Return the alerts table, keyed by contract and month."""
    return KeyedTable.by_month(
        spark, f"{output}/alerts", [*CONTRACT_KEY, "month_start"]
    )


def start_alerts(
    attendance: DataFrame,
    output: str,
    every: str | None = None,
    threshold: int = ALERT_DAYS,
) -> StreamingQuery:
    """Upsert an alert for each contract with at least ``threshold`` unexcused days in a month.

    The state for each contract and month is the earliest arrival time per day, so it has a fixed
    size and is unaffected by duplicates or arrival order.
    """
    table = open_alerts(attendance.sparkSession, output)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch=batch_id)

    arrival_exprs = listed(
        f"min(IF(day = {day}, loaded_at, NULL))" for day in range(1, 32)
    )
    alerts = (
        unexcused(parse_attendance(attendance))
        .selectExpr(
            "*",
            f"{month_start('absence_date')} AS month_start",
            "day(absence_date) AS day",
        )
        .groupBy(*table.keys)
        .agg(F.expr(f"array({arrival_exprs}) AS arrivals"))
        .selectExpr(
            *table.keys,
            f"{evaluate_once('sort_array(array_compact(arrivals))')} AS known",
        )
        .filter(f"size(known) >= {threshold}")
        .selectExpr(
            *table.keys,
            "bigint(size(known)) AS absence_days",
            f"known[{threshold - 1}] AS reached_at",
        )
    )
    return start_table_updates(alerts, table, upsert_alerts, every)


def stream_new_candidates(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return each unexcused absence exactly once, regardless of duplicate or late exports."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "candidates")
    start_candidate_feed(
        read_stream(inputs, "attendance"), period, output
    ).awaitTermination()
    return open_candidates(spark, output).read()


def stream_region_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occurrences, unexcused absences, missing time and late rows by region and day."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "totals")
    attendance = read_stream(inputs, "attendance")
    start_region_totals(
        attendance, *inputs.load("placement", "rules"), output
    ).awaitTermination()
    return open_totals(spark, output).read()


def stream_absence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that reached five unexcused days in a month, and when the fifth arrived."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "alerts")
    start_alerts(read_stream(inputs, "attendance"), output).awaitTermination()
    return open_alerts(spark, output).read()
