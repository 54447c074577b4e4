"""Streaming jobs that reconcile attendance with the ledger.

An absence and its posting can arrive in either order and arbitrarily far apart, so a stream-stream
join would have to keep every row in state. Instead, the streams are unioned and aggregated by day,
so the state is one small row per day and each batch emits only the days it changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from musterbook.conventions import CONTRACT_KEY, CONTRACT_DAY_KEY
from musterbook.functions.days import month_start
from musterbook.functions.sql import literal
from musterbook.inputs import Inputs
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import semi_join
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.leaves import IS_VALID
from musterbook.plans.reconcile import aggregate_by_day, filter_by_period, unexcused
from musterbook.plans.report import annotate_leaves
from musterbook.session import cached, new_work_folder
from musterbook.sinks.tables import KeyedTable
from musterbook.sources.records import parse_attendance, parse_leaves, parse_postings
from musterbook.streaming.runner import start_table_updates, read_stream

POSTING_DEADLINE_DAYS = 30


def _build_day_events(
    attendance: DataFrame, ledger: DataFrame, period: Period
) -> DataFrame:
    """Union the period's unexcused absences and postings, distinguished by the ``absent`` flag."""
    absences = unexcused(parse_attendance(attendance), period)
    postings = filter_by_period(parse_postings(ledger), period)
    return union_by_name(
        absences.selectExpr(*CONTRACT_DAY_KEY, "loaded_at", "true AS absent"),
        postings.selectExpr(*CONTRACT_DAY_KEY, "loaded_at", "false AS absent"),
    )


def _explode_leaves_by_month(leaves: DataFrame, period: Period) -> DataFrame:
    """Explode each leave into one row per month (``first_day``) in which it overlaps the period."""
    overlap_start = f"greatest(start_date, {literal(period.start)})"
    overlap_end = f"least(end_date, {literal(period.end)})"
    months = f"sequence({month_start(overlap_start)}, {month_start(overlap_end)}, INTERVAL 1 MONTH)"
    overlapping = leaves.filter(
        f"start_date IS NOT NULL AND {overlap_start} <= {overlap_end}"
    )
    return overlapping.selectExpr("*", f"explode({months}) AS first_day")


def open_unposted_days(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of currently unposted absence days."""
    return KeyedTable.by_month(spark, f"{output}/unposted_days", CONTRACT_DAY_KEY)


def start_live_audit(
    attendance: DataFrame,
    ledger: DataFrame,
    leaves: DataFrame,
    period: Period,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the unposted days table: postings delete matching days and leaves update them.

    The unposted days and known leaves tables are both partitioned by month, and each batch reads
    only the partitions affected by its days and leaves.
    """
    spark = attendance.sparkSession
    unposted_table = open_unposted_days(spark, output)
    leaves_table = KeyedTable.by_month(
        spark, f"{output}/known_leaves", ["line_no", "first_day"]
    )

    def update_unposted_days(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_leaves = _explode_leaves_by_month(
                batch_df.selectExpr(*CONTRACT_KEY, "leave.*"), period
            )
            leave_months = leaves_table.parts_of(new_leaves)
            if not leaves_table.holds(batch_id) and (
                leave_months or not leaves_table.exists
            ):
                leaves_table.upsert(new_leaves, batch=batch_id)
            # A day first seen and posted in the same batch was never stored, so needs no delete.
            days = batch_df.filter("row_count > 0 AND (NOT posted OR seen_before)")
            days = days.select(*CONTRACT_DAY_KEY, "row_count", "posted")
            affected_months = leave_months | unposted_table.parts_of(days)
            if leave_months and unposted_table.exists:
                days_to_refresh = semi_join(
                    unposted_table.read(leave_months), new_leaves, CONTRACT_KEY
                )
                days_to_refresh = days_to_refresh.join(
                    days, CONTRACT_DAY_KEY, "left_anti"
                )
                days = days.union(
                    days_to_refresh.selectExpr(*CONTRACT_DAY_KEY, "row_count", "false")
                )
            affected_contracts = batch_df.filter("leave IS NOT NULL OR NOT posted")
            relevant_leaves = semi_join(
                leaves_table.read(affected_months), affected_contracts, CONTRACT_KEY
            )
            days = annotate_leaves(
                days, relevant_leaves, period, leave_line_no="line_no"
            )
            unposted_table.upsert(days, deleted="posted", batch=batch_id)

    leave_expr = "struct(line_no, leave_type, start_date, end_date) AS leave"
    events = union_by_name(
        _build_day_events(attendance, ledger, period),
        parse_leaves(leaves).filter(IS_VALID).selectExpr(*CONTRACT_KEY, leave_expr),
    ).selectExpr("*", "current_timestamp() AS batch_time")
    # Each leave forms its own group, so it is emitted in the batch in which it arrives.
    changes = events.groupBy(*CONTRACT_DAY_KEY, "leave").agg(
        expr("count_if(absent) AS row_count"),
        expr("bool_or(NOT absent) AS posted"),
        expr("min(batch_time) != max(batch_time) AS seen_before"),
    )
    return start_table_updates(changes, unposted_table, update_unposted_days, every)


def open_overdue(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of absence days that missed the posting deadline."""
    return KeyedTable.by_month(spark, f"{output}/overdue", CONTRACT_DAY_KEY)


def start_overdue_watch(
    attendance: DataFrame,
    ledger: DataFrame,
    period: Period,
    output: str,
    every: str | None = None,
    days_to_post: int = POSTING_DEADLINE_DAYS,
) -> StreamingQuery:
    """Maintain the table of absence days not posted within ``days_to_post`` days.

    Deadlines are evaluated as of the latest arrival date in either stream. Days that are not yet
    due are staged in ``<output>/not_yet_due`` and move to the overdue table once the as-of date
    passes their due date, even if no new row arrives for them.
    """
    overdue_table = open_overdue(attendance.sparkSession, output)
    pending_table = KeyedTable.by_month(
        attendance.sparkSession, f"{output}/not_yet_due", CONTRACT_DAY_KEY
    )

    def update_overdue(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            latest_arrival = (
                batch_df.selectExpr("max(last_arrival)").first()[0] or date.min
            )
            as_of_date = max(
                latest_arrival,
                date.fromisoformat(pending_table.notes.get("clock", str(date.min))),
            )
            absences = batch_df.filter("absent").selectExpr(
                *CONTRACT_DAY_KEY,
                f"absence_date + {days_to_post} AS due_date",
                "posted_on",
            )
            is_past_due = f"due_date < {literal(as_of_date)}"
            is_on_time = "(posted_on <= due_date) IS TRUE"
            if pending_table.exists:
                newly_overdue = (
                    pending_table.read()
                    .filter(is_past_due)
                    .join(absences, CONTRACT_DAY_KEY, "left_anti")
                )
                absences = absences.unionByName(newly_overdue)
            if not overdue_table.holds(batch_id):
                changes = absences.filter(is_past_due).selectExpr(
                    "*", f"{is_on_time} AS settled"
                )
                overdue_table.upsert(changes, deleted="settled", batch=batch_id)
            changes = absences.selectExpr(
                "*", f"{is_past_due} OR {is_on_time} AS decided"
            )
            pending_table.upsert(
                changes, deleted="decided", batch=batch_id, clock=str(as_of_date)
            )

    # Every row advances the as-of date, even unrelated ones. Their arrival times share a null key.
    events = union_by_name(
        _build_day_events(attendance, ledger, period),
        attendance.selectExpr("loaded_at"),
        ledger.selectExpr("loaded_at"),
    )
    changes = aggregate_by_day(
        events,
        "bool_or(absent) AS absent",
        "date(min(IF(NOT absent, loaded_at, NULL))) AS posted_on",
        "date(max(loaded_at)) AS last_arrival",
    )
    return start_table_updates(changes, pending_table, update_overdue, every)


def stream_live_audit(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Process all three input streams and return the unposted days with their leaves."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "live-audit")
    streams = (read_stream(inputs, name) for name in ("attendance", "ledger", "leaves"))
    start_live_audit(*streams, period, output).awaitTermination()
    return open_unposted_days(spark, output).read()


def stream_overdue_postings(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Return absence days that missed the 30-day deadline, whether posted late or not at all."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "overdue")
    streams = (read_stream(inputs, name) for name in ("attendance", "ledger"))
    start_overdue_watch(*streams, period, output).awaitTermination()
    return open_overdue(spark, output).read()
