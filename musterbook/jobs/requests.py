"""Audit requested periods in batches, resuming where a previous run stopped."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import REPORT_COLUMNS
from musterbook.functions.parsing import parse_day
from musterbook.functions.sql import listed, evaluate_once
from musterbook.inputs import Inputs
from musterbook.period import INPUT_DATE_PATTERN, Period
from musterbook.plans.report import audit
from musterbook.session import get_setting_bytes, tuned, new_work_folder
from musterbook.sinks.tables import GrowingTable, Report, repartition_for_write

log = logging.getLogger(__name__)

REQUESTS_PER_PASS = 64

_COPIES_PER_PART = 8
_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_COUNTS = {
    "findings": "count(*)",
    "annotated": "count(leave_type)",
    "sections": "count(DISTINCT section)",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's period and assign its final status, which is ``done`` if it is valid."""

    def parse_date(col: str) -> str:
        return evaluate_once(
            rf"IF({col} RLIKE r'^{INPUT_DATE_PATTERN}\z', {parse_day(col)}, NULL)"
        )

    status_expr = """CASE
        WHEN period_start <= period_end THEN 'done'
        WHEN period_start > period_end THEN 'reversed'
        ELSE 'malformed'
    END"""
    return requests.selectExpr(
        "bigint(request_id) AS request_id",
        f"{parse_date('data_inicial')} AS period_start",
        f"{parse_date('data_final')} AS period_end",
    ).selectExpr("request_id", f"{status_expr} AS status", "period_start", "period_end")


def run_requests(
    inputs: Inputs, output: str, per_pass: int = REQUESTS_PER_PASS
) -> DataFrame:
    """Write reports for all pending requests and return the table of finished requests.

    Findings are independent of the requested period, so one scan of the inputs serves a batch of up
    to ``per_pass`` requests. Reports are written to ``<output>/reports``, partitioned by request
    and section. Each batch of requests is then appended to ``<output>/finished``.
    """
    reports = Report(inputs.spark, f"{output}/reports", above=["request_id"])
    finished = GrowingTable(inputs.spark, f"{output}/finished")
    requests = validate_requests(inputs.table("audit_requests"))
    while True:
        pending = requests
        if finished.batches:
            pending = requests.join(finished.read(), "request_id", "left_anti")
        batch_df = pending.orderBy("request_id").limit(per_pass)
        batch_rows = batch_df.collect()
        if batch_rows or not finished.batches:
            periods = {
                request.request_id: Period(request.period_start, request.period_end)
                for request in batch_rows
                if request.status == "done"
            }
            _audit_request_batch(inputs, batch_df, periods, reports, finished)
            log.info(
                "finished %d requests, %d of them valid", len(batch_rows), len(periods)
            )
        if len(batch_rows) < per_pass:
            return finished.read()


def _audit_request_batch(
    inputs: Inputs,
    batch_df: DataFrame,
    periods: dict[int, Period],
    reports: Report,
    finished: GrowingTable,
) -> None:
    if not periods:
        finished.append(
            batch_df.selectExpr("*", *(f"bigint(NULL) AS {name}" for name in _COUNTS))
        )
        return
    # Some reports may already exist if a previous run stopped between the two writes.
    stored_ids = reports.notes.get("requests", [])
    if pending_periods := {key: periods[key] for key in periods.keys() - stored_ids}:
        _append_reports(inputs, pending_periods, reports, stored_ids)
    counts = (
        reports.read()
        .filter(f"request_id IN ({listed(f'{key}L' for key in periods)})")
        .groupBy("request_id")
        .agg(*(expr(f"{count_expr} AS {name}") for name, count_expr in _COUNTS.items()))
    )
    finished.append(
        batch_df.join(counts, "request_id", "left").selectExpr(
            *batch_df.columns,
            *(
                f"IF(status = 'done', coalesce({name}, 0), NULL) AS {name}"
                for name in _COUNTS
            ),
        )
    )


def _append_reports(
    inputs: Inputs, periods: dict[int, Period], reports: Report, stored_ids: list[int]
) -> None:
    """Append a report for each of ``periods``, preserving the existing reports for ``stored_ids``.

    Each finding is shuffled once, then exploded into one row per request in the write task.
    """
    requested = periods.values()
    report = audit(
        inputs, Period(min(p.start for p in requested), max(p.end for p in requested))
    )
    report = report.filter(" OR ".join(p.holds("absence_date") for p in requested))
    # Write tasks sort the exploded rows, so scale the partition size down by the fan-out. Spark
    # cannot split a single shuffle block, so salt sections by month when the fan-out is high.
    fanout = _average_overlap(requested)
    partition_bytes = math.ceil(get_setting_bytes(inputs.spark, _TASK_SIZE) / fanout)
    salt = f"month(absence_date) % {math.ceil(fanout / _COPIES_PER_PART)} AS part"
    df = _expand_per_request(
        repartition_for_write(report.selectExpr("*", salt), ["section", "part"]),
        periods,
    )
    with tuned(inputs.spark, _TASK_SIZE, str(partition_bytes)):
        reports.replace(
            df, keep=reports.entries, arranged=True, requests=[*stored_ids, *periods]
        )


def _average_overlap(periods: Collection[Period]) -> float:
    """Return the mean number of ``periods`` that contain each period's start date."""
    return fmean(
        sum(other.start <= p.start <= other.end for other in periods) for p in periods
    )


def _expand_per_request(report: DataFrame, periods: dict[int, Period]) -> DataFrame:
    """Explode each finding into one row per request whose period contains its absence date."""
    id_exprs = listed(
        f"IF({p.holds('absence_date')}, {key}L, NULL)" for key, p in periods.items()
    )
    request_id_expr = f"explode(array_compact(array({id_exprs}))) AS request_id"
    return report.selectExpr(request_id_expr, *REPORT_COLUMNS)


def audit_requested_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each requested period and return its report counts or rejection reason."""
    return run_requests(Inputs(spark, data_dir), new_work_folder(spark, "requests"))
