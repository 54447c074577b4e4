"""Incrementally update stored results from ledger deliveries, audits and late-arriving leaves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.conventions import CONTRACT_DAY_KEY, FINDING_COLUMNS
from musterbook.functions.sql import literal, quoted
from musterbook.inputs import Inputs, load
from musterbook.jobs.audit import open_report
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import left_join_lookup, hint_join_by_size
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import (
    aggregate_by_day,
    filter_by_period,
    posted_days,
    unexcused,
)
from musterbook.plans.report import RECONCILE_INPUTS, annotate_leaves, reconcile
from musterbook.session import checkpoint, run_concurrently, new_work_folder
from musterbook.sinks.tables import GrowingTable, KeyedTable
from musterbook.sources.exports import with_line_numbers
from musterbook.sources.records import parse_postings

# The ledger is delivered at mid-year, after the third quarter and at year end. An interim audit
# runs with the second delivery.
INTERIM_AUDIT = date(2024, 10, 1)
DELIVERY_CUTOFFS = (date(2024, 7, 1), INTERIM_AUDIT)


def merge_delivery(ledger: DataFrame, delivery_id: str, output: str) -> KeyedTable:
    """Merge one delivery of raw ``ledger`` rows into ``<output>/posted_absences``.

    The table stores the first posting, posting count and latest load time for each posted day.
    Only the affected month partitions are read and rewritten. Postings without a valid date are
    quarantined in ``<output>/undated_postings``. Both tables commit the delivery ID with the data,
    so the merge is idempotent.
    """
    ledger = with_line_numbers(require_columns(ledger, ["loaded_at"], "ledger"))
    spark = ledger.sparkSession
    postings = parse_postings(ledger)
    target = KeyedTable.by_month(spark, f"{output}/posted_absences", CONTRACT_DAY_KEY)
    quarantine = GrowingTable(spark, f"{output}/undated_postings")

    def merge_postings() -> None:
        merged_ids = target.notes.get("deliveries", [])
        if delivery_id not in merged_ids:
            df = filter_by_period(postings).selectExpr(
                "*", "1L AS postings", "loaded_at AS last_loaded_at"
            )
            target.merge(
                _aggregate_by_day(df),
                _aggregate_by_day,
                deliveries=[*merged_ids, delivery_id],
            )

    undated = postings.filter("absence_date IS NULL").selectExpr(
        *map(quoted, ledger.columns)
    )
    run_concurrently(
        spark, merge_postings, lambda: quarantine.append(undated, delivery_id)
    )
    return target


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    """Combine individual postings or partial aggregates into one row per contract and day."""
    return aggregate_by_day(
        rows,
        "min(struct(line_no, entry_type, quantity)) AS first",
        "sum(postings) AS postings",
        "max(last_loaded_at) AS last_loaded_at",
    ).selectExpr(*CONTRACT_DAY_KEY, "first.*", "postings", "last_loaded_at")


def update_cases(
    attendance: DataFrame, postings: DataFrame, period: Period, run_id: str, output: str
) -> KeyedTable:
    """Upsert the cases from audit run ``run_id`` into ``<output>/cases``.

    A case is ``new`` in the run that first reports it, then ``still_open``, and ``cleared`` once
    its day is posted. Cases are never deleted, and only changed month partitions are rewritten.
    """
    require_columns(attendance, ["loaded_at"], "attendance")
    require_columns(postings, ["loaded_at"], "ledger")
    cases = KeyedTable.by_month(
        attendance.sparkSession, f"{output}/cases", CONTRACT_DAY_KEY
    )
    days = aggregate_by_day(unexcused(attendance, period), "min(loaded_at) AS seen_at")
    if cases.exists:
        old_case = "struct(status, first_seen_at, cleared_at, first_run) AS old"
        days = days.join(
            cases.read().selectExpr(*CONTRACT_DAY_KEY, old_case),
            CONTRACT_DAY_KEY,
            "full",
        )
    else:
        fields = "status STRING, first_seen_at TIMESTAMP_NTZ, cleared_at TIMESTAMP_NTZ"
        days = days.selectExpr(
            "*", f"CAST(NULL AS STRUCT<{fields}, first_run STRING>) AS old"
        )
    first_run = f"coalesce(old.first_run, {literal(run_id)})"
    new_case = f"""struct(
        CASE
            WHEN coalesce(posted_at, old.cleared_at) IS NOT NULL THEN 'cleared'
            WHEN {first_run} = {literal(run_id)} THEN 'new'
            ELSE 'still_open'
        END AS status,
        least(seen_at, old.first_seen_at) AS first_seen_at,
        least(posted_at, old.cleared_at) AS cleared_at,
        {first_run} AS first_run)"""
    posted = posted_days(
        filter_by_period(postings, period), "min(loaded_at) AS posted_at"
    )
    cases.upsert(
        days.join(posted, CONTRACT_DAY_KEY, "left")
        .filter("posted_at IS NULL OR old IS NOT NULL")
        .selectExpr("*", f"{new_case} AS new")
        .filter("NOT new <=> old")
        .selectExpr(*CONTRACT_DAY_KEY, "new.*")
    )
    return cases


def refresh_annotations(leaves: DataFrame, output: str) -> DataFrame:
    """Re-annotate the report under ``output`` with all known ``leaves`` and return the changes.

    Changes are computed per day on a narrow projection. The write is skipped if nothing changed.
    """
    report = open_report(leaves.sparkSession, output)
    findings = require_columns(report.read(), ["leave_type"], f"the report at {output}")
    days = findings.selectExpr(*CONTRACT_DAY_KEY, "leave_type AS old_leave_type")
    changes = checkpoint(
        annotate_leaves(days.groupBy(*days.columns).count(), leaves)
        .filter("NOT leave_type <=> old_leave_type")
        .selectExpr(*days.columns, "leave_type AS new_leave_type", "count AS findings")
    )
    text_bytes = "sum(octet_length(concat_ws('', old_leave_type, new_leave_type)))"
    num_changes, text_bytes = changes.selectExpr("count(*)", text_bytes).first()
    if num_changes:
        leave_type_expr = (
            "IF(findings IS NULL, leave_type, new_leave_type) AS leave_type"
        )
        joined = left_join_lookup(
            findings,
            hint_join_by_size(changes, num_changes, text_bytes),
            CONTRACT_DAY_KEY,
        )
        report.replace(joined.selectExpr(*FINDING_COLUMNS, leave_type_expr))
    return changes


def _loaded_before(rows: DataFrame, cutoff: date) -> DataFrame:
    return rows.filter(f"loaded_at < {literal(cutoff)}")


def merge_ledger_deliveries(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Split the ledger into deliveries by load time, merge each, and return the posted absences."""
    remaining = Inputs(spark, data_dir).table("ledger")
    output = new_work_folder(spark, "deliveries")
    for cutoff in sorted(cutoffs):
        merge_delivery(_loaded_before(remaining, cutoff), f"before {cutoff}", output)
        remaining = remaining.filter(f"loaded_at >= {literal(cutoff)}")
    return merge_delivery(remaining, "final", output).read()


def upsert_finding_cases(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    interim: date = INTERIM_AUDIT,
) -> DataFrame:
    """Upsert cases from an interim and a final audit, and return each with its latest status."""
    attendance, postings = load(spark, data_dir, "attendance", "postings")
    output = new_work_folder(spark, "cases")
    interim_inputs = _loaded_before(attendance, interim), _loaded_before(
        postings, interim
    )
    update_cases(*interim_inputs, period, "interim", output)
    return (
        update_cases(attendance, postings, period, "final", output)
        .read()
        .drop("first_run")
    )


def refresh_leave_annotations(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    interim: date = INTERIM_AUDIT,
) -> DataFrame:
    """Return the days whose leave type is changed by leaves loaded on or after ``interim``."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "refresh")
    *_, leaves = inputs.load(*RECONCILE_INPUTS, "leaves")
    interim_df = annotate_leaves(
        reconcile(inputs, period), _loaded_before(leaves, interim), period
    )
    open_report(spark, output).replace(interim_df)
    return refresh_annotations(leaves, output)
