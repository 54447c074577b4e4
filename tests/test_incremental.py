"""Incremental jobs produce the same results when rerun, reordered or interrupted."""

from datetime import date, datetime

import pytest

from musterbook import cli
from musterbook.crosscheck import to_equivalent_sql, with_definitions
from musterbook.inputs import Inputs
from musterbook.jobs import incremental, requests, typed_store
from musterbook.jobs.audit import absence_audit, open_report, run_audit
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.report import audit
from musterbook.sinks.tables import Report
from tests.compare import assert_matches_sql, assert_same_rows

INITIAL_LOAD_FILTER = "loaded_at < DATE'2024-10-01'"


@pytest.mark.parametrize("interrupted", ["posted_absences", "undated_postings"])
def test_merge_delivery_is_idempotent_in_any_order(
    spark, messy_dir, output, stopping, interrupted
):
    ledger = Inputs(spark, messy_dir).table("ledger")

    def merge(delivery_no):
        return incremental.merge_delivery(
            ledger.filter(f"line_no % 3 = {delivery_no}"), str(delivery_no), output
        )

    merge(2)
    with stopping(interrupted):
        merge(0)
    for delivery_no in (0, 2, 1, 1):
        posted = merge(delivery_no)
    assert_matches_sql(
        posted.read(), to_equivalent_sql(incremental.merge_ledger_deliveries), messy_dir
    )
    assert_same_rows(spark.read.parquet(posted.path).drop("month"), posted.read())
    assert_matches_sql(
        spark.read.parquet(f"{output}/undated_postings").select("line_no"),
        with_definitions("SELECT line_no FROM postings WHERE absence_date IS NULL"),
        messy_dir,
    )


def test_update_cases_is_idempotent(spark, messy_dir, output, stopping):
    attendance, postings = Inputs(spark, messy_dir).load("attendance", "postings")

    def run_update(run_id, predicate="true"):
        loaded = attendance.filter(predicate), postings.filter(predicate)
        return (
            incremental.update_cases(*loaded, SCHOOL_YEAR, run_id, output)
            .read()
            .drop("first_run")
        )

    run_update("first", INITIAL_LOAD_FILTER)
    with stopping("cases"):
        run_update("second")
    for _ in range(2):
        cases = run_update("second")
        assert_matches_sql(
            cases, to_equivalent_sql(incremental.upsert_finding_cases), messy_dir
        )
    assert_same_rows(
        spark.read.parquet(f"{output}/cases").select(*cases.columns), cases
    )
    assert {row.status for row in cases.collect()} == {"new", "still_open", "cleared"}
    expected = cases.replace("new", "still_open").collect()
    assert_same_rows(run_update("third"), expected)


def test_refresh_with_late_arriving_leaves_matches_full_audit(spark, messy_dir, output):
    inputs = Inputs(spark, messy_dir)
    run_audit(
        inputs.replacing(leaves=inputs.table("leaves").filter(INITIAL_LOAD_FILTER)),
        SCHOOL_YEAR,
        output,
    )
    assert not incremental.refresh_annotations(inputs.leaves, output).isEmpty()
    report = open_report(spark, output)
    assert_matches_sql(report.read(), to_equivalent_sql(absence_audit), messy_dir)
    assert incremental.refresh_annotations(inputs.leaves, output).isEmpty()
    assert open_report(spark, output).version == report.version


@pytest.mark.parametrize("interrupted", ["reports", "finished"])
def test_requests_resume_without_duplicate_writes(
    spark, messy_dir, output, stopping, interrupted
):
    inputs = Inputs(spark, messy_dir)
    with stopping(interrupted, after=1):
        requests.run_requests(inputs, output, per_pass=3)
    assert spark.read.parquet(f"{output}/finished").count() == 3
    finished = requests.run_requests(inputs, output, per_pass=4)
    assert_matches_sql(
        finished, to_equivalent_sql(requests.audit_requested_periods), messy_dir
    )
    reports = Report(spark, f"{output}/reports")
    assert_same_rows(
        reports.read().groupBy("request_id").count(),
        finished.filter("findings > 0").select("request_id", "findings"),
    )
    whole_year = reports.read().filter("request_id = 0").drop("request_id")
    assert_matches_sql(whole_year, to_equivalent_sql(absence_audit), messy_dir)
    assert_same_rows(requests.run_requests(inputs, output), finished)
    assert Report(spark, f"{output}/reports").version == reports.version


def test_duplicate_and_disjoint_periods_each_get_a_complete_report(
    spark, messy_dir, output
):
    spring = "20/02/2024", "05/03/2024"
    raw_periods = [
        *[spring] * 9,
        ("01/09/2024", "20/12/2024"),
        ("01/01/1990", "31/01/1990"),
    ]
    rows = [
        (request_id, *bounds)
        for request_id, bounds in enumerate([*raw_periods, (None, None)])
    ]
    requests_df = spark.createDataFrame(
        rows, ["request_id", "data_inicial", "data_final"]
    )
    inputs = Inputs(spark, messy_dir, audit_requests=requests_df)
    assert requests.run_requests(inputs, output).count() == len(rows)
    periods = [Period.parse(*bounds) for bounds in raw_periods]
    expected = [
        (request_id, *finding)
        for finding in audit(inputs, SCHOOL_YEAR).collect()
        for request_id, period in enumerate(periods)
        if period.start <= finding.absence_date <= period.end
    ]
    assert {row[0] for row in expected} == set(range(10))
    assert_same_rows(Report(spark, f"{output}/reports").read(), expected)


def test_typed_store_deduplicates_null_and_equivalent_rows_and_keeps_raw_values(
    spark, output
):
    early = datetime(2024, 3, 5)
    late = datetime(2024, 3, 9)
    # Synthetic rows: one absence in three duration formats, plus rows with no parseable values.
    absence = "SEDE", "ANA", "7", "1", "FALTA INJUSTIFICADA", "04/03/2024", None
    rows = [(*absence, text, late) for text in ("04:00", "04:00", "4:00")]
    rows += [
        (*absence, "04:00:00", early),
        *[(*[None] * 7, text, late) for text in (None, "4h")],
    ]
    string_cols = "setor nome matricula vinculo mf datafrequencia horaexecutada saldofaltante".split()
    raw_df = spark.createDataFrame(
        rows, f"{' STRING, '.join(string_cols)} STRING, loaded_at TIMESTAMP_NTZ"
    )

    def round_trip(attendance):
        typed_store.store_attendance(
            Inputs(spark, attendance=attendance).attendance, output
        )
        spellings_expr = "sort_array(spellings.missing_balance)"
        return typed_store.read_attendance(spark, output).selectExpr(
            "employee_id",
            "missing_minutes",
            "copies",
            "first_loaded_at",
            spellings_expr,
        )

    assert_same_rows(
        round_trip(raw_df),
        [
            (7, 240, 4, early, ["04:00", "04:00:00", "4:00"]),
            (0, None, 2, late, [None, "4h"]),
        ],
    )
    assert round_trip(raw_df.limit(0)).isEmpty()


def test_typed_store_prunes_partitions_outside_period(
    spark, messy_dir, output, tmp_path
):
    typed_store.store_attendance(Inputs(spark, messy_dir).attendance, output)
    period = Period(date(2024, 2, 27), date(2024, 3, 2))
    full_df = typed_store.read_attendance(spark, output)
    expected = full_df.filter(period.holds("absence_date")).collect()
    assert list(tmp_path.rglob(f"month={typed_store.UNDATED}"))
    for path in tmp_path.rglob("month=*/*.parquet"):
        if path.parent.name not in ("month=2024-02", "month=2024-03"):
            # Corrupt the file so the read fails unless this partition is pruned.
            path.write_bytes(b"not parquet")
    assert_same_rows(typed_store.read_attendance(spark, output, period), expected)


def test_audit_store_reads_one_month_without_raw_attendance(spark, messy_dir, tmp_path):
    inputs = Inputs(spark, messy_dir)
    store = tmp_path / "store"
    output = str(tmp_path / "audit")
    typed_store.store_attendance(inputs.attendance, str(store))
    for path in store.rglob("month=*/*.parquet"):
        if path.parent.name != "month=2024-03":
            # Corrupt the file so the audit fails unless this partition is pruned.
            path.write_bytes(b"not parquet")
    command = ["audit-store", "--store", str(store), "--output", output]
    for name in ("ledger", "leaves", "placement", "region_rules"):
        command += [f"--{name.replace('_', '-')}", f"{messy_dir}/{name}.parquet"]
    assert cli.main([*command, "--start", "01/03/2024", "--end", "31/03/2024"]) == 0
    expected = audit(inputs, Period(date(2024, 3, 1), date(2024, 3, 31))).collect()
    assert expected
    assert_same_rows(open_report(spark, output).read(), expected)
