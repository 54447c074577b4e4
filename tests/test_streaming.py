"""Tests for streaming correctness across micro-batches, arrival orders, restarts and replays."""

import os
import random
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook.crosscheck import to_equivalent_sql
from musterbook.errors import InputError
from musterbook.inputs import Inputs
from musterbook.period import SCHOOL_YEAR
from musterbook.sinks.folders import OutputFolder
from musterbook.streaming import attendance, intake, ledger
from musterbook.streaming.runner import MAX_BYTES_PER_BATCH, SCHEMAS, read_stream
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

NUM_BATCHES = 3

# Each scenario maps an input to the index of the batch that delivers all of its rows.
INPUT_ARRIVAL_ORDERS = {
    "absences first": {"attendance": 0, "leaves": 1, "ledger": 2},
    "absences last": {"ledger": 0, "leaves": 1, "attendance": 2},
}


class Inbox:
    """A source directory that receives streaming inputs in batches."""

    def __init__(self, spark, source_dir: Path, order: str) -> None:
        self.folder = source_dir
        self.arrived = 0
        self.batch_bytes = MAX_BYTES_PER_BATCH
        self.inputs = Inputs(spark, str(source_dir))
        self.turns = INPUT_ARRIVAL_ORDERS.get(order, {})
        self.tables = made_up.generate_dirty_tables(seed=2)
        source_dir.mkdir()
        for name, rows in self.tables.items():
            if name not in SCHEMAS:
                pq.write_table(
                    made_up.table(name, rows), source_dir / f"{name}.parquet"
                )
                continue
            (source_dir / f"{name}.parquet").mkdir()
            random.Random(3).shuffle(rows)
            if order == "by arrival":
                rows.sort(
                    key=lambda row, idx=made_up.COLUMNS[name].index("loaded_at"): row[
                        idx
                    ]
                )

    def deliver(self) -> None:
        for name in SCHEMAS:
            rows = self.tables[name]
            start, end = (
                len(rows) * n // NUM_BATCHES for n in (self.arrived, self.arrived + 1)
            )
            if name in self.turns:
                start = 0
                end = len(rows) if self.turns[name] == self.arrived else 0
            path = self.folder / f"{name}.parquet" / f"{self.arrived}.parquet"
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(
                made_up.table(name, rows[start:end]), path.with_name(".uploading")
            )
            path.with_name(".uploading").rename(path)
        self.arrived += 1

    def streams(self, *names):
        return [read_stream(self.inputs, name, self.batch_bytes) for name in names]


def candidates(inbox, output):
    query = attendance.start_candidate_feed(
        *inbox.streams("attendance"), SCHOOL_YEAR, output
    )
    query.awaitTermination()
    table = attendance.open_candidates(inbox.inputs.spark, output)
    return table, attendance.stream_new_candidates


def totals(inbox, output):
    static_dfs = inbox.inputs.load("placement", "rules")
    attendance.start_region_totals(
        *inbox.streams("attendance"), *static_dfs, output
    ).awaitTermination()
    table = attendance.open_totals(inbox.inputs.spark, output)
    return table, attendance.stream_region_day_counts


def alerts(inbox, output):
    attendance.start_alerts(*inbox.streams("attendance"), output).awaitTermination()
    table = attendance.open_alerts(inbox.inputs.spark, output)
    return table, attendance.stream_absence_alerts


def live_audit(inbox, output):
    streams = inbox.streams("attendance", "ledger", "leaves")
    ledger.start_live_audit(*streams, SCHOOL_YEAR, output).awaitTermination()
    return (
        ledger.open_unposted_days(inbox.inputs.spark, output),
        ledger.stream_live_audit,
    )


def overdue(inbox, output):
    streams = inbox.streams("attendance", "ledger")
    ledger.start_overdue_watch(*streams, SCHOOL_YEAR, output).awaitTermination()
    return (
        ledger.open_overdue(inbox.inputs.spark, output),
        ledger.stream_overdue_postings,
    )


def process_available_input(job, inbox, output):
    table, query = job(inbox, output)
    stored_df = table.read()
    assert_matches_sql(stored_df, to_equivalent_sql(query), str(inbox.folder))
    parquet_df = table.spark.read.schema(stored_df.schema).parquet(table.path)
    assert_same_rows(parquet_df.select(*stored_df.columns), stored_df)
    return table


@pytest.mark.parametrize(
    ("job", "order"),
    [
        *product(
            [candidates, totals, alerts, live_audit, overdue],
            ["by arrival", "shuffled"],
        ),
        *product([live_audit, overdue], INPUT_ARRIVAL_ORDERS),
    ],
)
def test_output_table_is_up_to_date_after_each_batch(
    spark, tmp_path, output, job, order
):
    inbox = Inbox(spark, tmp_path / "inbox", order)
    for _ in range(NUM_BATCHES):
        inbox.deliver()
        process_available_input(job, inbox, output)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (candidates, "candidates"),
        (totals, "region_days"),
        (alerts, "alerts"),
        (live_audit, "unposted_days"),
        (overdue, "overdue"),
        (overdue, "not_yet_due"),
    ],
)
def test_crash_before_commit_does_not_lose_data(
    spark, tmp_path, output, stopping, job, table
):
    inbox = Inbox(spark, tmp_path / "inbox", "by arrival")
    inbox.deliver()
    job(inbox, output)
    inbox.deliver()
    with stopping(table):
        job(inbox, output)
    inbox.deliver()
    process_available_input(job, inbox, output)


@pytest.mark.parametrize(
    ("job", "table"), [(totals, "region_days"), (live_audit, "unposted_days")]
)
def test_crash_after_commit_does_not_double_count(
    spark, tmp_path, output, monkeypatch, job, table
):
    inbox = Inbox(spark, tmp_path / "inbox", "shuffled")
    original_publish = OutputFolder.publish

    def publish_then_fail(self, *args, **kwargs):
        original_publish(self, *args, **kwargs)
        if self.path.endswith(table):
            raise RuntimeError("stopped on purpose")

    inbox.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(OutputFolder, "publish", publish_then_fail)
        job(inbox, output)
    inbox.deliver()
    process_available_input(job, inbox, output)


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path / "inbox", "by arrival")
    query = attendance.start_alerts(
        *inbox.streams("attendance"), output, every="100 milliseconds"
    )
    try:
        for _ in range(NUM_BATCHES):
            inbox.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = attendance.open_alerts(spark, output).read()
    assert_matches_sql(
        stored_df,
        to_equivalent_sql(attendance.stream_absence_alerts),
        str(inbox.folder),
    )


def test_small_batch_writes_one_file_per_month_partition(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path / "inbox", "absences first")
    inbox.deliver()
    table = process_available_input(live_audit, inbox, output)
    assert (
        len(list(Path(table.path).glob("month=*/*.parquet"))) == len(table.entries) > 0
    )


def test_read_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read ledger"):
        read_stream(Inputs(spark, str(tmp_path)), "ledger")


def test_missing_checkpoint_fails_stream_instead_of_skipping_rows(
    spark, tmp_path, output
):
    attendance.open_totals(spark, output).replace(spark.range(0), batch=5)
    inbox = Inbox(spark, tmp_path / "inbox", "shuffled")
    inbox.deliver()
    with pytest.raises(Exception, match="progress was lost"):
        totals(inbox, output)


def test_missing_output_table_fails_stream_instead_of_skipping_rows(
    spark, tmp_path, output
):
    inbox = Inbox(spark, tmp_path / "inbox", "shuffled")
    inbox.deliver()
    Path(process_available_input(candidates, inbox, output).path).rename(
        tmp_path / "elsewhere"
    )
    inbox.deliver()
    with pytest.raises(Exception, match="lacks batches"):
        candidates(inbox, output)


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path, output, stopping):
    inbox = Inbox(spark, tmp_path / "inbox", "shuffled")

    def run_ingestion():
        intake.start_workbook_intake(
            *inbox.streams("attendance_books"), output
        ).awaitTermination()

    inbox.deliver()
    run_ingestion()
    inbox.deliver()
    with stopping("intake_log"):
        run_ingestion()
    inbox.deliver()
    run_ingestion()
    log_df = intake.open_intake_log(spark, output).read()
    assert_same_rows(
        log_df.drop("digest"), intake.stream_workbook_intake(spark, str(inbox.folder))
    )
    row_count, rejected_count = log_df.selectExpr(
        "sum(row_count)", "count_if(NOT accepted)"
    ).first()
    assert spark.read.parquet(f"{output}/intake_rows").count() == row_count > 0
    assert (
        spark.read.parquet(f"{output}/intake_quarantine").count() == rejected_count > 0
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/intake_log").select(*log_df.columns), log_df
    )


def test_workbooks_are_ingested_regardless_of_file_age(spark, tmp_path, output):
    source_dir = tmp_path / "dropped"
    source_dir.mkdir()
    first, second = (
        made_up.workbook({"s": [["MF"], *[[made_up.UNEXCUSED_ABSENCE]] * n]})
        for n in (2, 3)
    )
    inputs = Inputs(spark, attendance_books=str(source_dir))
    for name, content, year in (
        ("a", first, 2024),
        ("b", second, 2020),
        ("copy of a", first, 2019),
    ):
        path = source_dir / f"{name}.xlsx"
        path.write_bytes(content)
        os.utime(path, (datetime(year, 1, 1).timestamp(),) * 2)
        workbooks_df = read_stream(inputs, "attendance_books")
        intake.start_workbook_intake(workbooks_df, output).awaitTermination()
    log_df = intake.open_intake_log(spark, output).read()
    assert_same_rows(log_df.select("deliveries", "unexcused_rows"), [(2, 2), (1, 3)])


@pytest.mark.parametrize("job", [candidates, overdue])
def test_single_run_processes_multiple_batches(spark, tmp_path, output, job):
    inbox = Inbox(spark, tmp_path / "inbox", "shuffled")
    inbox.batch_bytes = 1
    for _ in range(NUM_BATCHES):
        inbox.deliver()
    table = process_available_input(job, inbox, output)
    assert table.holds(NUM_BATCHES - 1) and not table.holds(NUM_BATCHES)


def test_read_stream_raises_on_missing_required_column(spark, tmp_path):
    pq.write_table(
        made_up.table("ledger", []).drop_columns("dtini"), tmp_path / "ledger.parquet"
    )
    with pytest.raises(InputError, match="ledger lacks the required columns dtini"):
        read_stream(Inputs(spark, str(tmp_path)), "ledger")
