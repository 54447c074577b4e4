"""Tests for table and export round trips, reruns and crash recovery, using synthetic findings."""

import csv
import itertools
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pytest

from musterbook.conventions import REPORT_COLUMNS
from musterbook.crosscheck import with_definitions
from musterbook.errors import ConcurrentWriteError, InputError
from musterbook.jobs.exports import (
    summarize_workbooks,
    export_csv,
    export_office_workbooks,
    export_region_workbooks,
)
from musterbook.session import CHECKPOINT_SETTING, get_shared_folder
from musterbook.sinks.folders import OutputFolder
from musterbook.sinks.tables import GrowingTable, KeyedTable, Report, Table
from musterbook.sinks.workbooks import WorkbookExport
from musterbook.sources.xlsx import read_sheets
from tests.compare import assert_matches_sql, assert_same_rows

REPORT_SCHEMA = """section string, kind string, region string, municipality string, unit string,
    employee_name string, employee_id bigint, contract_id bigint, occurrence string,
    absence_date date, missing_balance string, leave_type string"""

SECTIONS = [
    "A/B",
    "ENDS IN SPACE ",
    "007",
    "2024-01-05",
    "SÃO JOÃO",
    "100% = x:y?",
    "_a",
    "null",
]
SECTIONS += ["{a,b} [c]*"]
TEXTS = [
    " padded ",
    'say "hi";',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    "<&>",
    "_x0041_",
    "\x01",
    "#",
]


def findings(sections=SECTIONS):
    day = date(2024, 1, 5)
    return [
        (
            section,
            "admin",
            section,
            None,
            text,
            text,
            2**53 + n,
            -n,
            "X",
            day,
            text,
            text,
        )
        for section in sections
        for n, text in enumerate(TEXTS)
    ]


def test_section_names_round_trip(spark, output):
    rows = findings([*SECTIONS, ""])
    Report(spark, output).replace(spark.createDataFrame(rows, REPORT_SCHEMA))
    assert_same_rows(Report(spark, output).read(), rows)


def test_table_can_be_overwritten_by_plan_that_reads_it(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(3), step="first")
    table.replace(table.read().selectExpr("id + 10 AS id"))
    reopened = Table(spark, output)
    assert_same_rows(reopened.read(), [(10,), (11,), (12,)])
    assert_same_rows(spark.read.parquet(output), reopened.read())
    assert reopened.notes["step"] == "first"
    assert_same_rows(spark.read.parquet(f"{table.history}/00000001-*"), spark.range(3))


def test_replace_preserves_unmanaged_files(spark, output):
    def write_report(*sections):
        Report(spark, output).replace(
            spark.createDataFrame(findings(sections), REPORT_SCHEMA)
        )

    write_report("A", "B")
    Path(output, "notes.txt").write_text("mine")
    Path(output, "section=D").mkdir()
    write_report("B", "C")
    with pytest.raises(InputError, match="section=D is in the way"):
        write_report("D")
    names = {path.name for path in Path(output).glob("[!_.]*")}
    assert names == {"notes.txt", "section=B", "section=C", "section=D"}
    assert_same_rows(Report(spark, output).read(), findings("BC"))


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_commit_never_exposes_partial_report(
    spark, output, monkeypatch, renames
):
    def write_report(sections, keep=()):
        df = spark.createDataFrame(findings(sections), REPORT_SCHEMA)
        Report(spark, output).replace(df, keep)

    def count_by_section():
        return spark.read.parquet(output).groupBy("section").count()

    write_report("AB")
    Path(output, "_mine.txt").write_text("mine")
    rename = OutputFolder._rename
    allowed = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            OutputFolder, "_rename", lambda *args: (next(allowed), rename(*args))
        )
        write_report("BBC", keep=["section=A"])
    if Path(output).exists():
        assert_same_rows(count_by_section(), [("A", 10), ("B", 10)])
    # Once the staged write is marked complete, reopening the report finishes the swap.
    assert_same_rows(
        Report(spark, output).read(), findings("ABBC" if renames else "AB")
    )
    write_report("BBC", keep=["section=A"])
    assert_same_rows(count_by_section(), [("A", 10), ("B", 20), ("C", 10)])
    assert Path(output, "_mine.txt").read_text() == "mine"


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_write_succeeds_when_concurrent_reader_completes_swap(spark, output, renames):
    writer = Report(spark, output)
    call_counter = itertools.count()
    writer.replace(spark.createDataFrame(findings("AB"), REPORT_SCHEMA))

    def rename_with_concurrent_reader(source, target):
        if next(call_counter) == renames:
            Report(spark, output)
        Report._rename(writer, source, target)

    writer._rename = rename_with_concurrent_reader
    writer.replace(
        spark.createDataFrame(findings("C"), REPORT_SCHEMA), keep=["section=A"]
    )
    assert_same_rows(Report(spark, output).read(), findings("AC"))


def test_append_is_idempotent_per_batch_id(spark, output):
    table = GrowingTable(spark, output)
    with pytest.raises(InputError, match="nothing is stored"):
        table.read()
    for i, batch_id in enumerate(["a/b ç", "a/b ç", 1, None, None]):
        table.append(spark.range(i, i + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (2,), (3,), (4,)])
    assert_same_rows(spark.read.parquet(output).drop("batch"), table.read())


def test_failed_write_leaves_table_unchanged(spark, output):
    Table(spark, output).replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(0, 9, 1, 3).selectExpr(
            "IF(id = 8, raise_error('on purpose'), id) AS id"
        )
        Table(spark, output).replace(failing_df)
    assert_same_rows(spark.read.parquet(output), [(0,), (1,)])
    assert_same_rows(Table(spark, output).read(), [(0,), (1,)])


def test_concurrent_write_is_rejected(spark, output):
    first_writer = Table(spark, output)
    second_writer = Table(spark, output)
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(5))
    assert Table(spark, output).read().count() == 1


def make_partitioned_table(spark, output):
    return KeyedTable(spark, output, ["k"], "third", "string(k DIV 3)")


def test_table_is_readable_as_plain_parquet_after_upserts_and_deletes(spark, output):
    expected = {}
    for step in range(8):
        changes = [
            (key, f"{step}" if key else None, (key + step) % 3 == 0)
            for key in range(step, 9, 2)
        ]
        changes_df = spark.createDataFrame(changes, "k int, v string, gone boolean")
        make_partitioned_table(spark, output).upsert(changes_df, deleted="gone")
        expected.update(
            {key: (value, is_deleted) for key, value, is_deleted in changes}
        )
        rows = [(k, v) for k, (v, is_deleted) in expected.items() if not is_deleted]
        assert_same_rows(make_partitioned_table(spark, output).read(), rows)
        assert_same_rows(spark.read.parquet(output).drop("third"), rows)


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, output):
    table = make_partitioned_table(spark, output)
    table.upsert(spark.range(6).selectExpr("id AS k", "'old' AS v"))
    (unaffected_file,) = Path(output).glob("third=0/*.parquet")
    # Corrupt the file so that the upsert fails if it reads this partition.
    unaffected_file.write_bytes(b"not parquet")
    table.upsert(spark.range(5, 7).selectExpr("id AS k", "'new' AS v"))
    assert unaffected_file.read_bytes() == b"not parquet"
    assert_same_rows(
        table.read({"third=1", "third=2"}),
        [(3, "old"), (4, "old"), (5, "new"), (6, "new")],
    )


def test_shared_folder_requires_checkpoint_setting_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_cluster_session({}))


def test_csv_export_preserves_text_and_overwrites_on_rerun(spark, output):
    export_csv(spark.createDataFrame(findings(["EARLIER"]), REPORT_SCHEMA), output)
    exported_df = export_csv(spark.createDataFrame(findings(), REPORT_SCHEMA), output)
    assert_same_rows(
        exported_df, [(*row[:9], "05/01/2024", *row[10:]) for row in findings()]
    )
    assert len(list(Path(output, "csv").rglob("*.csv"))) == len(SECTIONS)
    (path,) = Path(output).glob("csv/section=007/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file, delimiter=";")
    assert header == REPORT_COLUMNS[1:]
    assert sorted(record[-1] for record in records) == sorted(TEXTS)


def test_workbooks_contain_each_finding_once_and_respect_row_limit(spark, output):
    rows = findings() + findings(["007"]) * 2
    export = WorkbookExport(spark, f"{output}/with space")
    export.replace(spark.createDataFrame(findings(["EARLIER"]), REPORT_SCHEMA))
    export.replace(
        spark.createDataFrame(rows, REPORT_SCHEMA), rows_per_part=12, max_rows=7
    )
    written_rows, sheet_name_by_dir = [], {}
    for path in Path(export.path).rglob("*.xlsx"):
        ((sheet_name, sheet),) = read_sheets(path.read_bytes())
        header, *body = (cells for _, cells in sheet)
        assert header == REPORT_COLUMNS[1:] and 1 <= len(body) <= 7
        assert {sheet_name} == {re.sub(r"[/:?*\[\]]", "_", cells[1]) for cells in body}
        assert sheet_name_by_dir.setdefault(path.parent, sheet_name) == sheet_name
        written_rows += body
    assert len(sheet_name_by_dir) == len(SECTIONS)
    assert_same_rows(
        written_rows, [[None if v is None else str(v) for v in row[1:]] for row in rows]
    )
    counts_df = summarize_workbooks(export.read()).selectExpr(
        "sum(findings)", "sum(workbook_count)"
    )
    assert tuple(counts_df.first()) == (len(rows), export.notes["workbooks"])


def test_workbooks_preserve_all_columns_across_arrow_batches(spark, configured, output):
    extra_columns = [f"'{n}' AS extra_{n}" for n in range(19)]
    wide_df = spark.createDataFrame(findings("AB"), REPORT_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        WorkbookExport(spark, output).replace(wide_df)
    for region in "AB":
        (path,) = Path(output).glob(f"region={region}/*.xlsx")
        ((_, sheet),) = read_sheets(path.read_bytes())
        assert [(len(c), c[-1]) for _, c in sheet] == [
            (30, "extra_18"),
            *[(30, "18")] * len(TEXTS),
        ]


def test_workbook_export_applies_formatting(spark, output):
    rows = [
        (
            "S",
            "admin",
            "S",
            None,
            "u" * 300,
            "ANA",
            employee,
            1,
            "X",
            date(2024, 1, 5),
            None,
            None,
        )
        for employee in (7, 2**53 + 1)
    ]
    WorkbookExport(spark, output).replace(spark.createDataFrame(rows, REPORT_SCHEMA))
    (path,) = Path(output).glob("region=S/*.xlsx")
    with ZipFile(path) as archive:
        sheet_xml = archive.read("xl/worksheets/sheet1.xml").decode()
        assert 'formatCode="DD/MM/YYYY"' in archive.read("xl/styles.xml").decode()
    assert 'topLeftCell="A2"' in sheet_xml and 'state="frozen"' in sheet_xml
    widths = [float(width) for width in re.findall(' width="(.*?)"', sheet_xml)]
    lengths = [5, 6, 12, 300, 13, 16, 11, 10, 12, 15, 10]
    assert widths == pytest.approx([min((length + 2) * 1.2, 255) for length in lengths])
    assert "<v>7</v>" in sheet_xml and ">9007199254740993</t>" in sheet_xml
    assert re.findall(r'<c r="I\d" s="(\d)"', sheet_xml) == ["1", "4", "5"]


@pytest.mark.parametrize("query", [export_region_workbooks, export_office_workbooks])
@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_region_workbooks_reconcile_with_report(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    expected_sql = r"""
        SELECT region, kind, regexp_replace(section, '[/\\?*:\[\]]', '_', 'g') AS sheet_name,
            count(*) AS findings, count(nullif(leave_type, '')) AS annotated,
            min(absence_date) AS first_date, max(absence_date) AS last_date,
            1::BIGINT AS workbook_count
        FROM report GROUP BY region, kind, section"""
    assert_matches_sql(query(spark, data_dir), with_definitions(expected_sql), data_dir)
