"""Tests for the audit against a hand-computed example, through the library API and the CLI.

All staff, schools and leave records in the example are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from musterbook import cli
from musterbook.conventions import (
    CONTRACT_DAY_KEY,
    FULL_DAY_POSTING,
    PART_DAY_POSTING,
    REPORT_COLUMNS,
)
from musterbook.errors import InputError
from musterbook.inputs import Inputs
from musterbook.jobs.audit import (
    open_report,
    run_annotate,
    run_audit,
    run_reconcile,
    run_rejects,
)
from musterbook.jobs.exports import export_for_offices
from musterbook.jobs.review import run_review
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.report import audit, reconcile
from musterbook.sinks.tables import Table
from musterbook.sources.layouts import ATTENDANCE, LEAVES, LEDGER, PLACEMENT
from tests import made_up
from tests.compare import assert_same_rows, to_multiset
from tests.made_up import UNEXCUSED_ABSENCE

PERIOD = Period(date(2024, 1, 5), date(2024, 1, 25))

WORKPLACES = [
    ("ESCOLA", "DRE SINOP", "Alfa", "L1", "101", "102"),
    ("ESCOLA", "DRE CACERES", "Beta", "L2", "102", "202"),
    ("PREFEITURA MUNICIPAL", "DRE JUINA", "Gama", "L3", "103", "203"),
    (None, "DRE MATUPA", "Delta", "L4", "104", "204"),
]
ENTRIES = [
    (FULL_DAY_POSTING, "1", "1", "08/01/2024", "1"),
    (PART_DAY_POSTING, "1", "1", "08/01/2024", "30"),
    (PART_DAY_POSTING, "2", "1", "09/01/2024", "90"),
    ("1 - PRESENCA", "1", "1", "05/01/2024", "1"),
    (FULL_DAY_POSTING, "zz", "1", "12/01/2024", "1"),
]
LEAVE_PERIODS = [
    ("1", "1", "LICENÇA PRÊMIO", "05/01/2024", "06/01/2024"),
    ("1", "1", "LICENÇA MÉDICA", "01/01/2024", "25/01/2024"),
    ("2", "1", "EM ABERTO", "01/01/2024", None),
    ("5", "1", None, "10/01/2024", "10/01/2024"),
    ("5", "1", "FÉRIAS", "01/01/2024", "31/01/2024"),
]


def make_attendance_row(
    unit,
    name,
    employee_id,
    day,
    contract="1",
    occurrence=UNEXCUSED_ABSENCE,
    worked="00:00",
):
    return unit, name, employee_id, contract, occurrence, f"{day}/2024", worked, "04:00"


OCCURRENCES = {
    "first day, first leave in the file": make_attendance_row(
        "0101-EE A-B", "P1", "001", "05/01"
    ),
    "repeat of it once cleaned": make_attendance_row(
        "0101-EE A-B", "P1", "1.0", "05/01", worked="01:00"
    ),
    "posted": make_attendance_row("0101-EE A-B", "P1", "1", "08/01"),
    "other contract": make_attendance_row(
        "0101-EE A-B", "P1", "1", "08/01", contract="2"
    ),
    "last day of period and leave": make_attendance_row(
        "0101-EE A-B", "P1", "1", "25/01"
    ),
    "after the period": make_attendance_row("0101-EE A-B", "P1", "1", "26/01"),
    "impossible day": make_attendance_row("0101-EE A-B", "P1", "1", "31/02"),
    "cleared by a part-day posting": make_attendance_row(
        "102 - EE C", "P2", "2", "09/01"
    ),
    "preferred code, endless leave": make_attendance_row(
        "102 - EE C", "P2", "2", "10/01"
    ),
    "municipal school": make_attendance_row("103-EM D", "P3", "3", "10/01"),
    "second code": make_attendance_row("204-EE E", "P4", "4", "10/01"),
    "rule order, untyped leave": make_attendance_row(
        " polo sinop / cuiabá ", "P5", "5", "10/01"
    ),
    "accent without a keyword": make_attendance_row("NUCLEO JUÍNA", "P6", "6", "10/01"),
    "leading space": make_attendance_row(" 101-EE A", "P7", "7", "10/01"),
    "unreadable ids match": make_attendance_row("DRESNP", "P8", "xx", "12/01"),
    "excused": make_attendance_row(
        "DRESNP", "P9", "9", "10/01", occurrence="FALTA JUSTIFICADA"
    ),
    "lower case": make_attendance_row(
        "DRESNP", "P9", "9", "11/01", occurrence=UNEXCUSED_ABSENCE.lower()
    ),
    "no occurrence": make_attendance_row("DRESNP", "P9", "9", "12/01", occurrence=None),
    "no workplace": make_attendance_row(None, "P10", "10", "10/01"),
}


def make_finding(
    section, region, municipality, unit, employee_id, contract, day, leave_type=None
):
    location = (
        section,
        "school" if municipality else "admin",
        region,
        municipality,
        unit,
    )
    return (
        *location,
        f"P{employee_id}",
        employee_id,
        contract,
        UNEXCUSED_ABSENCE,
        date(2024, 1, day),
        "04:00",
        leave_type,
    )


EXPECTED_REPORT = [
    make_finding(
        "ESCOLA SINOP", "DRE SINOP", "Alfa", "101 - EE A-B", 1, 1, 5, "LICENÇA PRÊMIO"
    ),
    make_finding("ESCOLA SINOP", "DRE SINOP", "Alfa", "101 - EE A-B", 1, 2, 8),
    make_finding(
        "ESCOLA SINOP", "DRE SINOP", "Alfa", "101 - EE A-B", 1, 1, 25, "LICENÇA MÉDICA"
    ),
    make_finding("ESCOLA CACERES", "DRE CACERES", "Beta", "102 -  EE C", 2, 1, 10),
    make_finding("ESCOLA MATUPA", "DRE MATUPA", "Delta", "204 - EE E", 4, 1, 10),
    make_finding(
        "DRE METROPOLITANA", "DRE METROPOLITANA", None, "polo sinop / cuiabá", 5, 1, 10
    ),
    make_finding("ORGAO CENTRAL", "ORGAO CENTRAL", None, "NUCLEO JUÍNA", 6, 1, 10),
    make_finding("ORGAO CENTRAL", "ORGAO CENTRAL", None, "101-EE A", 7, 1, 10),
]


@pytest.fixture
def example(spark):
    def create_df(name, rows):
        return spark.createDataFrame(made_up.table(name, rows))

    def number_and_reverse(rows):
        return [(line_no, *row) for line_no, row in enumerate(rows)][::-1]

    return Inputs(
        spark,
        attendance=create_df("attendance", list(OCCURRENCES.values())),
        ledger=create_df("ledger", number_and_reverse(ENTRIES)),
        leaves=create_df("leaves", number_and_reverse(LEAVE_PERIODS)),
        placement=create_df("placement", number_and_reverse(WORKPLACES)),
    )


def list_section_partitions(output_dir):
    return sorted(path.name for path in Path(output_dir, "report").rglob("section=*"))


def test_audit_writes_expected_report_and_rejects(spark, example, output):
    result = run_audit(example, PERIOD, output)
    assert result.rows.columns == REPORT_COLUMNS
    assert_same_rows(result.rows, EXPECTED_REPORT)
    assert (len(result.regions), result.findings, result.annotated) == (5, 8, 2)
    assert result.sections == sorted({row[0] for row in EXPECTED_REPORT})
    assert list_section_partitions(output) == [
        f"section={name}" for name in result.sections
    ]
    assert_same_rows(
        Table(spark, f"{output}/rejects").read().select("reason", *ATTENDANCE.columns),
        [
            ("no_region", *OCCURRENCES["municipal school"]),
            ("null_unit", *OCCURRENCES["no workplace"]),
        ],
    )


def test_rejects_keep_their_original_columns(example, output):
    rejects_df = run_rejects(example, PERIOD, output).filter("reason = 'bad_date'")
    assert_same_rows(
        rejects_df.select(*ATTENDANCE.columns), [OCCURRENCES["impossible day"]]
    )


def test_extra_input_columns_are_ignored_in_report_and_preserved_in_rejects(
    spark, example, output
):
    def with_extra_columns(name):
        return example.table(name).selectExpr(
            "*", "1 AS region", "2 AS status", "3 AS `a.b c`"
        )

    inputs = example.replacing(
        attendance=with_extra_columns("attendance"), leaves=with_extra_columns("leaves")
    )
    assert_same_rows(run_audit(inputs, PERIOD, output).rows, EXPECTED_REPORT)
    assert Table(spark, f"{output}/rejects").read().first()[-3:] == (1, 2, 3)


def test_rerun_removes_stale_section_partitions(spark, example, output):
    run_audit(example, PERIOD, output)
    run_audit(example, Period(date(2024, 1, 5), date(2024, 1, 5)), output)
    assert_same_rows(open_report(spark, output).read(), EXPECTED_REPORT[:1])
    assert_same_rows(
        spark.read.parquet(f"{output}/report").select(REPORT_COLUMNS),
        EXPECTED_REPORT[:1],
    )
    assert list_section_partitions(output) == ["section=ESCOLA SINOP"]


def test_reconcile_then_annotate_matches_audit_and_annotate_is_idempotent(
    example, output
):
    assert_same_rows(
        run_reconcile(example, PERIOD, output).rows,
        [row[:-1] for row in EXPECTED_REPORT],
    )
    for _ in range(2):
        result = run_annotate(example, output)
        assert result.rows.columns == REPORT_COLUMNS
        assert_same_rows(result.rows, EXPECTED_REPORT)


def test_failed_annotation_preserves_existing_report(spark, example, output):
    run_reconcile(example, PERIOD, output)
    failing_leaves_df = example.table("leaves").selectExpr(
        "* EXCEPT (tipo)", "string(raise_error(tipo)) AS tipo"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_annotate(example.replacing(leaves=failing_leaves_df), output)
    assert_same_rows(
        open_report(spark, output).read(), [row[:-1] for row in EXPECTED_REPORT]
    )
    assert_same_rows(run_annotate(example, output).rows, EXPECTED_REPORT)


def test_missing_inputs_and_columns_raise_input_error(spark, example, tmp_path, output):
    with pytest.raises(InputError, match="leaves"):
        run_audit(
            example.replacing(leaves=str(tmp_path / "nowhere.parquet")), PERIOD, output
        )
    with pytest.raises(InputError, match="ledger lacks the required columns dtini"):
        run_audit(
            example.replacing(ledger=example.table("ledger").drop("dtini")),
            PERIOD,
            output,
        )
    with pytest.raises(InputError, match="no location was given for attendance"):
        run_reconcile(Inputs(spark), PERIOD, output)
    with pytest.raises(InputError, match="nothing is stored"):
        run_annotate(example, output)
    assert not Path(output).exists()


@pytest.mark.parametrize("count", [1, 250])
def test_incomplete_region_rule_raises_input_error(spark, example, count):
    rules = [
        *((n, f"TOWN {n}", "DRE A") for n in range(1, count)),
        (count, "SINOP", None),
    ]
    rules = spark.createDataFrame(made_up.table("region_rules", rules))
    with pytest.raises(InputError, match="keyword rule"):
        reconcile(example.replacing(region_rules=rules), PERIOD)


def test_very_long_strings_are_processed_without_truncation(spark, example, output):
    office = "x " * 200_000 + "sinop"
    occurrence = "y" * 1_000_000 + UNEXCUSED_ABSENCE
    row = make_attendance_row(
        f"\t{office}", "P1", "0" * 100_000 + "1", "25/01", occurrence=occurrence
    )
    attendance_df = spark.createDataFrame(made_up.table("attendance", [row]))
    report_df = run_audit(
        example.replacing(attendance=attendance_df), PERIOD, output
    ).rows
    assert_same_rows(
        report_df.select("region", "unit", "occurrence", "leave_type"),
        [("DRE SINOP", office, occurrence, "LICENÇA MÉDICA")],
    )


def test_audit_invariants_hold_on_dirty_data(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    baseline = to_multiset(audit(inputs, SCHOOL_YEAR))
    attendance_df = inputs.table("attendance")
    ledger_df = inputs.table("ledger")
    duplicated_inputs = inputs.replacing(
        attendance=attendance_df.union(attendance_df).repartition(5)
    )
    assert to_multiset(audit(duplicated_inputs, SCHOOL_YEAR)) == baseline
    partial_ledger_inputs = inputs.replacing(
        ledger=ledger_df.filter("line_no < 250000")
    )
    assert to_multiset(audit(partial_ledger_inputs, SCHOOL_YEAR)) > baseline
    assert reconcile(inputs, SCHOOL_YEAR).count() == baseline.total()


@pytest.fixture
def exported_files(tmp_path):
    """Write the example as source exports (two workbooks, three CSVs) and return the CLI arguments."""
    rows = list(OCCURRENCES.values())
    reversed_headers = [" SALDO FALTANTE ", *ATTENDANCE.headers[-2::-1]]
    files = {
        "first.xlsx": made_up.workbook({"Dados": [ATTENDANCE.headers, *rows[::2]]}),
        "second.xlsx": made_up.workbook(
            {"Dados": [reversed_headers, *(r[::-1] for r in rows[1::2])]}
        ),
        "ledger.csv": made_up.csv_file(
            [LEDGER.headers, *ENTRIES], encoding="utf-8-sig"
        ),
        "relação de lotação.csv": made_up.csv_file([PLACEMENT.headers, *WORKPLACES]),
        "leaves.csv": made_up.csv_file(
            [LEAVES.headers, *LEAVE_PERIODS], ",", "iso-8859-1", "\r\n"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    first_path, second_path, ledger_path, placement_path, leaves_path = (
        str(tmp_path / name) for name in files
    )
    csv_args = [
        "--ledger",
        ledger_path,
        "--placement",
        placement_path,
        "--leaves",
        leaves_path,
    ]
    return ["--attendance", first_path, second_path, *csv_args]


def test_cli_audits_exported_files(spark, exported_files, output):
    period_args = ["--start", "05/01/2024", "--end", "25/01/2024"]
    export_args = [
        "--export",
        "csv",
        "workbooks",
        "--dialect",
        "ledger",
        ";",
        "utf-8",
        "single-line",
    ]
    assert (
        cli.main(
            ["audit", *exported_files, *period_args, "--output", output, *export_args]
        )
        == 0
    )
    assert_same_rows(open_report(spark, output).read(), EXPECTED_REPORT)
    assert len(list(Path(output).glob("workbooks/region=*/*.xlsx"))) == 5
    assert len(list(Path(output).glob("csv/section=*"))) == 5


def test_audit_does_not_checkpoint_csv_ledger(example, exported_files, executed):
    inputs = example.replacing(
        ledger=exported_files[exported_files.index("--ledger") + 1]
    )
    plan, *_ = executed(
        lambda: assert_same_rows(audit(inputs, PERIOD), EXPECTED_REPORT)
    )
    assert "Scan csv" in plan and "line_no" not in inputs.unordered_postings.columns


def test_review_annotates_workbooks_exported_from_reconcile(example, output):
    export = export_for_offices(reconcile(example, PERIOD), output)
    sheets_df = run_review(example.replacing(review_books=export.path), output)
    assert_same_rows(
        sheets_df.filter("row_no > 1").select(
            "sheet_name", *CONTRACT_DAY_KEY, "leave_type"
        ),
        [(row[0], row[6], row[7], row[9], row[11]) for row in EXPECTED_REPORT],
    )
    headers = dict(
        sheets_df.filter("row_no = 1").select("sheet_name", "cells").collect()
    )
    absence_headers = [
        "NOME",
        "MATRICULA",
        "VINCULO",
        "MF",
        "DataFrequencia",
        "SALDOFALTANTE",
        "Licença",
    ]
    assert headers["ESCOLA SINOP"] == [
        "DRE",
        "Municipio",
        "UNIDADE ESCOLAR",
        *absence_headers,
    ]
    assert headers["ORGAO CENTRAL"] == ["DRE", "Municipio", "SETOR", *absence_headers]


@pytest.mark.parametrize(
    ("period", "complaint"),
    [
        (["--start", "2024-01-05", "--end", "25/01/2024"], "dd/MM/yyyy"),
        (["--start", "26/01/2024", "--end", "25/01/2024"], "after its end"),
        ([], "needs a period"),
    ],
)
def test_cli_rejects_invalid_periods(
    spark, tiny_dir, output, capsys, period, complaint
):
    assert cli.main(["reconcile", "--data", tiny_dir, "--output", output, *period]) == 1
    assert complaint in capsys.readouterr().err


YEAR_ARGS = ["--start", "05/01/2024", "--end", "20/12/2024"]


@pytest.mark.parametrize(
    ("commands", "table"),
    [
        (
            [["reconcile", *YEAR_ARGS], ["annotate"], ["refresh"], ["export", "csv"]],
            "report",
        ),
        ([["audit-files", *YEAR_ARGS]], "report"),
        ([["rejects", *YEAR_ARGS]], "quarantine"),
        ([["requests"]], "finished"),
        ([["review"]], "sheets"),
        ([["check", "ledger_files"]], "ledger_files/checks"),
        ([["ingest", "leave_files"]], "leave_files/rows"),
        ([["store-attendance"]], "attendance"),
        ([["merge-delivery", "june"]], "posted_absences"),
        ([["update-cases", "june", *YEAR_ARGS]], "cases"),
        ([["stream", "totals"]], "region_days"),
        ([["stream", "live-audit", *YEAR_ARGS]], "unposted_days"),
        ([["query", "section_index", *YEAR_ARGS]], "section_index"),
    ],
    ids=lambda value: value if isinstance(value, str) else value[0][0],
)
def test_cli_commands_write_their_output_tables(
    spark, messy_dir, output, commands, table
):
    for command in commands:
        assert cli.main([*command, "--data", messy_dir, "--output", output]) == 0
    assert not spark.read.parquet(f"{output}/{table}").isEmpty()


def test_cli_list_prints_description_for_each_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("absence_audit ") for line in lines)
    assert all(line.endswith(".") for line in lines)
