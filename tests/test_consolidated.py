"""Tests for the consolidated workbook export and its output files, using synthetic findings."""

import io
from datetime import date
from pathlib import Path
from xml.etree.ElementTree import fromstring
from zipfile import ZipFile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook import cli
from musterbook.errors import InputError
from musterbook.jobs.exports import export_consolidated
from musterbook.sinks.xlsx import Sheet, make_unique_sheet_names, write_workbook
from musterbook.sources.xlsx import read_sheets
from tests.brute_force import parse_sheets
from tests.compare import assert_same_rows, sql_rows
from tests.test_sinks import REPORT_SCHEMA, findings

SCHOOL_HEADERS = "DRE;MUNICIPIO;UNIDADE ESCOLAR;NOME;MATRICULA;VINCULO;MF;DATAFREQUENCIA;SALDOFALTANTE;Licença"


def report(spark, *groups):
    """Build a report DataFrame with ``count`` findings per (section, kind, region, count)."""
    rows = [
        (*group, None, "UNIT", "ANA", employee_id, 1, "X", date(2024, 1, 5), None, None)
        for *group, count in groups
        for employee_id in range(count)
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def count_findings_per_sheet(output):
    """Return a list of (sheet name, finding count) pairs for each output workbook."""
    paths = sorted(Path(output, "local_workbooks").glob("*.xlsx"))
    return [
        [(name, len(rows) - 1) for name, rows in parse_sheets(p.read_bytes())]
        for p in paths
    ]


def test_starts_new_workbook_only_at_max_findings(spark, configured, output):
    groups = [("DRE B", "admin", "DRE B", 3), ("ESCOLA B", "school", "DRE B", 23)]
    groups += [
        ("É", "admin", "É", 1),
        ("DRE A", "admin", "DRE A", 4),
        ("z", "school", "z", 2),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_consolidated(
            report(spark, *groups), output, max_findings=10
        )
    assert count_findings_per_sheet(output) == [
        [("DRE A", 4), ("ESCOLA B", 6)],
        [("ESCOLA B", 10)],
        [("ESCOLA B", 7), ("DRE B", 3)],
        [("z", 2), ("É", 1)],
    ]
    schools_df = exported_df.filter("sheet_name = 'ESCOLA B'")
    assert_same_rows(
        schools_df.select("workbook_no", "sheet_no", "headers", "employee_id"),
        [(1 + (n + 4) // 10, 1 + (n < 6), SCHOOL_HEADERS, n) for n in range(23)],
    )


def test_renames_sheets_with_duplicate_or_invalid_names(spark, output):
    groups = [
        ("", "admin", "", 1),
        ("'Q'", "admin", "'Q'", 2),
        ("A/B", "school", "A/B", 3),
    ]
    groups += [
        ("A/B", "admin", "A/B", 4),
        ("a?b", "admin", "a?b", 5),
        ("a_b (2)", "admin", "c", 6),
    ]
    assert export_consolidated(report(spark, *groups), output).count() == 21
    assert count_findings_per_sheet(output) == [
        [
            (" (2)", 1),
            ("Q (2)", 2),
            ("A_B", 3),
            ("A_B (3)", 4),
            ("a_b (4)", 5),
            ("a_b (2)", 6),
        ]
    ]


@given(
    st.lists(st.text("aA' (2)😀", max_size=31) | st.sampled_from(["History", "x" * 31]))
)
def test_sheet_names_are_valid_unique_and_preserved_when_possible(requested):
    def is_valid(name):
        has_valid_length = 0 < len(name.encode("utf-16-le")) <= 62
        return has_valid_length and name == name.strip("'") and name != "History"

    names = make_unique_sheet_names(requested)
    assert all(map(is_valid, names)) and len({name.lower() for name in names}) == len(
        requested
    )
    for idx, name in enumerate(requested):
        if is_valid(name) and name.lower() not in map(str.lower, requested[:idx]):
            assert names[idx] == name


def test_cells_round_trip_with_empty_strings_as_null(spark, output):
    empty_row, null_row = (
        ("S", "admin", "S", None, "U", text, 0, 0, "X", date(1, 1, 1), "7", text)
        for text in ("", None)
    )
    report_df = spark.createDataFrame([*findings(), empty_row, null_row], REPORT_SCHEMA)
    assert_same_rows(
        [row[4:] for row in export_consolidated(report_df, output).collect()],
        [row[2:] for row in (*findings(), null_row, null_row)],
    )


def test_applies_styles_and_column_widths_per_sheet(spark, output):
    rows = [
        (
            kind,
            kind,
            "R",
            None,
            unit,
            "ANA",
            employee_id,
            1,
            "X",
            date(2024, 1, 5),
            None,
            None,
        )
        for kind, unit, first_id in (
            ("school", "u" * 300, 2**53 + 1),
            ("admin", "u", 1),
        )
        for employee_id in (first_id, first_id + 1)
    ]
    export_consolidated(spark.createDataFrame(rows, REPORT_SCHEMA), output)
    with ZipFile(Path(output, "local_workbooks", "audit-00001.xlsx")) as archive:
        styles = fromstring(archive.read("xl/styles.xml"))
        sheets = [
            fromstring(archive.read(f"xl/worksheets/sheet{n}.xml")) for n in (1, 2)
        ]

    def get_cell_style(cell):
        style = styles.find("{*}cellXfs")[int(cell.get("s"))]
        fill = (
            styles.find("{*}fills")[int(style.get("fillId"))]
            .find("*/{*}fgColor")
            .get("rgb")
        )
        font = styles.find("{*}fonts")[int(style.get("fontId"))]
        bold_color = font.find("{*}b") is not None and font.find("{*}color").get("rgb")
        number_format = styles.find(
            f"*/{{*}}numFmt[@numFmtId='{style.get('numFmtId')}']"
        )
        return (
            fill[2:],
            bold_color,
            number_format is not None and number_format.get("formatCode"),
        )

    for sheet, (unit_length, employee_id_length) in zip(sheets, [(300, 16), (5, 9)]):
        pane = sheet.find(".//{*}pane")
        assert (pane.get("state"), pane.get("topLeftCell")) == ("frozen", "A2")
        lengths = [3, 9, unit_length, 4, employee_id_length, 7, 2, 14, 13, 7]
        widths = [float(column.get("width")) for column in sheet.find("{*}cols")]
        assert widths == pytest.approx(
            [min((length + 2) * 1.2, 255) for length in lengths]
        )
        header, *body = (
            [get_cell_style(cell) for cell in row] for row in sheet.find("{*}sheetData")
        )
        assert header == [("356854", "FFFFFFFF", False)] * 10
        assert body == [
            [(fill, False, idx == 7 and "DD/MM/YYYY") for idx in range(10)]
            for fill in ("FFFFFF", "BEEBDA")
        ]


def test_writes_complete_sheet_above_zip64_limit(monkeypatch):
    monkeypatch.setattr("zipfile.ZIP64_LIMIT", 10_000)
    buffer = io.BytesIO()
    markup = ["<row><c><v>1</v></c></row>"] * 1_000
    write_workbook(buffer, [Sheet("long", ["A"], [], markup, markup_bytes=30_000)])
    ((_, rows),) = read_sheets(buffer.getvalue())
    assert list(rows) == [(1, ["A"]), *((n + 2, ["1"]) for n in range(1_000))]


def test_rerun_removes_stale_workbooks(spark, output):
    export_consolidated(report(spark, ("A", "admin", "A", 5)), output, max_findings=2)
    assert (
        export_consolidated(report(spark, ("B", "admin", "B", 1)), output).count() == 1
    )
    assert count_findings_per_sheet(output) == [[("B", 1)]]
    assert (
        export_consolidated(report(spark), output).collect()
        == count_findings_per_sheet(output)
        == []
    )
    with pytest.raises(InputError, match="can hold"):
        export_consolidated(report(spark), output, max_findings=2**20)


def test_cli_option_limits_findings_per_workbook(spark, messy_dir, output):
    command = [
        "audit",
        "--data",
        messy_dir,
        "--start",
        "05/01/2024",
        "--end",
        "20/12/2024",
    ]
    options = [
        "--output",
        output,
        "--export",
        "local-workbooks",
        "--workbook-findings",
        "50",
    ]
    assert cli.main([*command, *options]) == 0
    *full_counts, last_count = (
        sum(n for _, n in book) for book in count_findings_per_sheet(output)
    )
    assert set(full_counts) == {50}
    assert [(sum(full_counts) + last_count,)] == sql_rows(
        "SELECT count(*) FROM report", messy_dir
    )
