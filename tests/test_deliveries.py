"""Tests that workbook and CSV ingestion exactly matches the single-file reference parsers."""

from collections import defaultdict
from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pytest

from musterbook.crosscheck import to_equivalent_sql
from musterbook.inputs import Inputs
from musterbook.jobs import ingest, review
from musterbook.jobs.audit import absence_audit
from musterbook.sinks.tables import Table
from musterbook.sinks.xlsx import DATE_STYLE
from musterbook.sources.layouts import ATTENDANCE
from musterbook.sources.xlsx import read_sheets
from musterbook.streaming.intake import stream_workbook_intake
from tests import made_up
from tests.brute_force import parse_deliveries, read_table, parse_sheets
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_rows(data_dir, kind):
    return sorted(
        (row for file in parse_deliveries(data_dir, kind) for row in file.rows),
        key=lambda r: r[:2],
    )


@pytest.mark.parametrize("kind", ingest.READERS)
def test_ingested_rows_match_reference(spark, data_dir, kind):
    query = getattr(ingest, f"ingest_{kind}")
    assert_same_rows(query(spark, data_dir), expected_rows(data_dir, kind))


@pytest.mark.parametrize("kind", ingest.READERS)
def test_quarantines_rejected_files_and_records(spark, messy_dir, output, kind):
    ingest.ingest(Inputs(spark, messy_dir), kind, output)
    accepted = {"ok", "missing_columns"} if kind == "attendance_books" else {"ok"}
    files = parse_deliveries(messy_dir, kind)
    expected = [
        (f.file_id, None, f.status, f.content)
        for f in files
        if f.status not in accepted
    ]
    expected += [
        (f.file_id, n, "too_many_fields", None) for f in files for n in f.overlong
    ]
    quarantine_df = Table(spark, f"{output}/{kind}/quarantine").read()
    content_expr = "IF(record_no IS NULL, content, NULL)"
    assert_same_rows(
        quarantine_df.selectExpr("file_id", "record_no", "reason", content_expr),
        expected,
    )


@pytest.mark.parametrize("kind", ingest.READERS)
def test_folder_ingestion_matches_table_ingestion(
    spark, messy_dir, tmp_path, output, kind
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    files = parse_deliveries(messy_dir, kind)
    for file in files:
        (folder / f"relação+{file.file_id:03d} (100%).dat").write_bytes(file.content)
    ingested_df = ingest.ingest(Inputs(spark, **{kind: str(folder)}), kind, output)
    assert_same_rows(ingested_df, expected_rows(messy_dir, kind))
    unreadable_df = (
        Table(spark, f"{output}/{kind}/quarantine")
        .read()
        .filter("reason = 'unreadable'")
    )
    assert_same_rows(
        unreadable_df.select("file_name"),
        [
            (f"relação+{f.file_id:03d} (100%).dat",)
            for f in files
            if f.status == "unreadable"
        ],
    )


def test_check_input_files(spark, data_dir):
    expected = []
    for kind in ingest.READERS:
        files = parse_deliveries(data_dir, kind)
        for file in files:
            first_id = min(
                other.file_id for other in files if other.content == file.content
            )
            duplicate_of = None if first_id == file.file_id else first_id
            expected.append(
                (
                    kind,
                    file.file_id,
                    file.status,
                    file.missing,
                    file.record_count,
                    duplicate_of,
                )
            )
    assert_same_rows(ingest.check_input_files(spark, data_dir), expected)


def test_audit_from_files_matches_audit_of_parsed_records(spark, data_dir, tmp_path):
    tables = {
        "attendance": [row[2:] for row in expected_rows(data_dir, "attendance_books")],
        **{
            name: [
                (line_no, *row[-5:], made_up.LOADED_AT)
                for line_no, row in enumerate(expected_rows(data_dir, kind))
            ]
            for name, kind in (("ledger", "ledger_files"), ("leaves", "leave_files"))
        },
        **{
            name: [tuple(row.values()) for row in read_table(data_dir, name)]
            for name in ("placement", "region_rules")
        },
    }
    report_df = ingest.audit_from_files(spark, data_dir)
    assert report_df.filter("leave_type IS NOT NULL").count() > 0
    assert_matches_sql(
        report_df,
        to_equivalent_sql(absence_audit),
        made_up.write_tables(tmp_path, tables),
    )


def test_workbook_intake_log(spark, data_dir):
    load_times = {
        row["file_id"]: row["loaded_at"]
        for row in read_table(data_dir, "attendance_books")
    }
    files_by_content = defaultdict(list)
    for file in parse_deliveries(data_dir, "attendance_books"):
        files_by_content[file.content].append(file)
    occurrence_idx = 2 + ATTENDANCE.columns.index("mf")
    expected = [
        (
            min(file.file_id for file in files),
            len(files),
            min(load_times[file.file_id] for file in files),
            files[0].status in ("ok", "missing_columns"),
            len(files[0].rows),
            sum(
                "INJUSTIFICADA" in (row[occurrence_idx] or "") for row in files[0].rows
            ),
        )
        for files in files_by_content.values()
    ]
    assert_same_rows(stream_workbook_intake(spark, data_dir), expected)


def review_sheets(data_dir):
    """Yield each sheet's key, normalized headers, data rows and three key column indices."""
    for book in read_table(data_dir, "review_books"):
        for sheet_no, (name, rows) in enumerate(
            parse_sheets(book["content"]) or [], start=1
        ):
            headers = {
                idx: text.strip().upper()
                for idx, text in sorted(rows.pop(1, {}).items())
            }
            matchers = (
                "MATRICULA".__eq__,
                "VINCULO".__eq__,
                lambda h: "DATA" in h and "FREQ" in h,
            )
            key_indices = [
                next((i for i in headers if match(headers[i])), None)
                for match in matchers
            ]
            yield (book["file_id"], sheet_no, name), headers, rows, key_indices


def test_inspect_review_sheets(spark, data_dir):
    expected = []
    for (
        sheet_key,
        headers,
        rows,
        (employee_idx, contract_idx, date_idx),
    ) in review_sheets(data_dir):
        checks = {
            "empty": not rows,
            "no_keys": None in (employee_idx, contract_idx),
            "no_date": date_idx is None,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        column_count = sum(map(bool, headers.values()))
        expected.append(
            (*sheet_key, column_count, len(rows), headers.get(date_idx), status)
        )
    assert_same_rows(review.inspect_review_sheets(spark, data_dir), expected)


def test_annotate_review_books(spark, data_dir, tmp_path):
    row_metadata, attendance = [], []
    for (file_id, sheet_no, name), _, rows, key_indices in review_sheets(data_dir):
        for row_no, cells in rows.items():
            employee, contract, day = map(cells.get, key_indices)
            attendance.append(
                (None, str(len(row_metadata)), employee, contract, None, day)
            )
            row_metadata.append(((file_id, sheet_no, row_no, name), key_indices))
    leaves = [tuple(row.values()) for row in read_table(data_dir, "leaves")]
    tables_dir = made_up.write_tables(
        tmp_path, {"attendance": attendance, "leaves": leaves}
    )
    query = "SELECT nome::INT, employee_id, contract_id, absence_date, leave_type FROM judged"
    expected = []
    for row_idx, *keys, leave_type in sql_rows(query, tables_dir):
        source_location, key_indices = row_metadata[row_idx]
        keys = [None if idx is None else key for idx, key in zip(key_indices, keys)]
        is_checked = None not in key_indices
        expected.append(
            (*source_location, *keys, is_checked, leave_type if is_checked else None)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(review.annotate_review_books(spark, data_dir), expected)


def test_review_replaces_leave_columns_only_on_checked_sheets(spark, tmp_path, output):
    book = made_up.workbook(
        {
            "Faltas": [
                [" licença", "Matricula", "VINCULO", "Data Freq", "LICENÇA", "Obs"],
                ["ver", "7", "1", "10/10/2023", "?", None, "beyond the header"],
                ["ver", "7", "1", "11/10/2023"],
            ],
            "Notas": [["Licença"], ["ligar"]],
            "Vazia": [],
        }
    )
    tables = {
        "review_books": made_up.deliveries(book, book[:200]),
        "leaves": [(1, "7", "1", "FÉRIAS", "01/10/2023", "10/10/2023")],
    }
    sheets_df = review.run_review(
        Inputs(spark, made_up.write_tables(tmp_path, tables)), output
    )
    assert [(row.sheet_name, row.cells) for row in sorted(sheets_df.collect())] == [
        ("Faltas", ["Matricula", "VINCULO", "Data Freq", "Obs", "Licença"]),
        ("Faltas", ["7", "1", "10/10/2023", None, "FÉRIAS", "beyond the header"]),
        ("Faltas", ["7", "1", "11/10/2023", None, None]),
        ("Notas", ["Licença"]),
        ("Notas", ["ligar"]),
        ("Vazia", []),
    ]
    quarantine_df = Table(spark, f"{output}/review_books/quarantine").read()
    assert_same_rows(
        quarantine_df.select("file_id", "reason", "content"),
        [(2, "unreadable", book[:200])],
    )


def review_and_write(spark, folder, output, books, leaves=()):
    tables_dir = made_up.write_tables(folder, {"review_books": books, "leaves": leaves})
    return review.write_workbooks(
        review.run_review(Inputs(spark, tables_dir), output), output
    )


def read_output_sheets(path):
    return {name: dict(rows) for name, rows in read_sheets(path.read_bytes())}


VACATION_LEAVES = [(1, "7", "1", "FÉRIAS", "01/10/2023", "10/10/2023")]


def test_reviewed_workbooks_round_trip_without_data_loss(
    spark, tmp_path, output, caplog
):
    header = ["Matricula", "VINCULO", "Data Freq"]
    absences = [["007", 1, date(2023, 10, 10 + n % 2)] for n in range(12_000)]
    # The sheet is read in chunks, and only the last chunk has a row wider than the header.
    absences[-1] += [None, "far right"]
    notes = [
        [" _x005F_x0041_ ", None, "Licença"],
        [],
        [*map(str, range(40)), "<&>\r", 1.5, "-0"],
    ]
    book = made_up.workbook(
        {"z & notas": notes, "Faltas": [header, *absences], "Vazia": []}
    )
    with caplog.at_level("INFO", "musterbook"):
        books = made_up.deliveries(book, book[:200], book)
        cells_df = review_and_write(spark, tmp_path, output, books, VACATION_LEAVES)
    assert "2 workbooks, 12000 rows with a leave type" in caplog.text
    assert_same_rows(
        cells_df.filter("sheet_no = 3"), [(n, 3, 0, 0, "Vazia", None) for n in (1, 3)]
    )

    first_path, second_path = sorted(Path(output, "reviewed_books").glob("*.xlsx"))
    assert (first_path.name[:6], second_path.name[:6]) == ("000001", "000003")
    expected = {name: dict(rows) for name, rows in read_sheets(book)}
    for row in expected["Faltas"].values():
        row[0] = "7"
        row += [None, None, "FÉRIAS"] * (row[2] == "2023-10-10")
    expected["Faltas"][1] = ["MATRICULA", "VINCULO", "DATA FREQ", None, None, "Licença"]
    assert list(read_output_sheets(second_path).items()) == list(expected.items())


def test_review_normalizes_checked_sheets_and_is_idempotent(spark, tmp_path, output):
    header = [
        " licença",
        "Matricula\xa0",
        "VINCULO",
        "freq. data",
        "LICENÇA",
        "Data Freq",
        " ",
    ]
    book = made_up.workbook(
        {
            "Faltas": [
                header,
                ["ver", "7.0", " 01", "9/10/2023 8:00", "?", "9/10/2023"],
                [],
                [None, f"00{2**53 + 1}", "x", "31/02/2023"],
                ["only a reminder"],
            ],
            "Só cabeçalho": [["vinculo", "matricula", "datafreq", "Licença"]],
            "Sem vínculo": [
                ["matricula ", "DataFreq", "Licença"],
                ["007", "9/10/2023", "ver"],
            ],
        }
    )
    cells = review_and_write(
        spark, tmp_path, output, made_up.deliveries(book), VACATION_LEAVES
    ).collect()
    (path,) = Path(output, "reviewed_books").glob("*.xlsx")
    assert read_output_sheets(path) == {
        "Faltas": {
            1: ["MATRICULA", "VINCULO", "FREQ. DATA", "DATA FREQ", "Licença"],
            2: ["7", "1", "2023-10-09", "9/10/2023", "FÉRIAS"],
            4: [str(2**53 + 1), "0"],
            5: ["0", "0"],
        },
        "Só cabeçalho": {1: ["VINCULO", "MATRICULA", "DATAFREQ", "Licença"]},
        "Sem vínculo": {
            1: ["matricula ", "DataFreq", "Licença"],
            2: ["007", "9/10/2023", "ver"],
        },
    }
    with ZipFile(path) as archive:
        markup = archive.read("xl/worksheets/sheet1.xml").decode()
    assert f'<c r="C2" s="{DATE_STYLE}"><v>45208</v>' in markup and "<v>7</v>" in markup

    rerun_books = [(1, "renamed", made_up.LOADED_AT, path.read_bytes())]
    assert_same_rows(
        review_and_write(
            spark, tmp_path / "again", output, rerun_books, VACATION_LEAVES
        ),
        cells,
    )
    assert [p.name for p in path.parent.glob("*.xlsx")] == ["000001-renamed.xlsx"]


def test_export_review_books(spark, data_dir):
    annotated = {
        row[:3]: row for row in review.annotate_review_books(spark, data_dir).collect()
    }
    input_sheets = {
        b["file_id"]: parse_sheets(b["content"])
        for b in read_table(data_dir, "review_books")
    }
    expected = []
    for (file_id, sheet_no, name), headers, rows, key_indices in review_sheets(
        data_dir
    ):
        sheet = input_sheets[file_id][sheet_no - 1][1]
        if None not in key_indices:
            for row_no, cells in rows.items():
                values = annotated[file_id, sheet_no, row_no][4:7]
                cells.update(
                    zip(key_indices, ("" if v is None else str(v) for v in values))
                )
            dropped_indices = [
                idx for idx, header in headers.items() if header == "LICENÇA"
            ]
            sheet = {
                row_no: {
                    idx
                    - sum(dropped_idx < idx for dropped_idx in dropped_indices): text
                    for idx, text in cells.items()
                    if text and idx not in dropped_indices
                }
                for row_no, cells in {1: headers, **rows}.items()
            }
            last_idx = max(map(max, sheet.values()))
            for n, cells in sheet.items():
                cells[last_idx + 1] = (
                    annotated[file_id, sheet_no, n].leave_type if n > 1 else "Licença"
                )
        non_empty = [
            (n, idx + 1, text)
            for n, row in sheet.items()
            for idx, text in row.items()
            if text
        ]
        expected += [
            (file_id, sheet_no, *pos, name, text)
            for *pos, text in non_empty or [(0, 0, None)]
        ]
    assert_same_rows(review.export_review_books(spark, data_dir), expected)
