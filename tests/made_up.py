"""Builders for test inputs. All names, numbers and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.conventions import FULL_DAY_POSTING, PART_DAY_POSTING
from musterbook.inputs import FILE_INPUTS
from musterbook.sources.layouts import ATTENDANCE, LEAVES, LEDGER, PLACEMENT

UNEXCUSED_ABSENCE = "FALTA INJUSTIFICADA"
LOADED_AT = datetime(2024, 6, 1)

COLUMNS = {
    "attendance": [*ATTENDANCE.columns, "export_name", "loaded_at"],
    "ledger": [*LEDGER.required, "loaded_at"],
    "leaves": [*LEAVES.required, "loaded_at"],
    "placement": PLACEMENT.required,
    "region_rules": ["rule_no", "keyword", "dre"],
    "audit_requests": ["request_id", "data_inicial", "data_final"],
    **dict.fromkeys(FILE_INPUTS, ["file_id", "file_name", "loaded_at", "content"]),
}
_TYPES = {
    **dict.fromkeys(["line_no", "rule_no", "request_id", "file_id"], pa.int64()),
    "loaded_at": pa.timestamp("us"),
    "content": pa.binary(),
}


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table for the named input, padding short rows with nulls."""
    schema = pa.schema(
        {column: _TYPES.get(column, pa.string()) for column in COLUMNS[name]}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, tables: dict[str, Sequence[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def deliveries(*contents: bytes) -> list[tuple]:
    """Build rows for a file input table, with file IDs starting at 1."""
    return [
        (file_id, "delivery", LOADED_AT - timedelta(hours=file_id), content)
        for file_id, content in enumerate(contents, start=1)
    ]


def csv_file(rows, delimiter=";", encoding="utf-8", line_terminator="\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_terminator).writerows(
        rows
    )
    return buffer.getvalue().encode(encoding, "replace")


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(
    sheets: dict[str, Sequence[Sequence] | str],
    use_shared_strings: bool = True,
    extra_xml: str = "",
) -> bytes:
    """Build an XLSX file from rows or raw sheet XML, numbering sheet parts in reverse tab order."""
    shared_strings: dict[str, int] = {}

    def render_text(value: str) -> str:
        return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'

    def render_cell(column: int, row_no: int, value) -> str:
        cell_ref = f'r="{"A" * (column // 26)}{chr(65 + column % 26)}{row_no}"'
        if isinstance(value, date):
            return f'<c {cell_ref} s="{1 + row_no % 2}"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c {cell_ref} s="3"><v>{value}</v></c>'
        if use_shared_strings:
            return f'<c {cell_ref} t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c {cell_ref} t="inlineStr"><is>{render_text(value)}</is></c>'

    def render_rows(rows) -> str:
        return "".join(
            f'<row r="{row_no}">{"".join(render_cell(n, row_no, v) for n, v in enumerate(row))}</row>'
            for row_no, row in enumerate(rows, start=1)
        )

    parts, sheets_xml = {}, ""
    rel_targets = {"styles": "styles.xml", "sharedStrings": "/xl/sharedStrings.xml"}
    for position, (name, rows) in enumerate(sheets.items()):
        rel_targets[f"{position}/worksheet"] = path = (
            f"worksheets/sheet{len(sheets) - position}.xml"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{position + 1}" r:id="r{len(rel_targets)}"/>'
        body = rows if isinstance(rows, str) else render_rows(rows)
        parts[path] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{extra_xml}<sheets>{sheets_xml}</sheets></workbook>'
    )
    string_items = "".join(
        f"<si>{render_text(string)}</si>" for string in shared_strings
    )
    parts["sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{string_items}</sst>"
    parts["styles.xml"] = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
        </cellXfs></styleSheet>"""
    relationships = "".join(
        f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type.rpartition("/")[2]}" Target="{path}"/>'
        for rel_id, (rel_type, path) in enumerate(rel_targets.items(), start=1)
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, part in parts.items():
            archive.writestr(f"xl/{path}", part)
    return buffer.getvalue()


class _DirtyDataGenerator:
    """Sample values from small pools to produce key collisions and combinations of edge cases."""

    REGIONS = [
        "DRE NORTE",
        "DRE PADRE SÃO JOÃO",
        "ORGAO CENTRAL",
        "DRE VALE DO RIO MUITO COMPRIDO/MARGEM A",
        "DRE VALE DO RIO MUITO COMPRIDO/MARGEM B",
        "A/B: 100% [x]? ",
        "007",
        "",
        None,
    ]
    OFFICES = [
        "SEDE",
        " polo norte ",
        "\tPOLO SUL / NORTE\xa0",
        "núcleo são joão",
        "NÚCLEO SAO JOÃO",
        "NUCLEO SÃO JOÃO",
        "CONSULTORIA",
        "POLO D'OESTE ${x}",
        " 101-EE ALFA",
        'POLO "A";\r\nB <&>',
        "٣-EE",
        " ",
        "",
        None,
    ]
    SCHOOLS = [
        "EE ALFA",
        " EE BETA-II",
        "EE PROF. GAMA DELTA",
        "EE PROF. GAMA DELTAS",
        "ee alfa",
        "",
    ]
    NAMES = [
        "ANA LIMA",
        "Ana  Líma",
        "ANA LINA",
        "BETO ROCHA",
        "CAIO\xa0REIS ",
        " ",
        "",
        None,
    ]
    OCCURRENCES = [UNEXCUSED_ABSENCE] * 6 + [
        "SAÍDA INJUSTIFICADA",
        "falta injustificada",
        "ABONO",
        "",
        None,
    ]
    DURATIONS = [
        "04:00",
        "04:00",
        "8:00",
        " 00:30:59 ",
        "1:30",
        "4h",
        "-04:00",
        "0:60",
        "",
        None,
    ]
    ENTRIES = (
        [FULL_DAY_POSTING] * 3 + [PART_DAY_POSTING] * 2 + [FULL_DAY_POSTING + " ", None]
    )
    AMOUNTS = [
        "1",
        "1",
        "2",
        "3.9",
        "30",
        "90.0",
        "240",
        "1e12",
        "-0",
        "0",
        "1,5",
        "",
        None,
    ]
    LEAVE_TYPES = ["FÉRIAS", "SAÚDE", "all", "no type", 'OUTROS; "x",\ny', "", None]
    BAD_DAYS = [
        "31/02/2024",
        "05/01/24",
        "01/13/2024",
        "5/1/2024 25:00",
        "sem data",
        " ",
        "",
        None,
    ]
    WEEKS = [date(2024, 1, 1), date(2024, 2, 24), date(2024, 9, 25), date(2024, 12, 14)]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def number(self, value: int) -> str | None:
        variants = [
            f"00{value}",
            f"{value}.0",
            f" {value} ",
            f"{value}.9",
            f"{value}0e-1",
        ]
        return self.pick(
            [str(value)] * 14 + variants + [self.pick(["x", "1,5", "", None, "9" * 20])]
        )

    def contract(self) -> tuple:
        employee_id = self.pick([999999] * 5 + [2**53 + 1, -7, *range(1, 9)])
        return self.number(employee_id), self.number(self.pick([1, 1, 1, 2]))

    def day(self) -> date:
        day = self.pick(self.WEEKS) + timedelta(self.random.randrange(14))
        return day + timedelta(self.pick([0] * 40 + [-3653, 6574]))

    def written(self, day: date) -> str | None:
        variants = [
            f"{day.day}/{day.month}/{day.year}",
            f"{day:%d/%m/%Y} 8:30",
            f"{day} 00:00:00 ",
        ]
        return self.pick(
            [f"{day:%d/%m/%Y}"] * 12 + variants + [self.pick(self.BAD_DAYS)]
        )

    def arrival(self, day: date) -> datetime:
        timestamp = datetime(2024, day.month, min(day.day, 28), self.pick([0, 2, 2]))
        return timestamp + timedelta(self.pick([1, 1, 1, -9, 7, 30, 31, 36]))

    def workplace(self) -> str | None:
        if self.random.random() < 0.4:
            return self.pick(self.OFFICES)
        code = self.pick(
            [*map(str, range(100, 126)), "0101", "102.0 ", "12A", "9" * 20]
        )
        return code + self.pick([f"-{name}" for name in self.SCHOOLS] + [""])

    def attendance(self) -> tuple:
        day = self.day()
        return (
            self.workplace(),
            self.pick(self.NAMES),
            *self.contract(),
            self.pick(self.OCCURRENCES),
            self.written(day),
            self.pick(self.DURATIONS),
            self.pick(self.DURATIONS),
            self.pick("AB"),
            self.arrival(day),
        )

    def entry(self) -> tuple:
        day = self.day()
        values = self.pick(self.ENTRIES), *self.contract(), self.written(day)
        return *values, self.pick(self.AMOUNTS), self.arrival(day)

    def leave(self) -> tuple:
        start = self.day()
        end = self.written(
            start + timedelta(self.pick([0, 0, 1, 1, 2, 3, 5, 8, 70, -2]))
        )
        end = self.pick([end] * 30 + ["", None, "31/12/9999"])
        leave_type = self.pick(self.LEAVE_TYPES)
        return (
            *self.contract(),
            leave_type,
            self.written(start),
            end,
            self.arrival(start),
        )

    def workplace_row(self) -> tuple:
        return (
            self.pick(
                ["ESCOLA"] * 4 + ["PREFEITURA MUNICIPAL", "Prefeitura Municipal", None]
            ),
            self.pick(self.REGIONS),
            self.pick(["Alfa", "Beta", "", None]),
            self.pick([*self.SCHOOLS, None]),
            self.number(self.random.randrange(100, 120)),
            self.number(self.random.randrange(110, 200)),
        )

    def numbered(self, make_row, count: int) -> list[tuple]:
        return [
            (line_no, *make_row())
            for line_no in self.random.sample(range(500_000), count)
        ]

    def sheet(self, headers: Sequence[str], make_row, count: int) -> list[list]:
        """Generate rows with a shuffled, padded header that may have missing or duplicate columns."""
        order = self.random.sample(range(len(headers)), len(headers))
        order = self.pick([order] * 6 + [order[1:], order[2:], [*order, order[0]]])
        rows = [
            [self.pick(["{}", " {}\xa0"]).format(headers[n]) for n in order]
            + ["", "", "obs"]
        ]
        for _ in range(count):
            values = make_row()
            row = [values[n] for n in order]
            rows.append(
                self.pick([row] * 12 + [[], row[:-1], [""] * len(row), [*row, *"wxyz"]])
            )
        return rows

    def with_damage(self, contents: list[bytes]) -> list[tuple]:
        return deliveries(*contents, b"", contents[0], b"", contents[0])


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables of dirty data, skewed so a third of the rows share one employee ID."""
    generator = _DirtyDataGenerator(seed)

    def make_mixed_type_attendance_row() -> tuple:
        row = list(generator.attendance())
        row[2], row[5] = generator.pick([row[2], 3]), generator.pick(
            [row[5], generator.day()]
        )
        return tuple(row)

    def make_attendance_workbook() -> bytes:
        headers = [
            *ATTENDANCE.headers[:-1],
            generator.pick(["SALDOFALTANTE", "SALDO FALTANTE"]),
        ]
        rows = generator.sheet(
            headers, make_mixed_type_attendance_row, generator.pick([0, 30, 30, 60])
        )
        return workbook(
            {"Dados": rows, "Rascunho": [["SETOR"], ["x"]]},
            generator.pick([True, False]),
        )

    def make_review_workbook() -> bytes:
        date_header = generator.pick(["DataFrequencia", "Freq. (data)", "Dia"])
        headers = [
            "SETOR",
            "Licença",
            "Matricula",
            "VINCULO",
            "MF",
            date_header,
            "LICENÇA",
            "Data Freq 2",
        ]
        sheets = {
            f"Aba {n}": generator.sheet(headers, make_mixed_type_attendance_row, 12)
            for n in range(3)
        }
        return workbook(
            {**sheets, "Vazia": [], "Só títulos": [headers], "Notas": [[], ["ligar"]]}
        )

    def make_ledger_csv() -> bytes:
        rows = generator.sheet(
            LEDGER.headers, generator.entry, generator.pick([0, 15, 15])
        )
        return csv_file(
            rows,
            ";",
            generator.pick(["utf-8", "utf-8-sig"]),
            generator.pick(["\n", "\r\n"]),
        )

    def make_leave_csv() -> bytes:
        rows = generator.sheet(LEAVES.headers, generator.leave, 8)
        encoding = generator.pick(["utf-8", "utf-8-sig", "iso-8859-1"])
        return csv_file(
            rows, generator.pick(";,\t"), encoding, generator.pick(["\n", "\r\n"])
        )

    keywords = ["NORTE", "SUL", "SÃO JOÃO", "D'OESTE ${X}", "XYZ", "NORTE"]
    periods = [
        ("05/01/2024", "20/12/2024"),
        ("1/1/2024", "9/1/2024"),
        ("1/1/2024", "9/1/2024"),
        ("29/02/2024", "29/02/2024"),
        ("01/01/2000", "31/12/9999"),
        ("01/06/2019", "30/06/2019"),
        ("02/03/2024", "01/03/2024"),
        ("01/02/2024", "30/02/2024"),
        (" 01/02/2024", "2024-03-01"),
        (None, "01/03/2024 08:00"),
    ]
    attendance = [generator.attendance() for _ in range(1_400)]
    return {
        "attendance": attendance + attendance[:100],
        "ledger": generator.numbered(generator.entry, 500),
        "leaves": generator.numbered(generator.leave, 120),
        "placement": generator.numbered(generator.workplace_row, 30),
        "region_rules": [
            (9 - n, keyword, generator.REGIONS[n]) for n, keyword in enumerate(keywords)
        ],
        "audit_requests": [
            (request_id, *period) for request_id, period in enumerate(periods)
        ],
        "attendance_books": generator.with_damage(
            [
                *(make_attendance_workbook() for _ in range(14)),
                make_attendance_workbook()[:-30],
            ]
        ),
        "review_books": generator.with_damage(
            [*(make_review_workbook() for _ in range(6)), b"not a workbook"]
        ),
        "ledger_files": generator.with_damage([make_ledger_csv() for _ in range(14)]),
        "leave_files": generator.with_damage(
            [*(make_leave_csv() for _ in range(14)), b"\xef\xbb\xbf"]
        ),
    }
