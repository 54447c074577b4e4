"""Independent brute-force reference implementations for testing logic that SQL cannot express."""

from __future__ import annotations

import csv
import html
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, timedelta
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from musterbook.sources.layouts import ATTENDANCE, LEAVES, LEDGER

HEADERS = {
    "attendance_books": ATTENDANCE.headers,
    "ledger_files": LEDGER.headers,
    "leave_files": LEAVES.headers,
}


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_sheets(content: bytes) -> list[tuple[str, dict[int, dict[int, str]]]] | None:
    """Return each sheet's name and non-empty cells by row and column, or None if unreadable."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    shared_strings = re.findall("(?s)<si>.*?</si>", parts.get("sharedStrings.xml", ""))
    format_ids = re.findall(
        r'<xf numFmtId="(\d+)"', parts["styles.xml"].partition("<cellXfs")[2]
    )
    sheets = []
    for name, rel_id in re.findall(
        '<sheet name="(.*?)" .*?r:id="(.*?)"', parts["workbook.xml"]
    ):
        target_pattern = f'Id="{rel_id}"[^>]*Target="worksheets/(.*?)"'
        part_name = re.search(target_pattern, parts["workbook.xml.rels"])[1]
        rows = {}
        cells = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[part_name]
        )
        for letters, row_no, attributes, body in cells:
            text = extract_text(body)
            style = re.search(r's="(\d+)"', attributes)
            if 't="s"' in attributes:
                text = extract_text(shared_strings[int(text)])
            elif (
                style
                and format_ids[int(style[1])] in ("14", "164")
                and "t=" not in attributes
            ):
                text = str(date(1899, 12, 30) + timedelta(int(float(text))))
            if text:
                rows.setdefault(int(row_no), {})[
                    26 * len(letters) + ord(letters[-1]) - 91
                ] = text
        sheets.append((html.unescape(name), rows))
    return sheets


@dataclass
class Delivery:
    """Expected parse result for one delivered file."""

    file_id: int
    content: bytes
    status: str = "unreadable"
    missing: str | None = None
    record_count: int | None = None
    overlong: list[int] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)

    def check_header(
        self, header: list[str], required: tuple[str, ...], record_count: int
    ) -> None:
        columns = [name for name in header if name]
        if len(set(columns)) < len(columns):
            self.status = "header_clash"
            return
        self.missing = ",".join(sorted(set(required) - set(columns))) or None
        self.status, self.record_count = (
            "missing_columns" if self.missing else "ok"
        ), record_count


def parse_deliveries(data_dir: str, table_name: str) -> list[Delivery]:
    files = [
        Delivery(row["file_id"], row["content"])
        for row in read_table(data_dir, table_name)
    ]
    for file in files:
        if table_name == "attendance_books":
            _parse_workbook(file)
        elif file.content:
            _parse_csv(file, HEADERS[table_name], detect=table_name == "leave_files")
    return files


def _parse_workbook(file: Delivery) -> None:
    if (sheets := parse_sheets(file.content)) is None:
        return
    rows = sheets[0][1]
    header = {i: name.strip().replace(" ", "_") for i, name in rows.pop(1, {}).items()}
    header = {
        i: re.sub("^SALDO_FALTANTE$", "SALDOFALTANTE", name)
        for i, name in header.items()
    }
    file.check_header(list(header.values()), ATTENDANCE.headers, len(rows))
    if file.status != "header_clash":
        for row_no, cells in rows.items():
            by_name = {header.get(i): text for i, text in cells.items()}
            file.rows.append(
                (file.file_id, row_no, *map(by_name.get, ATTENDANCE.headers))
            )


def _parse_csv(file: Delivery, required: tuple[str, ...], detect: bool) -> None:
    try:
        text, encoding = file.content.decode("utf-8-sig"), "UTF-8"
    except UnicodeDecodeError:
        text, encoding = file.content.decode("iso-8859-1"), "ISO-8859-1"
    delimiter_names = {";": "semicolon", ",": "comma", "\t": "tab"}
    delimiter = max(delimiter_names, key=text.split("\n")[0].count) if detect else ";"
    lines = [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if line
    ]
    header = [name.strip() for name in (lines or [[]])[0]]
    records = lines[1:]
    file.check_header(header, required, len(records))
    for record_no, record in enumerate(records if file.status == "ok" else [], start=1):
        if len(record) > len(header):
            file.overlong.append(record_no)
            continue
        by_name = {name: value or None for name, value in zip(header, record)}
        dialect = (encoding, delimiter_names[delimiter]) if detect else ()
        file.rows.append(
            (file.file_id, record_no, *dialect, *map(by_name.get, required))
        )


def reference_label_propagation(memberships, labels):
    """Propagate labels by majority vote; return each newly labelled node, label and iteration."""
    members = defaultdict(set)
    for node, group in memberships:
        members[group].add(node)
    neighbours = defaultdict(set)
    for node, group in memberships:
        neighbours[node] |= members[group]
    labels, assignments = dict(labels), []
    for iteration in range(1, len(neighbours) + 1):
        new_labels = {}
        for node in neighbours.keys() - labels.keys():
            if votes := Counter(
                labels[other] for other in neighbours[node] if other in labels
            ):
                new_labels[node] = min(votes, key=lambda label: (-votes[label], label))
        if not new_labels:
            break
        labels.update(new_labels)
        assignments += [(node, label, iteration) for node, label in new_labels.items()]
    return assignments
