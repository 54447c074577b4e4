"""Parse the bytes of one XLSX workbook into cell strings. Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

# Exceptions raised when reading a truncated, corrupt, encrypted or non-XLSX file.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

Rows = Iterator[tuple[int, list[str | None]]]

_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CHARACTER_ESCAPE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_sheets(content: bytes) -> Iterator[tuple[str, Rows]]:
    """Yield each sheet's name and non-blank ``(row_no, cells)`` rows, in tab order."""
    archive = ZipFile(io.BytesIO(content))
    if corrupt_member := archive.testzip():
        raise BadZipFile(f"{corrupt_member} fails its checksum")
    paths_by_id, paths_by_type = {}, {}
    for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        paths_by_id[rel.attrib["Id"]] = paths_by_type[
            posixpath.basename(rel.attrib["Type"])
        ] = path

    def read_optional_part(part_type: str) -> Element:
        return (
            fromstring(archive.read(paths_by_type[part_type]))
            if part_type in paths_by_type
            else Element(part_type)
        )

    workbook = fromstring(archive.read("xl/workbook.xml"))
    shared_strings = [
        _extract_text(item) for item in read_optional_part("sharedStrings")
    ]
    date_styles = _find_date_styles(read_optional_part("styles"))
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        rel = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        yield sheet.attrib["name"], _rows(
            archive.open(paths_by_id[rel]), shared_strings, date_styles, date1904
        )


def _iter_row_elements(sheet_file: io.IOBase) -> Iterator[Element]:
    """Yield a sheet's ``<row>`` elements incrementally, keeping only a few in memory at a time."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := sheet_file.read(1 << 15):
        parser.feed(chunk)
        for sheet_data in document.iterfind("*/{*}sheetData"):
            # The last row may still be incomplete.
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _rows(
    sheet_file: io.IOBase,
    shared_strings: list[str],
    date_styles: set[str],
    date1904: bool,
) -> Rows:
    row_no, index_cache = 0, {}
    for row in _iter_row_elements(sheet_file):
        value_tag = row.tag.removesuffix("row") + "v"
        row_no = int(row.get("r", row_no + 1))
        col_index = -1
        values = {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in index_cache:
                index_cache[letters] = _column_index(letters)
            col_index = index_cache[letters] if letters else col_index + 1
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr" and len(cell):
                text = _extract_text(cell[-1])
            elif (text := cell.findtext(value_tag)) and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "n" and cell.get("s", "0") in date_styles:
                text = _serial_to_iso_date(text, date1904)
            if text:
                values[col_index] = text
        if values:
            yield row_no, list(map(values.get, range(max(values) + 1)))


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{0,3}", letters):
        raise ValueError(f"{letters} is not a column")
    return (
        sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _extract_text(element: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _CHARACTER_ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of cell styles whose number format includes a day or year."""
    custom_formats = {
        entry.get("numFmtId"): _FORMAT_LITERALS.sub("", entry.get("formatCode", ""))
        for entry in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        key for key in custom_formats if re.search("(?i)[dy]", custom_formats[key])
    }
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index) for index, key in enumerate(format_ids) if key in date_format_ids
    }


def _serial_to_iso_date(serial: str, date1904: bool) -> str:
    """Convert an Excel date serial to an ISO date, or return it unchanged if it is invalid."""
    try:
        days = int(float(serial))
        # The 1900 date system treats 1900 as a leap year, shifting serials after February by one.
        epoch = (
            date(1904, 1, 1) if date1904 else date(1899, 12, 30 if days > 59 else 31)
        )
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial
