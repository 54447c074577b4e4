"""Package pre-rendered row XML into a styled XLSX file. Runs inside Spark tasks."""

from __future__ import annotations

import itertools
import re
import zipfile
from collections.abc import Iterable, Sequence
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import escape, quoteattr

# Report palette: bold white headers on dark green, with alternating white and light green rows.
HEADER_FILL = "356854"
HEADER_TEXT = "FFFFFF"
PLAIN_FILL = "FFFFFF"
STRIPE_FILL = "BEEBDA"

DATE_FORMAT = "DD/MM/YYYY"

# Sheet name length is measured in UTF-16 code units. Spreadsheet applications reserve one name.
MAX_SHEET_NAME_LENGTH = 31
RESERVED_SHEET_NAME = "history"

# Indexes into the stylesheet below. Add 1 to VALUE_STYLE or DATE_STYLE for the striped variant.
HEADER_STYLE = 1
VALUE_STYLE = 2
DATE_STYLE = 4

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

_CONTENT_TYPES = f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
{{sheets}}</Types>"""
_SHEET_CONTENT_TYPE = f'<Override PartName="/xl/{{part}}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'

_PACKAGE_RELS = f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""

_WORKBOOK_RELS = f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="styles" Type="{_RELS_NS}/styles" Target="styles.xml"/>
{{sheets}}</Relationships>"""
_SHEET_REL = (
    f'<Relationship Id="rId{{number}}" Type="{_RELS_NS}/worksheet" Target="{{part}}"/>'
)

_WORKBOOK = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELS_NS}"><sheets>{{sheets}}</sheets></workbook>'
_SHEET_ELEMENT = '<sheet name={name} sheetId="{number}" r:id="rId{number}"/>'

_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="{DATE_FORMAT}"/></numFmts>
<fonts count="2">
<font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FF{HEADER_TEXT}"/><name val="Calibri"/></font>
</fonts>
<fills count="5">
<fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF{HEADER_FILL}"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF{PLAIN_FILL}"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF{STRIPE_FILL}"/></patternFill></fill>
</fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="6">
<xf numFmtId="0" fontId="0" fillId="0"/>
<xf numFmtId="0" fontId="1" fillId="2" applyFont="1" applyFill="1"/>
<xf numFmtId="1" fontId="0" fillId="3" applyNumberFormat="1" applyFill="1"/>
<xf numFmtId="1" fontId="0" fillId="4" applyNumberFormat="1" applyFill="1"/>
<xf numFmtId="164" fontId="0" fillId="3" applyNumberFormat="1" applyFill="1"/>
<xf numFmtId="164" fontId="0" fillId="4" applyNumberFormat="1" applyFill="1"/>
</cellXfs>
</styleSheet>"""

_FROZEN_HEADER = """<sheetViews><sheetView workbookViewId="0">
<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>
</sheetView></sheetViews>"""

# Characters that XML forbids or normalizes. XLSX escapes them as _xHHHH_.
_UNSAFE_XML_CHARS = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]")
# Matches a literal underscore that would be parsed as the start of an _xHHHH_ escape.
AMBIGUOUS_UNDERSCORE = "_(?=x[0-9A-Fa-f]{4})"


class Sheet(NamedTuple):
    """A worksheet with its header row in ``titles`` and remaining ``<row>`` elements in ``markup``.

    ``markup_bytes`` is a deliberately high size estimate. ZIP64 is enabled only for sheets that
    may need it, since not all spreadsheet applications support it.
    """

    name: str
    titles: Sequence[str | None]
    widths: Sequence[float]
    markup: Iterable[str]
    markup_bytes: float = 0


def column_letters(index: int) -> str:
    """Convert a zero-based column index to letters: A to Z, then AA and so on."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def make_unique_sheet_names(requested: Sequence[str]) -> list[str]:
    """Return valid sheet names that are unique ignoring case.

    ``requested`` must not contain forbidden characters. The first occurrence of a valid name is
    unchanged. Other names get a numeric suffix, such as ``NAME (2)``, that never collides with a
    name requested by a later sheet.
    """

    def fold_case(name: str) -> str:
        return name.upper().casefold()

    def truncate(name: str, max_units: int) -> str:
        return (
            name.encode("utf-16-le")[: 2 * max_units]
            .decode("utf-16-le", "ignore")
            .strip("'")
        )

    names = []
    used = {"", RESERVED_SHEET_NAME}
    reserved = set(map(fold_case, requested))
    for name in requested:
        if fold_case(name) in used or name != truncate(name, MAX_SHEET_NAME_LENGTH):
            suffixes = (f" ({number})" for number in itertools.count(2))
            candidates = (
                truncate(name, MAX_SHEET_NAME_LENGTH - len(s)) + s for s in suffixes
            )
            name = next(c for c in candidates if fold_case(c) not in used | reserved)
        used.add(fold_case(name))
        names.append(name)
    return names


def write_workbook(
    target: BinaryIO, sheets: Iterable[Sheet], mend_names: bool = False
) -> None:
    """Stream ``sheets`` into a workbook, freezing the header row of each.

    If ``mend_names`` is set, :func:`make_unique_sheet_names` fixes invalid or duplicate names.
    """
    names, parts = [], []
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for number, sheet in enumerate(sheets, start=1):
            names.append(sheet.name)
            parts.append(part := f"worksheets/sheet{number}.xml")
            chunks = itertools.chain(
                [_sheet_preamble(sheet)], sheet.markup, ["</sheetData></worksheet>"]
            )
            needs_zip64 = sheet.markup_bytes > zipfile.ZIP64_LIMIT
            with archive.open(f"xl/{part}", "w", force_zip64=needs_zip64) as stream:
                for chunk in chunks:
                    stream.write(
                        _UNSAFE_XML_CHARS.sub(
                            lambda match: f"_x{ord(match[0]):04X}_", chunk
                        ).encode()
                    )
        names = make_unique_sheet_names(names) if mend_names else names
        sheet_metadata = [
            {"number": number, "name": quoteattr(name), "part": part}
            for number, (name, part) in enumerate(zip(names, parts), start=1)
        ]
        for name, document_template, entry_template in (
            ("[Content_Types].xml", _CONTENT_TYPES, _SHEET_CONTENT_TYPE),
            ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS, _SHEET_REL),
            ("xl/workbook.xml", _WORKBOOK, _SHEET_ELEMENT),
        ):
            entries = "".join(map(entry_template.format_map, sheet_metadata))
            archive.writestr(name, _PROLOG + document_template.format(sheets=entries))
        archive.writestr("_rels/.rels", _PROLOG + _PACKAGE_RELS)
        archive.writestr("xl/styles.xml", _PROLOG + _STYLES)


def _sheet_preamble(sheet: Sheet) -> str:
    widths = "".join(
        f'<col min="{number}" max="{number}" width="{width}" customWidth="1"/>'
        for number, width in enumerate(sheet.widths, start=1)
    )
    header = "".join(
        f'<c r="{column_letters(index)}1" s="{HEADER_STYLE}" t="inlineStr"><is>'
        f'<t xml:space="preserve">{escape(re.sub(AMBIGUOUS_UNDERSCORE, "_x005F_", title))}</t>'
        "</is></c>"
        for index, title in enumerate(sheet.titles)
        if title
    )
    columns = widths and f"<cols>{widths}</cols>"
    return (
        f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}">{_FROZEN_HEADER}{columns}'
        f'<sheetData><row r="1">{header}</row>'
    )
