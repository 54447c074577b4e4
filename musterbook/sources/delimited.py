"""Parse delivered CSV files, each with its own delimiter, encoding and column order.

Spark's CSV source applies one dialect and one header to all files. Here they are stored as columns,
so a single job can read any mix of files entirely inside the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from musterbook.functions.sql import listed, literal, evaluate_once
from musterbook.sources.deliveries import (
    build_aligned_projection,
    check_headers,
    build_quarantine_rows,
)
from musterbook.sources.layouts import Layout

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Listed in tie-breaking order for delimiter detection.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. Character
# runs use atomic groups instead, which are equivalent but much faster in Java.
QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'(?:"{QUOTED_TEXT}")?+(?:[^<D>\r\n]++|\r(?!\n))*+'
# A field, quoted or not, that still splits correctly with its quotes removed.
_PLAIN_FIELD = r'(?>"[^"<D>]*"|[^"<D>\r\n]*)'

# Files with more records than this are rebalanced so that multiple tasks parse their fields.
RECORDS_PER_TASK = 100_000


def detect_encoding(content: str) -> str:
    """Return SQL that picks UTF-8 if valid for ``content``, else ISO-8859-1 (always valid)."""
    return f"IF(is_valid_utf8(CAST({content} AS STRING)), '{UTF_8}', '{LATIN_1}')"


def detect_delimiter(line: str) -> str:
    """Return SQL for the name of the most frequent delimiter in ``line``."""
    counts = {
        name: f"regexp_count({line}, {literal(sep)})"
        for name, sep in DELIMITERS.items()
    }
    branches = " ".join(f"WHEN {count} THEN '{name}'" for name, count in counts.items())
    return f"CASE greatest({listed(counts.values())}) {branches} END"


def ends_in_quotes(line: str, sep: str) -> str:
    """Return SQL testing if ``line`` ends inside a quoted field.

    A quote opens a field only as its first character. An unclosed field starts at the line's last
    unpaired quote, so the line is parsed only if that quote begins the line or follows ``sep``.
    """
    closed_field = rf'(?:"{QUOTED_TEXT}"|(?!"))[^{re.escape(sep)}]*+{re.escape(sep)}'
    pattern = rf'^(?:{closed_field})*+"{QUOTED_TEXT}\z'
    unpaired = f"""replace({line}, '""', '')"""
    last_field = f"""{literal(sep)} || '"' || substring_index({unpaired}, '"', -1)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN false
        WHEN endswith({line}, '"') AND NOT endswith({line}, '""')
            AND NOT endswith({line}, {literal(sep)} || '"') AND {line} != '"' THEN false
        ELSE endswith({literal(sep)} || {unpaired}, {last_field})
            AND {line} RLIKE {literal(pattern)}
    END"""


def count_fields(record: str, sep: str) -> str:
    """Return SQL that counts the fields in ``record``."""
    quoted_field = literal(f'(?<![^{re.escape(sep)}])"{QUOTED_TEXT}"')
    unquoted = f"regexp_replace({record}, {quoted_field}, '')"
    return f"(regexp_count({unquoted}, {literal(re.escape(sep))}) + 1)"


def _select_by_delimiter(values: Mapping[str, str]) -> str:
    """Return SQL that looks up the row's ``delimiter`` in ``values``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {literal(value)}" for name, value in values.items()
    )
    return f"CASE delimiter {branches} END"


def substitute_delimiter(
    pattern: str, delimiters: Mapping[str, str] = DELIMITERS
) -> str:
    """Return SQL for ``pattern`` with ``<D>`` replaced by the row's delimiter."""
    return _select_by_delimiter(
        {n: pattern.replace("<D>", re.escape(d)) for n, d in delimiters.items()}
    )


def matches_pattern(text: str, pattern: str, delimiters: Mapping[str, str]) -> str:
    """Return SQL testing if ``text`` contains ``pattern``, where ``<D>`` is the row's delimiter."""
    # RLIKE would recompile a non-constant pattern for every row.
    return f"(regexp_instr({text}, {substitute_delimiter(pattern, delimiters)}) > 0)"


def _decode(content: str) -> str:
    """Return SQL that decodes ``content`` with the row's encoding, dropping a UTF-8 BOM."""
    without_bom = f"substr({content}, IF(startswith({content}, X'EFBBBF'), 4, 1))"
    as_utf_8 = f"make_valid_utf8(CAST({without_bom} AS STRING))"
    return f"IF(encoding = '{UTF_8}', {as_utf_8}, decode({content}, encoding))"


def _split_records(text: str) -> str:
    """Return SQL that splits ``text`` into non-empty records, preserving quoted line breaks."""
    record_pattern = rf"(?!\r?\n|\z)({_FIELD}(?:<D>{_FIELD})*+)"
    return f"regexp_extract_all({text}, {substitute_delimiter(record_pattern)}, 1)"


def split_fields(record: str, delimiters: Mapping[str, str] = DELIMITERS) -> str:
    """Return SQL that splits ``record`` into unquoted fields.

    The row's ``delimiter`` column must be a key of ``delimiters``.
    """
    sep = _select_by_delimiter(delimiters)
    field_pattern = substitute_delimiter(f"({_FIELD})<D>", delimiters)
    fields = f"regexp_extract_all({record} || {sep}, {field_pattern}, 1)"
    unquoted = (
        f"""replace(regexp_replace(field, '^"({QUOTED_TEXT})"', '$1'), '""', '"')"""
    )
    is_plain = matches_pattern(
        record, rf"^{_PLAIN_FIELD}(?:<D>{_PLAIN_FIELD})*+\z", delimiters
    )
    sep_pattern = substitute_delimiter("<D>", delimiters)
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, {sep_pattern})
        WHEN {is_plain} THEN split(replace({record}, '"', ''), {sep_pattern})
        ELSE transform({fields}, field -> IF(startswith(field, '"'), {unquoted}, field))
    END"""


class DelimitedFiles:
    """Delivered CSV files parsed against ``layout``. Unspecified options are detected per file.

    A file is rejected if it is empty, has duplicate headers or lacks a required column. A record is
    rejected if it has more fields than the header; one with fewer is padded with nulls.
    """

    def __init__(
        self,
        files: DataFrame,
        layout: Layout,
        delimiter: str | None = None,
        encoding: str | None = None,
    ) -> None:
        self.layout = layout
        dialect = {"encoding": encoding, "delimiter": delimiter}
        self._detected = [name for name, value in dialect.items() if not value]
        encoding = literal(encoding) if encoding else detect_encoding("content")
        delimiter = literal(delimiter) if delimiter else detect_delimiter("first_line")
        error_expr = (
            "IF(octet_length(content) > 0, NULL, 'the file has no bytes') AS error"
        )
        parsed_files = (
            files.selectExpr("file_id", "file_name", "content")
            .selectExpr("*", error_expr, f"{encoding} AS encoding")
            .selectExpr("*", f"{_decode('content')} AS text")
            .selectExpr("*", r"regexp_extract(text, r'[^\r\n]+', 0) AS first_line")
            .selectExpr("* EXCEPT (first_line)", f"{delimiter} AS delimiter")
            .selectExpr(
                "* EXCEPT (text)", f"{evaluate_once(_split_records('text'))} AS lines"
            )
            .selectExpr(
                "* EXCEPT (lines)",
                f"coalesce({split_fields('get(lines, 0)')}, array()) AS header",
                "slice(lines, 2, size(lines)) AS records",
            )
        )
        self.opened = check_headers(parsed_files, layout)

    def rows(self) -> DataFrame:
        """Return valid records with ``file_id``, ``record_no`` and any detected dialect options."""
        return (
            self._records()
            .filter("size(cells) <= width")
            .selectExpr(
                "file_id",
                "record_no",
                *self._detected,
                *build_aligned_projection(self.layout),
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records, each with its rejection reason."""
        malformed_records = (
            self._records()
            .filter("size(cells) > width")
            .selectExpr(
                "file_id",
                "file_name",
                "record_no",
                "'too_many_fields' AS reason",
                "format_string('%d fields under %d headers', size(cells), width) AS detail",
                "CAST(record AS BINARY) AS content",
            )
        )
        return build_quarantine_rows(self.opened.filter("status != 'ok'")).unionByName(
            malformed_records
        )

    def checks(self) -> DataFrame:
        """Return each file's ``status``, ``missing_columns``, ``record_count`` and ``digest``."""
        return self.opened.selectExpr(
            *("file_id", "status", "missing_columns"),
            "bigint(size(records)) AS record_count",
            "sha2(content, 256) AS digest",
        )

    def _records(self) -> DataFrame:
        files = self.opened.filter("status = 'ok'").selectExpr(
            "*", "size(header) AS width"
        )
        is_large = f"size(records) > {RECORDS_PER_TASK}"
        small_file_records, large_file_records = (
            files.filter(condition).selectExpr(
                "*", "posexplode(records) AS (position, record)"
            )
            for condition in (f"NOT {is_large}", is_large)
        )
        return small_file_records.union(
            large_file_records.hint("rebalance")
        ).selectExpr(
            "*",
            "position + 1L AS record_no",
            f"{evaluate_once(split_fields('record'))} AS cells",
        )
