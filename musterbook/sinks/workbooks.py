"""Styled XLSX exports: the consolidated report, per-region reports and multi-sheet workbooks.

Spark sorts the rows and renders their XML; Python only compresses it into files.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.filesystems import arrow_location
from musterbook.functions.sql import listed, literal, text_array
from musterbook.operators.joins import broadcast_if_small, left_join_lookup
from musterbook.operators.profile import display_width, max_value_length
from musterbook.operators.ranking import rank_rows
from musterbook.session import cached
from musterbook.sinks import xlsx
from musterbook.sinks.folders import OutputFolder
from musterbook.sources.workbooks import read_sheet_chunks

# Limits imposed by the XLSX format and by spreadsheet applications.
MAX_SHEET_ROWS = 1_048_575
MAX_COLUMN_WIDTH = 255
MAX_EXACT_NUMBER = 10**15 - 1
_FORBIDDEN_IN_SHEET_NAMES = r"[/\\?*:\[\]\x00-\x08\x0B\x0C\x0E-\x1F]"
_SHEET_NAME = (
    f"regexp_replace(section, r'{_FORBIDDEN_IN_SHEET_NAMES}', '_') AS sheet_name"
)

ROWS_PER_PART = 50_000
_CELL_MARKUP_BYTES = 120

_GROUP_KEYS = ["region", "kind"]

# Maps each finding kind to {column name: header}. All kinds export the same columns.
Headers = Mapping[str, Mapping[str, str]]


class _BaseWorkbookExport(OutputFolder):
    def read(self) -> DataFrame:
        """Read the published workbooks as sheet chunks, with the full path in ``file_name``.

        An unreadable workbook fails the job.
        """
        self.require()
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.xlsx"
        )
        files = reader.load(self.locations(self.entries), "binaryFile")
        return read_sheet_chunks(
            files.selectExpr(
                "xxhash64(path) AS file_id", "path AS file_name", "content"
            )
        ).filter(
            "IF(error IS NULL, true, raise_error(file_name || ' is unreadable: ' || error))"
        )

    def _write(self, rendered: DataFrame, mend_names: bool = False) -> None:
        """Write sorted rows of ``markup`` to workbooks and publish them.

        The first row of each sheet carries the sheet's layout in the ``opens`` column.
        """
        staging_dir = self.draft()
        writer = _make_workbook_writer(self.make_folder(staging_dir), mend_names)
        self.publish(
            staging_dir, workbooks=rendered.mapInArrow(writer, "path STRING").count()
        )


class ConsolidatedExport(_BaseWorkbookExport):
    """The report as one workbook with a sheet per region and kind, sorted by region, schools first.

    Each workbook is a single file written by one task. To limit task size, the sorted report rolls
    over to a new workbook when one is full: ``audit-00001.xlsx``, ``audit-00002.xlsx`` and so on.
    """

    def replace(
        self, report: DataFrame, headers: Headers, max_findings: int = MAX_SHEET_ROWS
    ) -> None:
        """Publish ``report`` with ``max_findings`` rows per workbook; the last may have fewer."""
        if not 0 < max_findings <= MAX_SHEET_ROWS:
            raise InputError(f"a workbook can hold from 1 to {MAX_SHEET_ROWS} findings")
        columns, titles = _resolve_output_columns(report, headers)
        sort_keys = [
            "region",
            "kind != 'school'",
            *(c for c in columns if c not in _GROUP_KEYS),
        ]
        with cached(report):
            rows = rank_rows(report, sort_keys)
        rows = rows.selectExpr("*", f"rank DIV {max_findings} + 1 AS workbook_no")

        sheet_keys = ["workbook_no", *_GROUP_KEYS]
        lengths = (max_value_length(report.schema[name]) for name in columns)
        layout = f"""struct(format_string('audit-%05d.xlsx', workbook_no) AS path,
            {_SHEET_NAME}, {titles} AS titles, {_column_widths(lengths, titles)} AS widths,
            {_estimate_markup_bytes(columns)} AS markup_bytes)"""
        sheets = rows.groupBy(*sheet_keys, "section").agg(
            expr("min(rank) AS first_rank"), expr(f"{layout} AS layout")
        )
        numbered = left_join_lookup(
            rows, broadcast_if_small(sheets.drop("section")), sheet_keys
        ).selectExpr(
            "*",
            "rank - first_rank + 2 AS row_no",
            "IF(rank = first_rank, layout, NULL) AS opens",
        )
        # Render across all tasks before repartitioning, so each workbook's task only compresses.
        rendered = _add_markup(numbered, columns).select(
            "workbook_no", "rank", "opens", "markup"
        )
        sorted_rows = rendered.repartition("workbook_no").sortWithinPartitions("rank")
        self._write(sorted_rows.select("opens", "markup"), mend_names=True)

    def read(self) -> DataFrame:
        """Read the sheet chunks, adding the ``workbook_no`` parsed from each file name."""
        workbook_no = r"int(regexp_extract(file_name, r'(\d+)\.xlsx\z'))"
        return super().read().selectExpr("*", f"{workbook_no} AS workbook_no")


class WorkbookExport(_BaseWorkbookExport):
    """An export of single-sheet workbooks, each containing findings for one region and kind.

    Findings are hash-partitioned into files small enough to open easily, which also spreads a
    large region across many tasks.
    """

    def replace(
        self,
        report: DataFrame,
        headers: Headers | None = None,
        rows_per_part: int = ROWS_PER_PART,
        max_rows: int = MAX_SHEET_ROWS,
    ) -> None:
        """Replace the previous workbooks with ``report``. Headers default to its column names.

        ``rows_per_part`` is a soft limit on findings per workbook; ``max_rows`` is a hard limit.
        """
        columns, titles = _resolve_output_columns(report, headers)
        sort_keys = listed(name for name in columns if name not in _GROUP_KEYS)
        position = (
            f"row_number() OVER (PARTITION BY group_no, part ORDER BY {sort_keys})"
        )
        region_dir = "replace(replace(url_encode(region), '+', ' '), '*', '%2A')"
        file_numbers = f"part, position DIV {max_rows}"
        path = f"format_string('region=%s/%s-%05d-%d.xlsx', {region_dir}, kind, {file_numbers}) AS path"
        layout = f"struct({path}, sheet_name, titles, widths, markup_bytes)"
        sheet_start = f"IF(row_no = 2, {layout}, NULL) AS opens"
        with cached(report):
            sheets = broadcast_if_small(
                _plan_sheets(report, list(columns), titles, rows_per_part)
            )
            rows = (
                left_join_lookup(report, sheets, _GROUP_KEYS)
                .selectExpr("*", f"pmod(xxhash64({sort_keys}), parts) AS part")
                .selectExpr("*", f"{position} - 1 AS position")
                .sortWithinPartitions("group_no", "part", "position")
                .selectExpr("*", f"position % {max_rows} + 2 AS row_no")
            )
            self._write(_add_markup(rows, columns).selectExpr(sheet_start, "markup"))


class SheetExport(_BaseWorkbookExport):
    """An export of workbooks with any number of sheets. One task streams each workbook to disk."""

    def replace(self, rows: DataFrame) -> None:
        """Publish one workbook per ``file_id``, named from its ``file_id`` and ``file_name``.

        ``rows`` must have ``sheet_no``, ``sheet_name``, ``row_no`` and string ``cells``, and
        include row 1 of every sheet. Plain integers and ISO dates are written as numbers and dates.
        """
        rows = rows.select(
            "file_id", "file_name", "sheet_no", "sheet_name", "row_no", "cells"
        )
        width = f"least({display_width('coalesce(max(length(cell)), 0)')}, {MAX_COLUMN_WIDTH})"
        widths = (
            rows.selectExpr("file_id", "sheet_no", "posexplode(cells) AS (at, cell)")
            .groupBy("file_id", "sheet_no", "at")
            .agg(
                expr(f"{width} AS width"),
                expr(f"{_estimate_markup_bytes(['cell'])} AS bytes"),
            )
            .groupBy("file_id", "sheet_no")
            .agg(
                expr("sort_array(collect_list(struct(at, width))).width AS widths"),
                expr("sum(bytes) AS bytes"),
            )
        )
        stem = r"left(regexp_replace(file_name, r'(?i)\.xlsx$', ''), 50)"
        stem = rf"regexp_replace({stem}, r'[^\p{{L}}\p{{N}} ()._-]', '_')"
        layout = (
            f"concat_ws('-', format_string('%06d', file_id), {stem}) || '.xlsx' AS path"
        )
        layout += ", sheet_name, cells AS titles, coalesce(widths, array()) AS widths"
        layout += ", coalesce(bytes, 0) AS markup_bytes"
        sort_keys = ["file_id", "sheet_no", "row_no"]
        headers = rows.filter("row_no = 1").join(widths, sort_keys[:2], "left")
        rendered = (
            headers.selectExpr(*sort_keys, f"struct({layout}) AS opens", "'' AS markup")
            .union(
                rows.filter("row_no > 1").selectExpr(
                    *sort_keys, "NULL", _text_row_markup()
                )
            )
            .repartition("file_id")
            .sortWithinPartitions(*sort_keys)
        )
        self._write(rendered.select("opens", "markup"))

    def read(self) -> DataFrame:
        """Read the sheet chunks, restoring the original ``file_id`` from each file name."""
        file_id = r"bigint(regexp_extract(file_name, r'/(-?\d+)[^/]*\z'))"
        return super().read().withColumn("file_id", expr(file_id))


def _resolve_output_columns(
    report: DataFrame, headers: Headers | None
) -> tuple[dict[str, str], str]:
    """Return the output columns with their types, and a SQL array of their headers."""
    columns = {name: sql_type for name, sql_type in report.dtypes if name != "section"}
    if not headers:
        return columns, text_array(columns)
    columns = {
        c: columns[c]
        for c in columns
        if all(c in titles for titles in headers.values())
    }
    branches = " ".join(
        f"WHEN {literal(kind)} THEN {text_array(map(titles.get, columns))}"
        for kind, titles in headers.items()
    )
    return columns, f"CASE kind {branches} END"


def _plan_sheets(
    report: DataFrame, columns: list[str], titles: str, rows_per_part: int
) -> DataFrame:
    """Compute the part count and sheet layout per region and kind. Widths are per section."""
    section_max = "max({}) OVER (PARTITION BY section)".format
    lengths = (section_max(max_value_length(report.schema[name])) for name in columns)
    return (
        report.groupBy(*_GROUP_KEYS, "section")
        .agg(
            expr(f"ceil(count(*) / {rows_per_part}) AS parts"),
            expr(_SHEET_NAME),
            expr(f"{titles} AS titles"),
            expr(f"{_column_widths(lengths, titles)} AS widths"),
            expr(
                f"{_estimate_markup_bytes(columns)} / ceil(count(*) / {rows_per_part}) AS markup_bytes"
            ),
        )
        .selectExpr("monotonically_increasing_id() AS group_no", "* EXCEPT (section)")
    )


def _column_widths(lengths: Iterable[str], titles: str) -> str:
    """Build a SQL array of column widths from max value lengths and the SQL array ``titles``."""
    max_lengths = (
        f"greatest({size}, length(get({titles}, {i})))"
        for i, size in enumerate(lengths)
    )
    return f"array({listed(f'least({display_width(n)}, {MAX_COLUMN_WIDTH})' for n in max_lengths)})"


def _estimate_markup_bytes(columns: Collection[str]) -> str:
    """Build a SQL aggregate that estimates the XML size of ``columns``, erring on the high side."""
    text_bytes = f"octet_length(concat_ws('', {listed(columns)}))"
    return f"sum({_CELL_MARKUP_BYTES * len(columns)} + 2L * {text_bytes})"


def _add_markup(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a ``markup`` column with each finding rendered as XML for sheet row ``row_no``."""
    cells = []
    for index, (name, sql_type) in enumerate(columns.items()):
        tag_start = f"""'<c r="{xlsx.column_letters(index)}'"""
        attrs_column = "of_date" if sql_type == "date" else "of_value"
        cells += [
            tag_start,
            attrs_column,
            f"coalesce({_cell_markup(name, sql_type)}, '/>')",
        ]
    return rows.selectExpr(
        "*",
        f"{_cell_attributes(xlsx.VALUE_STYLE)} AS of_value",
        f"{_cell_attributes(xlsx.DATE_STYLE)} AS of_date",
    ).selectExpr("*", f"{_row_markup(listed(cells))} AS markup")


def _text_row_markup() -> str:
    """Build SQL that renders the string array ``cells`` as XML for sheet row ``row_no``."""
    column_letters = (
        "IF(at < 702, '', char(65 + (at - 702) DIV 676)), "
        "IF(at < 26, '', char(65 + (at - 26) DIV 26 % 26)), char(65 + at % 26)"
    )
    date_expr = "try_cast(cell AS DATE)"
    number_expr = "try_cast(cell AS BIGINT)"
    value_attrs = _cell_attributes(xlsx.VALUE_STYLE)
    cell_expr = rf"""concat('<c r="', {column_letters}, CASE
        WHEN cell RLIKE r'^\d{{4}}-\d\d-\d\d\z' AND {date_expr} IS NOT NULL
            THEN concat({_cell_attributes(xlsx.DATE_STYLE)}, {_cell_markup(date_expr, "date")})
        WHEN cell RLIKE r'^(0|-?[1-9]\d{{0,14}})\z'
            THEN concat({value_attrs}, {_cell_markup(number_expr, "bigint")})
        ELSE concat({value_attrs}, {_cell_markup("cell", "string")})
    END)"""
    return _row_markup(f"array_join(transform(cells, (cell, at) -> {cell_expr}), '')")


def _row_markup(cells: str) -> str:
    return f"""concat('<row r="', row_no, '">', {cells}, '</row>')"""


def _cell_attributes(style: int) -> str:
    """Build SQL for a cell's row number and style attribute. Odd rows use the striped style."""
    return f"""concat(row_no, '" s="', {style} + row_no % 2, '"')"""


def _cell_markup(value: str, sql_type: str) -> str:
    """Build SQL for the cell XML that follows the style attribute.

    Dates and integers are numeric if they can be represented exactly. Everything else is text.
    """

    def as_text(text: str) -> str:
        return f"""concat(' t="inlineStr"><is><t xml:space="preserve">', {text}, '</t></is></c>')"""

    def as_number(number: str, is_exact: str) -> str:
        return f"IF({is_exact}, concat('><v>', {number}, '</v></c>'), {as_text(value)})"

    if sql_type == "date":
        return as_number(
            f"datediff({value}, DATE'1899-12-30')", f"{value} >= DATE'1900-03-01'"
        )
    if sql_type == "bigint":
        return as_number(
            value, f"{value} >= -{MAX_EXACT_NUMBER} AND {value} <= {MAX_EXACT_NUMBER}"
        )
    escaped = f"regexp_replace({value}, '{xlsx.AMBIGUOUS_UNDERSCORE}', '_x005F_')"
    escaped = (
        f"replace(replace(replace({escaped}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    return as_text(f"IF({value} RLIKE '[&<>_]', {escaped}, string({value}))")


def _make_workbook_writer(output_uri: str, mend_names: bool) -> Callable[..., Iterator]:
    """Return a ``mapInArrow`` function that writes sorted rows as workbooks and yields paths."""

    def iter_sheets(chunks: Iterator[tuple]) -> Iterator[xlsx.Sheet]:
        for (_, sheet), sheet_chunks in itertools.groupby(chunks, itemgetter(0, 1)):
            layout = sheet["sheet_name"], sheet["titles"], sheet["widths"]
            yield xlsx.Sheet(
                *layout, map(itemgetter(2), sheet_chunks), sheet["markup_bytes"]
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_location(output_uri)
        for path, chunks in itertools.groupby(
            _split_batches_by_sheet(batches), lambda chunk: chunk[1]["path"]
        ):
            parent_dir = posixpath.dirname(f"{root}/{path}")
            fs.create_dir(parent_dir)
            # Retried or speculative tasks target the same file, so rename it only once complete.
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                xlsx.write_workbook(stream, iter_sheets(chunks), mend_names)
            fs.move(temp_path, f"{root}/{path}")
            yield pa.record_batch({"path": [path]})

    return write_partition


def _split_batches_by_sheet(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict, str]]:
    """Split batches at sheet boundaries, yielding each chunk's sheet number, layout and XML."""
    sheet_no, layout = 0, None
    for batch in batches:
        layouts, markup = batch.columns
        offsets = sorted(
            {0, *pc.indices_nonzero(layouts.is_valid()).to_pylist(), len(batch)}
        )
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, markup), "")
        for start, chunk in zip(offsets, chunks):
            if layouts[start].is_valid:
                sheet_no = sheet_no + 1
                layout = layouts[start].as_py()
            yield sheet_no, layout, chunk.as_py()
