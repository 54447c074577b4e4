"""Read delivered XLSX workbooks in parallel.

Python only decodes bytes into cell strings. Header normalization, file validation and column
alignment are Spark expressions, evaluated once per chunk of rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.sources import xlsx
from musterbook.sources.deliveries import (
    build_aligned_projection,
    check_headers,
    build_quarantine_rows,
)
from musterbook.sources.layouts import Layout

_CHUNK_ROWS = 5_000
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_BYTES = 64 << 20

_STRING_LIST_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "content": pa.binary(),
        "error": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "opens_sheet": pa.bool_(),
        "header": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)


def read_sheet_chunks(files: DataFrame, first_sheet_only: bool = False) -> DataFrame:
    """Read the sheets of ``files`` as chunks of ``rows``, each with its sheet's ``header``.

    Every sheet yields at least one chunk, the first flagged ``opens_sheet``. A workbook that cannot
    be fully parsed yields one chunk with an ``error`` and no rows. ``content`` is populated only
    in a file's first chunk.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for index in range(batch.num_rows):
                for chunk in _read_validated_chunks(
                    batch.slice(index, 1).to_pylist()[0], first_sheet_only
                ):
                    buffer.append(chunk)
                    buffered_bytes += chunk.get_total_buffer_size()
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.concat_batches(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    files = files.selectExpr("file_id", "file_name", "content")
    return files.mapInArrow(parse_workbooks, from_arrow_schema(_CHUNK_SCHEMA))


def _read_validated_chunks(
    file: dict, first_sheet_only: bool
) -> Iterable[pa.RecordBatch]:
    """Return a workbook's chunks once all have parsed. Files too large to buffer are read twice."""
    buffer, total_bytes = [], 0
    try:
        for chunk in _read_chunks(file, first_sheet_only):
            if (
                total_bytes := total_bytes + chunk.get_total_buffer_size()
            ) <= _MAX_BUFFERED_BYTES:
                buffer.append(chunk)
    except xlsx.CORRUPT_FILE_ERRORS as exc:
        return [
            _to_record_batch(
                **file, error=f"{type(exc).__name__}: {exc}", header=[], rows=[]
            )
        ]
    return (
        buffer
        if total_bytes <= _MAX_BUFFERED_BYTES
        else _read_chunks(file, first_sheet_only)
    )


def _read_chunks(file: dict, first_sheet_only: bool) -> Iterator[pa.RecordBatch]:
    if not (sheets := list(xlsx.read_sheets(file["content"]))):
        raise ValueError("the workbook has no sheets")
    for sheet_no, (name, rows) in enumerate(
        sheets[:1] if first_sheet_only else sheets, 1
    ):
        chunk = list(itertools.islice(rows, _CHUNK_ROWS))
        header = chunk.pop(0)[1] if chunk and chunk[0][0] == 1 else []
        sheet_fields = {"sheet_no": sheet_no, "sheet_name": name, "header": header}
        yield _to_record_batch(**file, **sheet_fields, opens_sheet=True, rows=chunk)
        file = {**file, "content": None}
        while chunk := list(itertools.islice(rows, _CHUNK_ROWS)):
            yield _to_record_batch(
                **file, **sheet_fields, opens_sheet=False, rows=chunk
            )


def _to_record_batch(**fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], _CHUNK_SCHEMA)


class WorkbookFiles:
    """Reader that parses the first sheet of each delivered workbook according to ``layout``.

    Workbooks that are corrupt or have duplicate headers are rejected. Missing columns are null.
    """

    ACCEPTED = "status IN ('ok', 'missing_columns')"

    def __init__(self, files: DataFrame, layout: Layout) -> None:
        self.layout = layout
        self.opened = check_headers(
            read_sheet_chunks(files, first_sheet_only=True), layout
        )

    def rows(self) -> DataFrame:
        """Return non-blank rows of accepted workbooks, with ``file_id`` and sheet ``row_no``."""
        return (
            self.opened.where(self.ACCEPTED)
            .selectExpr("*", "inline(rows)")
            .selectExpr("file_id", "row_no", *build_aligned_projection(self.layout))
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected workbooks with their rejection reasons."""
        return build_quarantine_rows(
            self.opened.where(f"NOT {self.ACCEPTED} AND content IS NOT NULL")
        )

    def checks(self) -> DataFrame:
        """Return ``status``, ``missing_columns``, ``record_count`` and ``digest`` per workbook."""
        chunks = self.opened.selectExpr(
            "*", "size(rows) AS size", "sha2(content, 256) AS digest"
        )
        return chunks.groupBy("file_id", "status", "missing_columns").agg(
            expr("sum(size) AS record_count"), expr("max(digest) AS digest")
        )
