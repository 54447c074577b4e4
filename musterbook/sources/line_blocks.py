"""Process CSV lines in blocks, which is much cheaper than processing them one at a time.

A block is regular if every record has the same field count as the file's header and none needs a
parsing rule that Arrow's CSV reader lacks. Arrow can then parse the whole block in a single call.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame

from musterbook.functions.sql import listed, quoted

BLOCK_COLUMNS = ["block", "split", "file", "delimiter", "regular"]

# Arrow keeps whitespace-only lines, drops a leading byte-order mark, and may mishandle null bytes.
_IRREGULAR_TEXT_PATTERN = r"(?:^|[\r\n])[^\r\n!-\x{10FFFF}]+[\r\n]|^\x{FEFF}|\x00"


def pack_lines(
    lines: DataFrame, max_lines: int, delimiters: Mapping[str, str]
) -> DataFrame:
    """Pack consecutive ``lines`` into blocks of :data:`BLOCK_COLUMNS` and ``text``, with no shuffle.

    ``lines`` must have ``_position``, the decoded ``value`` and the file metadata. The ``regular``
    flag is only valid for blocks that are later found to start and end outside quotes.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in filter(len, batches)
            for chunk in _chunk_lines(batch, max_lines)
        ):
            values = pa.ListArray.from_arrays([0, len(chunk)], chunk["line"])
            text = pc.binary_join(values, pa.scalar("", chunk["line"].type))
            block = chunk.slice(0, 1).append_column("text", text)
            is_regular = not chunk["has_header"].true_count and _is_regular(
                block, delimiters
            )
            yield block.append_column("regular", pa.array([is_regular])).select(
                [*BLOCK_COLUMNS, "text"]
            )

    keys = (
        "block LONG",
        "split LONG",
        "file STRING",
        "delimiter STRING",
        "regular BOOLEAN",
    )
    return lines.selectExpr(
        *("_position.row AS block", "_position.split", "file", "delimiter", "width"),
        *("contains(value, header) AS has_header", r"value || '\n' AS line"),
    ).mapInArrow(
        pack_batches, f"{listed(f'{key} NOT NULL' for key in keys)}, text STRING"
    )


def read_regular_blocks(
    blocks: DataFrame, columns: Sequence[str], delimiters: Mapping[str, str]
) -> DataFrame:
    """Parse regular ``blocks`` into ``columns`` plus ``_position``, using the ``places`` indices."""
    names = [f"column{i}" for i in range(len(columns))]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            fields = _parse_fields(block, delimiters)
            num_rows, columns_by_index = len(fields), dict(enumerate(fields.columns))
            null_column = pa.nulls(num_rows, pa.string())
            values = [
                columns_by_index.get(index, null_column)
                for index in block["places"][0].as_py()
            ]
            block_metadata = [
                pa.repeat(block[name][0], num_rows) for name in ("file", "block_no")
            ]
            arrays = [*values, *block_metadata, np.arange(num_rows, dtype=np.int64)]
            yield from pa.table(arrays, [*names, "file", "split", "row"]).to_batches()

    schema = listed(
        [*(f"{name} STRING" for name in names), "file STRING, split LONG, row LONG"]
    )
    renamed = (f"{name} AS {quoted(column)}" for name, column in zip(names, columns))
    return (
        blocks.select("file", "block_no", "delimiter", "width", "places", "text")
        .mapInArrow(parse_batches, schema)
        .selectExpr(*renamed, "struct(file, split, row) AS _position")
    )


def _chunk_lines(lines: pa.RecordBatch, max_lines: int) -> Iterator[pa.RecordBatch]:
    """Yield ``lines`` in chunks of bounded length, each from a single split of one file."""
    is_chunk_start = lines["block"].to_numpy()[1:] % max_lines == 0
    for column in (lines["file"], lines["split"]):
        is_chunk_start |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, stop in pairwise([0, *np.flatnonzero(is_chunk_start) + 1, len(lines)]):
        yield lines.slice(start, stop - start)


def _is_regular(block: pa.RecordBatch, delimiters: Mapping[str, str]) -> bool:
    if pc.match_substring_regex(block["text"], _IRREGULAR_TEXT_PATTERN).true_count:
        return False
    try:
        fields = _parse_fields(block, delimiters)
    except ValueError:
        # A record has the wrong field count, or the delimiter is not ASCII.
        return False
    # Arrow does not unescape doubled quotes that follow a field's closing quote.
    buffers = (
        chunk.buffers()[2] for column in fields.columns for chunk in column.chunks
    )
    return not any(b'""' in buffer.to_pybytes() for buffer in buffers if buffer)


def _parse_fields(block: pa.RecordBatch, delimiters: Mapping[str, str]) -> pa.Table:
    """Parse a block into string columns, reading empty fields as null."""
    text = block["text"][0].as_buffer()
    sep = delimiters[block["delimiter"][0].as_py()]
    types = {str(index): pa.string() for index in range(block["width"][0].as_py())}
    return csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(
            use_threads=False, block_size=len(text) + 1, column_names=list(types)
        ),
        csv.ParseOptions(delimiter=sep, newlines_in_values=True),
        csv.ConvertOptions(
            column_types=types, null_values=[""], strings_can_be_null=True
        ),
    )
