"""Write binary training shards using best-fit packing to minimise document truncation.

This follows Ding et al. (2024), "Fewer Truncations Improve Language Modeling".
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from musterbook.errors import InputError
from musterbook.filesystems import arrow_location
from musterbook.llm.arrays import lengths_to_offsets, concat_ranges
from musterbook.llm.frames import select_texts, split_text_batches
from musterbook.llm.tokens import DocumentEncoder

SHARD_TOKENS = 1 << 22

_INDEX_COLUMNS = (
    "start BIGINT, length BIGINT, doc_tokens BIGINT, row BIGINT, offset BIGINT, "
    "ids_crc32 BIGINT, shard STRING"
)


def write_best_fit_shards(
    docs: DataFrame,
    tokenizer_file: str | Path,
    output_dir: str,
    length: int = 1024,
    eos_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into ``length``-token sequences.

    Each task buffers about ``shard_tokens`` tokens at a time, packs them by best-fit decreasing and
    writes an ``.npz`` file to ``<output_dir>/shards``, so no shuffle is needed. Each file contains:

    - ``input_ids``: one sequence per row, padded with ``eos_id``; 16-bit if the token ids fit;
    - ``position_ids``: the same shape, restarting at 0 for each segment, and 0 for padding;
    - ``cu_seqlens``: each row's cumulative segment lengths, starting at 0, concatenated by row;
    - ``row_offsets``: each row's start offset in ``cu_seqlens``, followed by the final end offset.

    Writes and returns the table ``<output_dir>/index``, which must not already exist. It has one
    row per segment: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``row``,
    ``offset``, ``ids_crc32`` and ``shard``. Only shards listed in the index are valid, as a failed
    task may leave orphaned files.

    A null or empty text is encoded as just ``eos_id``. A text longer than ``length`` tokens is
    split into full rows and a remainder without dropping tokens. Segments of equal length keep
    their input order. Rows with null ids and duplicate rows are packed too. Empty input produces
    an empty index.
    """
    if length < 1:
        raise InputError("a sequence must hold at least one id")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    texts = select_texts(docs, ["doc_id"])
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output_dir}/shards")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    shards_uri = fs.makeQualified(path).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(tokenizer_json, eos_id)
        token_batches = _iter_token_batches(
            split_text_batches(batches), encoder, shard_tokens
        )
        for shard_number, (doc_ids, ids, doc_tokens) in enumerate(token_batches):
            arrays, doc_indices, index = _pack(ids, doc_tokens, length, eos_id)
            shard = pa.repeat(
                _write_shard(arrays, shards_uri, shard_number), len(doc_indices)
            )
            yield pa.record_batch(
                {"doc_id": doc_ids.take(doc_indices), **index, "shard": shard}
            )

    schema = StructType([texts.schema[0], *StructType.fromDDL(_INDEX_COLUMNS)])
    texts.mapInArrow(write_partition, schema).write.parquet(f"{output_dir}/index")
    return spark.read.schema(schema).parquet(f"{output_dir}/index")


class _FreeSpaceIndex:
    """Rows bucketed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting ``(row, free_space)`` for ``size``, or return None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._rows[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's row and offset, assigned by best-fit decreasing bin packing."""
    rows, offsets = np.empty((2, len(sizes)), np.int64)
    open_rows, n_rows = _FreeSpaceIndex(length), 0
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_space = open_rows.take_tightest(size) or (n_rows, length)
        n_rows = max(n_rows, row + 1)
        rows[segment], offsets[segment] = row, length - free_space
        open_rows.add(row, free_space - size)
    return rows, offsets


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, target_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and token counts in batches of about ``target_tokens`` tokens.

    A document is never split across batches.
    """
    batches = iter(batches)
    while True:
        doc_ids, token_ids, token_counts = [], [], []
        for batch in batches:
            values, offsets = encoder(batch["text"])
            doc_ids.append(batch.column(0))
            token_ids.append(values.astype(_integer_type(encoder.largest_id)))
            token_counts.append(np.diff(offsets))
            if sum(map(len, token_ids)) >= target_tokens:
                break
        if not token_ids:
            return
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
            token_counts
        )


def _integer_type(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"


def _pack(
    token_ids: np.ndarray, doc_tokens: np.ndarray, length: int, pad_id: int
) -> tuple[dict[str, np.ndarray], np.ndarray, dict[str, np.ndarray]]:
    """Pack one shard and return its arrays, each segment's document index, and the index columns."""
    segment_counts = -(-doc_tokens // length)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
    sizes = np.minimum(doc_tokens[doc_indices] - starts, length)
    rows, offsets = best_fit_decreasing(sizes, length)

    input_ids = np.full((rows.max() + 1, length), pad_id, token_ids.dtype)
    position_ids = np.zeros(input_ids.shape, _integer_type(length - 1))
    checksums = np.empty(len(sizes), np.int64)
    source_offsets = lengths_to_offsets(doc_tokens)[doc_indices] + starts
    for segment, (source, size, row, offset) in enumerate(
        zip(source_offsets, sizes, rows, offsets)
    ):
        target = row, slice(offset, offset + size)
        input_ids[target], position_ids[target] = token_ids[
            source : source + size
        ], np.arange(size)
        checksums[segment] = zlib.crc32(input_ids[target].astype("<u4"))

    segments_per_row = np.bincount(rows)
    ends = (offsets + sizes)[np.lexsort([offsets, rows])]
    arrays = {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": np.insert(
            ends, lengths_to_offsets(segments_per_row)[:-1], 0
        ).astype("<i4"),
        "row_offsets": lengths_to_offsets(segments_per_row + 1),
    }
    index = {
        "start": starts,
        "length": sizes,
        "doc_tokens": doc_tokens[doc_indices],
        "row": rows,
        "offset": offsets,
        "ids_crc32": checksums,
    }
    return arrays, doc_indices, index


def _write_shard(
    arrays: dict[str, np.ndarray], shards_uri: str, shard_number: int
) -> str:
    """Write a shard and return its file name, which includes a content hash to make retries safe."""
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name, array in arrays.items():
            # Token ids compress poorly, and storing them uncompressed allows memory mapping.
            member = (
                zipfile.ZipInfo(f"{name}.npy") if name == "input_ids" else f"{name}.npy"
            )
            with archive.open(member, "w", force_zip64=True) as stream:
                np.lib.format.write_array(stream, array)
    digest = hashlib.sha256(content.getbuffer()).hexdigest()[:16]
    name = f"part-{TaskContext.get().partitionId():05}-{shard_number:03}-{digest}.npz"
    fs, path = arrow_location(shards_uri)
    fs.create_dir(path)
    with fs.open_output_stream(temp_path := f"{path}/.{uuid.uuid4().hex}") as stream:
        stream.write(content.getbuffer())
    fs.move(temp_path, f"{path}/{name}")
    return name
