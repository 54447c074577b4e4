"""Sequence packing: concatenate the corpus's token ids and split them into fixed-length windows."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from musterbook.errors import InputError
from musterbook.llm.arrays import binary_column
from musterbook.llm.frames import map_texts, materialize
from musterbook.llm.tokens import ID_TYPE, DocumentEncoder

_ID_BYTES = ID_TYPE.itemsize


def pack_sequences(
    docs: DataFrame, tokenizer_file: str | Path, length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Pack all documents, each followed by ``eos_id``, into sequences of ``length`` tokens.

    The first pass materializes each document's token ids and their offset within its partition.
    Prefix sums over the partition totals then give global offsets, and the second pass splits at
    multiples of ``length``. Token ids are never shuffled, and only the final sequence can be short.

    Returns one boundary record per document segment: ``doc_id``, ``start`` within the document,
    ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` within the sequence, and
    ``ids``. Documents are packed in input partition and row order.

    A null or empty text yields only the EOS token, and a long text can span multiple sequences.
    Every row is packed, including duplicates and null ids. Empty input produces empty output.
    """
    if length < 1:
        raise InputError("a sequence must hold at least one id")
    tokenizer_model = Path(tokenizer_file).read_text("utf-8")

    def make_batch_encoder():
        encode, partition_id, token_count = (
            DocumentEncoder(tokenizer_model, eos_id),
            TaskContext.get().partitionId(),
            0,
        )

        def encode_batch(texts: pa.Array) -> list:
            nonlocal token_count
            ids, offsets = encode(texts)
            doc_offsets, token_count = token_count + offsets[:-1], token_count + len(
                ids
            )
            return [
                [partition_id] * len(texts),
                doc_offsets,
                np.diff(offsets),
                binary_column(ids, offsets),
            ]

        return encode_batch

    schema = "part INT, in_part BIGINT, doc_tokens BIGINT, ids BINARY"
    tokens = materialize(map_texts(docs, make_batch_encoder, schema))
    # Small enough to broadcast: twelve bytes per partition, regardless of corpus size.
    partition_offsets = tokens.groupBy("part").agg(
        expr(
            "sum(sum(doc_tokens)) OVER (ORDER BY part) - sum(doc_tokens) AS part_start"
        )
    )
    sequence_ids = (
        f"sequence(position DIV {length}, (position + doc_tokens - 1) DIV {length})"
    )
    return (
        tokens.join(broadcast(partition_offsets), "part")
        .selectExpr("doc_id", "doc_tokens", "ids", "part_start + in_part AS position")
        .selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
        .selectExpr(
            "*",
            f"greatest(sequence_id * {length} - position, 0) AS start",
            f"greatest(position - sequence_id * {length}, 0) AS offset",
        )
        .selectExpr("*", f"least(doc_tokens - start, {length} - offset) AS length")
        .selectExpr(
            *("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
        )
    )


def join_pieces(segments: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """Aggregate segments by ``sequence_id`` into ``ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    segment_struct = "struct(offset, length, doc_id, start, ids)"
    token_ids = "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids))"
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({length} - n_tokens))"
    padding = (
        f"unhex(repeat('{pad_id.to_bytes(_ID_BYTES, 'little').hex()}', {pad_length}))"
    )
    fields = ", ".join(
        f"'{name}', p.{name}" for name in ("offset", "length", "doc_id", "start")
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            expr(f"sort_array(collect_list({segment_struct})) AS pieces"),
            expr("sum(length) AS n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            f"concat({token_ids}, {padding}) AS ids",
            "n_tokens",
            f"transform(pieces, p -> named_struct({fields})) AS boundaries",
        )
    )
