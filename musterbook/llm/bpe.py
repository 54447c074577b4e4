"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair whose merged piece has the highest score, while a rank file
prioritises the lowest rank. Mapping each byte to one letter and scoring each piece by its negative
rank makes the two equivalent, so the model is built directly from the vocabulary without training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from musterbook.errors import InputError
from musterbook.llm.arrays import binary_column, flat_bytes
from musterbook.llm.frames import map_texts, map_values
from musterbook.llm.tokens import CachedBpeEncoder, unpack_token_ids

# Pre-tokenization pattern for byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to letters starting at U+0100, none of which SentencePiece treats specially.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {letter: byte for byte, letter in _TO_LETTERS.items()}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a file of ``<base64> <rank>`` lines and return its tokens sorted by rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise InputError(f"the ranks in {path} must count from 0 without gaps")
    return [token for _, token in ranked]


def build_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised SentencePiece model whose token ids are the indices into ``tokens``."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise InputError("a byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        # Empty pieces are not allowed, so use a placeholder outside the alphabet that never matches.
        _encode_field(_PIECE, (_to_letters(token) or f"<{rank}>").encode())
        + _encode_field(_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_field(_PIECE, b"<unk>") + _encode_field(_PIECE_TYPE, _UNKNOWN)
    )
    flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in flags
    )
    return (
        b"".join(_encode_field(_PIECES, piece) for piece in pieces)
        + _encode_field(_TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER_SPEC, normalizer_spec)
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and ``ids``, packed as little-endian 32-bit integers.

    A null or empty text produces no tokens, and long texts and pre-tokens are never truncated. Rows
    are encoded independently, so null ids and duplicate rows are preserved, and empty input gives
    empty output. Ties between merges are broken in favour of the leftmost.
    """
    return map_texts(docs, lambda: _as_single_column(Codec(model).encode), "ids BINARY")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids``; null ``ids`` decode to empty bytes."""
    ids = encoded.select("doc_id", "ids")
    return map_values(
        ids, lambda: _as_single_column(Codec(model).decode), "decoded BINARY"
    )


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode each text in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""

    def make_transform():
        codec = Codec(model)
        return lambda texts: [ids := codec.encode(texts), codec.decode(ids)]

    return map_texts(docs, make_transform, "ids BINARY, decoded BINARY")


class Codec:
    """Encodes and decodes Arrow columns with a model from :func:`build_model`."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        # Avoid the regex module: it matches newer Unicode letters that the reference encoder doesn't.
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._tokens = pa.array(map(_to_bytes, pieces), pa.binary())
        self._memo = CachedBpeEncoder(
            self._encode_words, np.diff(flat_bytes(self._tokens)[1])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return binary_column(*self._memo(texts))

    def decode(self, column: pa.Array) -> pa.Array:
        ids, offsets = unpack_token_ids(column)
        data, token_offsets = flat_bytes(self._tokens.take(ids))
        return binary_column(data, token_offsets[offsets])

    def _encode_words(self, words: list[str]) -> list[int]:
        ids = []
        for word in words:
            for pre_token, _ in self._split(word):
                letters = _to_letters(pre_token.encode())
                # An in-vocabulary pre-token maps to a single token even if no merges produce it.
                piece_id = self._piece_ids.get(letters)
                ids += (
                    self._processor.encode(letters) if piece_id is None else [piece_id]
                )
        return ids


def _as_single_column(transform):
    return lambda values: [transform(values)]


def _to_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_LETTERS)


def _to_bytes(piece: str) -> bytes:
    return b"" if piece.isascii() else piece.translate(_TO_BYTES).encode("latin-1")


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
