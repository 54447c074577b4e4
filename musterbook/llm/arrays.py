"""Conversions between Arrow columns and the flat NumPy arrays that tasks compute on.

Rows of uneven length are held as one array of values and one of ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column. A null is an empty row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the raw bytes of each row of ``values``."""
    ends = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case the texts and split them at white space.

    Returns the distinct words, each word of each text as an index into them, and the offsets.
    """
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    words = split.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(filled).dictionary_encode()
    offsets = lengths_to_offsets(filled)[split.offsets.to_numpy()]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets
