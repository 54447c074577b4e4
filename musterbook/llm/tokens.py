"""Tokenize full texts. Token ids are packed into binary values as little-endian 32-bit integers."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from musterbook.errors import InputError
from musterbook.llm.arrays import binary_column, flat_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MEMO_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACES = _byte_mask(string.whitespace.encode())
# In UTF-8, every non-ASCII whitespace character starts with one of these four lead bytes.
_SPACE_LEAD_BYTES = _SPACES | _byte_mask(b"\xc2\xe1\xe2\xe3")
_LETTERS = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise InputError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def unpack_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of token ids and row offsets."""
    data, offsets = flat_bytes(column)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class CachedBpeEncoder:
    """Encodes texts with a byte-level BPE, calling the tokenizer only for uncached words.

    The standard byte-level split pattern always ends a pre-token before the last space of a run and
    between a letter and punctuation. Encoding the segments ("words") between these boundaries
    therefore gives the same ids as encoding the whole text.

    ``encode_words`` returns the concatenated token ids of a list of words, and ``token_lengths``
    maps each token id to its length in bytes.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[int]], token_lengths: np.ndarray
    ):
        self._encode_words = encode_words
        self._token_bytes = token_lengths
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        data, offsets = flat_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, binary_column(data, boundaries)]
        ).dictionary_encode()
        self._words = words.dictionary
        self._ids = pa.concat_arrays([self._ids, self._encode(self._words[n_cached:])])
        ids, word_offsets = unpack_token_ids(self._ids.take(words.indices[n_cached:]))
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _encode(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[n : n + _WORDS_PER_CALL]
            for n in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_words, batches)), ID_TYPE
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return binary_column(ids, np.searchsorted(token_offsets, flat_bytes(words)[1]))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(_SPACES.take(data[:-1]))
    is_boundary[space_positions] = ~_SPACE_LEAD_BYTES[data[space_positions + 1]]
    punct_positions = np.flatnonzero(_PUNCTUATION.take(data[1:])) + 1
    is_boundary[punct_positions] = _LETTERS[data[punct_positions - 1]]
    # Lookahead is invalid at a text's last byte, because the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class DocumentEncoder:
    """Encodes texts with a serialised ``tokenizers`` model and appends ``eos_id`` to each.

    Null texts are treated as empty. Special token strings in a text are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = eos_id
        self._encode = self._encode_whole
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(eos_id, *vocabulary.values())
        if _is_standard_byte_level(tokenizer, vocabulary):
            token_lengths = np.zeros(self.largest_id + 1, np.int64)
            token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            self._encode = CachedBpeEncoder(self._encode_words, token_lengths)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and per-text offsets."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[str]) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return encode([words], is_pretokenized=True, add_special_tokens=False)[0].ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        rows = [
            encode(text.as_py() or "", add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(
            list(map(len, rows))
        )


def _is_standard_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
    )
