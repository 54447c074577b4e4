"""MinHash signatures and exact Jaccard similarities over the word shingles of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from musterbook.llm.arrays import tokenize_lowercase, lengths_to_offsets, concat_ranges

# b-bit MinHash: only the low bits of each minimum are kept (Li and König, 2010).
MINHASH_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_CHUNK_SIZE = 1 << 16


def compute_signatures(
    texts: pa.Array, shingle_size: int, n_hashes: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return each text's word digest, word count and MinHash signature of length ``n_hashes``."""
    vocabulary, words, offsets = tokenize_lowercase(texts)
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[words]
    digests = [
        xxhash.xxh3_128_digest(words[start:stop]) for start, stop in pairwise(offsets)
    ]

    shingle_offsets, word_columns = _build_shingles(words, offsets, shingle_size)
    hash_state = np.zeros(shingle_offsets[-1], np.uint64)
    for column in word_columns:
        hash_state = (
            hash_state ^ (hash_state >> np.uint64(29)) ^ column
        ) * _HASH_MULTIPLIER
    shingle_hashes = (hash_state >> np.uint64(32)).astype(np.uint32)

    multipliers = [
        np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1) for seed in range(n_hashes)
    ]
    minhashes = np.empty((n_hashes, len(texts)), np.uint32)
    chunk_boundaries = (
        np.flatnonzero(np.diff(shingle_offsets[:-1] // _SHINGLE_CHUNK_SIZE)) + 1
    )
    for first, last in pairwise([0, *chunk_boundaries, len(texts)]):
        chunk = shingle_hashes[shingle_offsets[first] : shingle_offsets[last]]
        starts = shingle_offsets[first:last] - shingle_offsets[first]
        for row, multiplier in zip(minhashes, multipliers):
            row[first:last] = np.minimum.reduceat(chunk * multiplier, starts)
    return digests, np.diff(offsets), minhashes.T.astype(MINHASH_TYPE, order="C")


def compute_jaccard_similarities(
    texts: pa.Array, shingle_size: int, candidate_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (text index, candidate indices, Jaccard similarities) for each text with candidates.

    The ``candidate_mask`` matrix selects the pairs to compare. Shingles are compared by their
    words, not by hashes. Each set is stored as its symmetric difference from the shingles found in
    a majority of the texts, which is small for a cluster of near duplicates.
    """
    vocabulary, words, offsets = tokenize_lowercase(texts)
    shingle_offsets, word_columns = _build_shingles(
        words.astype(np.int64) + 1, offsets, shingle_size
    )
    shingle_ids = 0
    for column in word_columns:
        shingle_ids, uniques = pd.factorize(
            shingle_ids * (len(vocabulary) + 1) + column
        )
    shingle_sets = [
        pd.unique(shingle_ids[start:stop]) for start, stop in pairwise(shingle_offsets)
    ]
    set_sizes = np.array([len(members) for members in shingle_sets])

    majority_set = np.flatnonzero(
        2 * np.bincount(np.concatenate(shingle_sets)) > len(shingle_sets)
    )
    deltas = [
        np.setxor1d(members, majority_set, assume_unique=True)
        for members in shingle_sets
    ]
    lengths = np.array([len(delta) for delta in deltas])
    starts = lengths_to_offsets(lengths)
    values = np.concatenate(deltas)
    in_delta = np.zeros(len(uniques), bool)
    for text_idx in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[text_idx])
        in_delta[deltas[text_idx]] = True
        hits = in_delta[values[concat_ranges(starts[candidates], lengths[candidates])]]
        in_delta[deltas[text_idx]] = False
        overlaps = np.diff(
            lengths_to_offsets(hits)[lengths_to_offsets(lengths[candidates])]
        )
        diff_sizes = lengths[text_idx] + lengths[candidates] - 2 * overlaps
        total_sizes = set_sizes[text_idx] + set_sizes[candidates]
        yield text_idx, candidates, (total_sizes - diff_sizes) / (
            total_sizes + diff_sizes
        )


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return per-text shingle offsets and one array of words for each position within a shingle.

    A text shorter than ``shingle_size`` produces a single zero-padded shingle.
    """
    lengths = np.diff(offsets)
    padding = np.maximum(shingle_size - lengths, 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    counts = lengths + padding - shingle_size + 1
    starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    return lengths_to_offsets(counts), (
        words[pos:][starts] for pos in range(shingle_size)
    )
