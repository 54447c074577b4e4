"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Examples are stored in blocks, and the index records each term's maximum weight per block, giving
an upper bound on the block's scores. A query scores the block with the highest bound first, then
only blocks whose bound reaches the current k-th best score (Ding and Suel, 2011; Mallia, Suel and
Tonellotto, 2024).
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import concat_ranges

BLOCK_SIZE = 128

# Scores are rounded to this many digits, so that equal vectors tie.
_DIGITS = 12
# Terms that occur in more than this fraction of the examples are scored as dense rows.
_DENSE_SHARE = 0.05
_SCORES_PER_BATCH = 1 << 19


class SparseRows(NamedTuple):
    """The positive entries of a matrix with ``count`` rows, in COO format sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def part(self, start: int, stop: int) -> SparseRows:
        """Return the rows in ``[start, stop)``, reindexed from 0."""
        span = slice(*np.searchsorted(self.rows, [start, stop]))
        return SparseRows(
            stop - start, self.rows[span] - start, self.columns[span], self.values[span]
        )


class BlockMaxIndex:
    """An inverted index over ``examples``, whose columns are terms.

    Similar examples should be adjacent for block pruning to be effective.
    """

    def __init__(self, examples: SparseRows, n_terms: int) -> None:
        self._blocks = examples.count // BLOCK_SIZE + 1
        order = np.argsort(examples.columns, kind="stable")
        terms = examples.columns[order].astype(np.int64)
        self._examples = examples.rows[order].astype(np.int32)
        self._weights = examples.values[order]

        # A run is the postings of one term in one block.
        runs, starts = np.unique(
            terms * self._blocks + self._examples // BLOCK_SIZE, return_index=True
        )
        self._run_starts = np.append(starts, len(terms)).astype(np.int32)
        self._term_runs = np.searchsorted(runs // self._blocks, np.arange(n_terms + 1))
        is_dense = (
            np.bincount(terms, minlength=n_terms)
            > _DENSE_SHARE * self._blocks * BLOCK_SIZE
        )
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1).astype(
            np.int32
        )

    def nearest(
        self, queries: SparseRows, k: int, are_examples: bool = False
    ) -> SparseRows:
        """Return each query's top ``k`` examples with positive cosine similarity, highest first.

        Ties with the k-th score are included. Set ``are_examples`` when the queries are the indexed
        examples, in the same order, to exclude self-matches.
        """
        batch_size = max(_SCORES_PER_BATCH // (self._blocks * BLOCK_SIZE), 1)
        matches = []
        for start in range(0, max(queries.count, 1), batch_size):
            batch = queries.part(start, min(start + batch_size, queries.count))
            cosines = self._cosines(batch, k + are_examples)
            if are_examples:
                np.fill_diagonal(cosines[:, start:], 0)
            rows, examples = np.nonzero(
                (cosines >= _kth_best(cosines, k)) & (cosines > 0)
            )
            matches.append((rows + start, examples, cosines[rows, examples]))
        rows, examples, cosines = map(np.concatenate, zip(*matches))
        order = np.lexsort([-cosines, rows])
        return SparseRows(queries.count, rows[order], examples[order], cosines[order])

    def _cosines(self, queries: SparseRows, k: int) -> np.ndarray:
        """Compute query-example cosines, leaving 0 in blocks that cannot reach the top ``k``."""
        dense, dense_maxima, run_blocks, run_maxima = self._unpacked
        dense_ids = self._dense_rows[queries.columns]
        dense_queries = np.zeros((queries.count, dense.shape[1]))
        dense_queries[queries.rows[dense_ids >= 0], dense_ids[dense_ids >= 0]] = (
            queries.values[dense_ids >= 0]
        )

        rows, terms, weights = (entries[dense_ids < 0] for entries in queries[1:])
        counts = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], counts)
        rows, weights = np.repeat(rows, counts), np.repeat(weights, counts)
        bound_indices = rows * self._blocks + run_blocks[runs]
        bounds = dense_queries @ dense_maxima
        bounds += np.bincount(
            bound_indices, weights * run_maxima[runs], bounds.size
        ).reshape(bounds.shape)
        cosines = np.zeros((queries.count, self._blocks, BLOCK_SIZE))

        def score_blocks(block_mask: np.ndarray) -> None:
            for block, query_mask in enumerate(block_mask.T):
                cosines[query_mask, block] = dense_queries[query_mask] @ dense[block]
            selected = np.flatnonzero(block_mask.ravel()[bound_indices])
            starts = self._run_starts[runs[selected]]
            sizes = self._run_starts[runs[selected] + 1] - starts
            postings = concat_ranges(starts, sizes)
            indices = (
                np.repeat(rows[selected] * self._blocks * BLOCK_SIZE, sizes)
                + self._examples[postings]
            )
            products = np.repeat(weights[selected], sizes) * self._weights[postings]
            cosines[:] += np.bincount(indices, products, cosines.size).reshape(
                cosines.shape
            )

        is_top_block = np.arange(self._blocks) == bounds.argmax(axis=1, keepdims=True)
        score_blocks(is_top_block)
        threshold = _kth_best(cosines[is_top_block], k) - 10.0 ** (1 - _DIGITS)
        score_blocks(~is_top_block & (bounds > 0) & (bounds >= threshold))
        return cosines.reshape(queries.count, self._blocks * BLOCK_SIZE).round(_DIGITS)

    @cached_property
    def _unpacked(self) -> tuple[np.ndarray, ...]:
        """The dense term weights and their maxima per block, and each run's block and max weight."""
        sizes = np.diff(self._run_starts[self._term_runs])
        dense_ids, (blocks, slots) = np.repeat(self._dense_rows, sizes), np.divmod(
            self._examples, BLOCK_SIZE
        )
        dense = np.zeros(
            (self._blocks, np.count_nonzero(self._dense_rows >= 0), BLOCK_SIZE)
        )
        dense[
            blocks[dense_ids >= 0], dense_ids[dense_ids >= 0], slots[dense_ids >= 0]
        ] = self._weights[dense_ids >= 0]
        starts = self._run_starts[:-1]
        run_maxima = np.maximum.reduceat(self._weights, starts)
        return dense, dense.max(axis=2).T, blocks[starts], run_maxima

    def __getstate__(self) -> dict:
        """Exclude the cached arrays from pickling; each task rebuilds them from the postings."""
        return {
            name: value for name, value in vars(self).items() if name != "_unpacked"
        }


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th highest score as a column vector, or 0 if there are too few."""
    if k > scores.shape[1]:
        return np.zeros((len(scores), 1))
    return np.partition(scores, -k, axis=1)[:, -k, None]
