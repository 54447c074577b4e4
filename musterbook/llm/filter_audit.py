"""Audit the overlap between document filters and what each removes under every filter ordering.

A single pass over the texts assigns each document a bitmask of the filters it fails, and Spark
counts the documents by part and mask. The surviving documents depend only on which filters were
applied, so all filter subsets are enumerated in Gray code order, toggling one filter at a time.
Each step of each ordering is then the difference between the survivor counts of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.functions.sql import listed, evaluate_once, quoted
from musterbook.llm.frames import checked, materialize
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import left_join_lookup

# Sentinel condition for exact deduplication: a document fails if a smaller id has the same text.
LATER_COPY = "later copy"

# Maps each filter's letter to its failure condition, a SQL predicate on ``text`` and ``words``.
FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": LATER_COPY,
}
# Seven filters already produce 5,040 permutations.
MAX_FILTERS = 7

_COUNTS = ("documents", "good", "toxic")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part_col: str = "source",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and 1-based ``step``.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. Of the
    latter, ``good_lost`` and ``toxic_lost`` count the ones flagged in ``labels`` (``doc_id``,
    ``quality``, ``toxic``). ``redundant`` counts documents that fail the step's filter but were
    already dropped, and ``unique_fails`` those that fail only this filter. ``shapley`` sums the
    filter's removals over all orderings, i.e. its Shapley value times the number of orderings.

    A null text or part is treated as empty, words are split on ASCII whitespace, and long texts
    are not truncated. Duplicate rows are all counted and, since they share an id, none is a later
    copy of another. A null id has no label and is neither earlier nor later than any other id. An
    id with multiple labels is flagged if any of them is. Other columns are ignored, and empty
    input yields empty output.
    """
    mask_counts = count_by_failure_mask(docs, labels, filters, part_col)
    return expand_filter_orders(
        count_subset_survivors(mask_counts, len(filters)), "".join(filters)
    )


def count_by_failure_mask(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part_col: str = "source",
) -> DataFrame:
    """Count ``documents``, ``good`` and ``toxic`` by ``part`` and ``mask`` of failed filters."""
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(n) == 1 and n.isalpha() for n in filters
    ):
        raise InputError(
            f"there must be from 1 to {MAX_FILTERS} filters, each named by a letter"
        )
    filter_bits = [(1 << i, cond) for i, cond in enumerate(filters.values())]
    mask_terms = [
        f"IF({cond}, {bit}, 0)" for bit, cond in filter_bits if cond != LATER_COPY
    ]
    duplicate_bits = sum(bit for bit, cond in filter_bits if cond == LATER_COPY)
    words_expr = r"array_remove(split(regexp_replace(text, r'[\t-\r]', ' '), ' '), '')"
    doc_masks = materialize(
        require_columns(checked(docs), [part_col], "the table of documents")
        .selectExpr(
            "doc_id",
            f"coalesce(string({quoted(part_col)}), '') AS part",
            "coalesce(text, '') AS text",
        )
        .selectExpr("*", f"{evaluate_once(words_expr)} AS words")
        .selectExpr(
            *("doc_id", "part", "unhex(sha2(text, 256)) AS digest"),
            f"{' + '.join(mask_terms) or 0} AS mask",
        )
    )
    # Including the id in the join key avoids skew: a large duplicate group spreads over all tasks.
    first_docs = doc_masks.groupBy("digest").agg(
        expr("min(doc_id) AS doc_id"), expr("true AS first")
    )
    label_flags = (
        require_columns(labels, ["doc_id", "quality", "toxic"], "the table of labels")
        .groupBy("doc_id")
        .agg(
            expr("any(int(quality) = 1) AS good"), expr("any(int(toxic) = 1) AS toxic")
        )
    )
    return (
        left_join_lookup(
            left_join_lookup(doc_masks, first_docs, ["digest", "doc_id"]),
            label_flags,
            ["doc_id"],
        )
        .groupBy(
            "part",
            expr(f"mask + IF(first OR doc_id IS NULL, 0, {duplicate_bits}) AS mask"),
        )
        .agg(
            *map(
                expr,
                ["count(*) documents", "count_if(good) good", "count_if(toxic) toxic"],
            )
        )
    )


def count_subset_survivors(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    """Count the surviving ``documents``, ``good`` and ``toxic`` per ``part`` and filter subset."""
    parts = mask_counts.groupBy("part").agg(
        expr(f"collect_list(struct(mask, {listed(_COUNTS)}))")
    )
    schema = listed(["part STRING", *(f"{name} ARRAY<BIGINT>" for name in _COUNTS)])
    return parts.mapInArrow(partial(_count_survivors_per_part, n_filters), schema)


def _count_survivors_per_part(
    n_filters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for parts, count_lists in (batch.columns for batch in batches):
        masks, *counts = (
            column.to_numpy() for column in count_lists.flatten().flatten()
        )
        mask_counts = np.zeros((1 << n_filters, len(parts), len(counts)), np.int64)
        mask_counts[masks, pc.list_parent_indices(count_lists).to_numpy()] = np.stack(
            counts, axis=1
        )
        subset_counts = [
            pa.array(list(count), pa.list_(pa.int64()))
            for count in count_survivors_gray_code(mask_counts).T
        ]
        yield pa.record_batch([parts, *subset_counts], ["part", *_COUNTS])


def count_survivors_gray_code(mask_counts: np.ndarray) -> np.ndarray:
    """Count the survivors of each filter subset, given counts indexed by failure mask on axis 0.

    Tracks how many of the currently applied filters each mask fails. A mask's counts are subtracted
    from the running total when that number becomes nonzero and added back when it returns to zero.
    """
    masks = np.arange(len(mask_counts))
    active_failures = np.zeros(len(mask_counts), np.int64)
    subset_counts = np.empty_like(mask_counts)
    subset_counts[0] = survivors = mask_counts.sum(axis=0)
    applied_mask = 0
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        applied_mask ^= toggled_bit
        failing = masks & toggled_bit > 0
        if applied_mask & toggled_bit:
            survivors = survivors - mask_counts[failing & (active_failures == 0)].sum(
                axis=0
            )
            active_failures += failing
        else:
            active_failures -= failing
            survivors = survivors + mask_counts[failing & (active_failures == 0)].sum(
                axis=0
            )
        subset_counts[applied_mask] = survivors
    return subset_counts


def expand_filter_orders(subset_counts: DataFrame, filter_letters: str) -> DataFrame:
    """Build the :func:`audit_filters` rows from differences between each part's subset counts."""
    n_filters = len(filter_letters)
    full_mask = (1 << len(filter_letters)) - 1
    orderings = ",".join(map("".join, permutations(filter_letters)))
    # By subset size: the number of orderings in which exactly that subset precedes a given filter.
    shapley_weights = listed(
        f"{factorial(n) * factorial(n_filters - 1 - n)}L" for n in range(n_filters)
    )

    def mask_expr(comparison: str) -> str:
        conditions = (
            f"instr(filter_order, '{letter}') {comparison}" for letter in filter_letters
        )
        return " + ".join(
            f"IF({cond}, {1 << i}, 0)" for i, cond in enumerate(conditions)
        )

    def removed_expr(count_col: str, prior_mask: str = "earlier") -> str:
        return f"({count_col}[{prior_mask}] - {count_col}[{prior_mask} | own])"

    shapley_term = f"array({shapley_weights}, 0L)[bit_count(others)] * {removed_expr('documents', 'others')}"
    return (
        subset_counts.selectExpr(
            "*", f"explode(split('{orderings}', ',')) AS filter_order"
        )
        .selectExpr("*", f"explode(sequence(1, {n_filters})) AS step")
        .selectExpr(
            "*", f"{mask_expr('< step')} AS earlier", f"{mask_expr('= step')} AS own"
        )
        .selectExpr(
            *("part", "filter_order", "step"),
            "documents[earlier | own] AS kept",
            f"{removed_expr('documents')} AS removed",
            f"{removed_expr('documents', '0')} - {removed_expr('documents')} AS redundant",
            f"{removed_expr('documents', f'({full_mask} - own)')} AS unique_fails",
            f"{removed_expr('good')} AS good_lost",
            f"{removed_expr('toxic')} AS toxic_lost",
            f"aggregate(sequence(0, {full_mask}), 0L, (sum, others) -> sum + {shapley_term}) AS shapley",
        )
    )
