"""Exact set-similarity join with prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import evaluate_once
from musterbook.operators.joins import left_join_lookup, splittable_join

# Relax the filters so that floating-point rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9


def jaccard_join(
    probes: DataFrame,
    probe_id: str,
    catalog: DataFrame,
    catalog_id: str,
    threshold: float,
) -> DataFrame:
    """Return all ID pairs whose token sets have a Jaccard ``similarity`` of at least ``threshold``.

    Both inputs need a unique ID and ``tokens``, an array of distinct strings. With tokens sorted by
    ascending frequency, any qualifying pair must share a token in their prefixes. Joining only on
    prefix tokens avoids generating candidates from frequent tokens, without missing any pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    relaxed_threshold = f"{threshold - _EPSILON}D"
    token_counts = (
        catalog.selectExpr("explode(tokens) AS token").groupBy("token").count()
    )

    def explode_prefix_tokens(df: DataFrame, id_col: str, side: str) -> DataFrame:
        tokens = left_join_lookup(
            df.selectExpr(id_col, "explode(tokens) AS token"), token_counts, ["token"]
        )
        sorted_tokens = expr(
            "sort_array(collect_list(struct(count, token))).token AS ordered"
        )
        prefix = f"slice(ordered, 1, size(ordered) - int(ceil(size(ordered) * {relaxed_threshold})) + 1)"
        return (
            tokens.groupBy(id_col)
            .agg(sorted_tokens)
            .selectExpr(
                id_col,
                f"size(ordered) AS {side}_size",
                f"posexplode({prefix}) AS ({side}_skipped, token)",
            )
        )

    # Positional filter: the overlap is limited to the first shared token and the tokens after it.
    max_overlap = "least(probe_size - probe_skipped, entry_size - entry_skipped)"
    candidates = splittable_join(
        explode_prefix_tokens(probes, probe_id, "probe"),
        explode_prefix_tokens(catalog, catalog_id, "entry"),
        ["token"],
        "inner",
        f"{max_overlap} >= {relaxed_threshold} * (probe_size + entry_size - {max_overlap})",
    )
    pairs = candidates.selectExpr(probe_id, catalog_id).distinct()
    pairs = left_join_lookup(
        pairs, probes.selectExpr(probe_id, "tokens AS probe"), [probe_id]
    )
    pairs = left_join_lookup(
        pairs, catalog.selectExpr(catalog_id, "tokens AS entry"), [catalog_id]
    )
    similarity = "shared / (size(probe) + size(entry) - shared) AS similarity"
    return (
        pairs.selectExpr(
            "*", f"{evaluate_once('size(array_intersect(probe, entry))')} AS shared"
        )
        .selectExpr(probe_id, catalog_id, similarity)
        .filter(f"similarity >= {threshold}D")
    )
