"""Build and verify a table's Merkle manifest: one root digest and an inclusion proof per row.

The digits of a leaf's rank encode its path in the tree. Each bounded-size block is aggregated one
digit at a time, least significant first, with each parent nesting its children in a struct. Block
digests are rolled up the same way, tier by tier. Proofs are then built top-down: ``transform``
attaches each child's siblings and an explode unnests the next level, so no proof needs a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from musterbook.errors import InputError
from musterbook.functions.sql import listed, evaluate_once, quoted
from musterbook.llm.frames import materialize
from musterbook.operators.columns import require_columns, union_by_name
from musterbook.operators.joins import left_join_lookup
from musterbook.operators.ranking import rank_rows

# Block size is capped because each block is rolled up into a single row.
MAX_BLOCK_LEAVES = 1 << 14

_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before STRING, after STRING>>)"


class ManifestConfig(NamedTuple):
    """The columns a manifest covers and the shape of its Merkle tree.

    A leaf is the SHA-256 of a row's ``fields``, each encoded as ``-`` if null, or otherwise as its
    UTF-8 byte length, ``:`` and its text. Leaves are partitioned by ``group`` and sorted by
    ``doc_id``. Until one node remains, each run of ``arity`` nodes (the last may be shorter) is
    replaced by the SHA-256 of their hex digests. The group subroots, nulls first, are combined into
    the root the same way. ``block_levels`` is the number of levels rolled up per shuffle and does
    not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2
    block_levels: int = 10


class _Tier(NamedTuple):
    """Materialized blocks: one ``node`` per ``tree`` and ``block``, nested ``levels`` deep."""

    blocks: DataFrame
    levels: int


def build_manifest(
    docs: DataFrame, config: ManifestConfig = ManifestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, group ``subroot``, ``root`` and ``proof`` for each input row.

    The proof has one step per level from the leaf up, with the siblings ``before`` and ``after``
    the path. Null and empty texts hash differently, and long texts are not truncated. Null ids sort
    first, and ties are broken by leaf digest. Duplicate rows each get their own leaf. Columns not
    covered by ``config`` are ignored. Empty input produces empty output.
    """
    return _with_proofs(_leaves(docs, config), config)


def verify_copy(
    manifest: DataFrame, copy: DataFrame, config: ManifestConfig = ManifestConfig()
) -> DataFrame:
    """Verify ``copy`` against a manifest, adding ``folded_root`` and ``verified`` to its entries.

    Each entry's root is recomputed from its proof and the leaf of the matching row in the copy. An
    identical row is preferred, then the changed row with the same id and the lowest leaf. If no row
    matches, ``folded_root`` is null and ``verified`` is false.
    """
    return _verify_proofs(_with_copy_leaves(manifest, copy, config))


def audit_copy(
    docs: DataFrame, copy: DataFrame, config: ManifestConfig = ManifestConfig()
) -> DataFrame:
    """Like :func:`verify_copy` on the manifest of ``docs``, but never shuffles completed proofs."""
    leaves = materialize(_leaves(docs, config))
    return _verify_proofs(_with_proofs(_with_copy_leaves(leaves, copy, config), config))


def find_unlisted_rows(
    manifest: DataFrame, copy: DataFrame, config: ManifestConfig = ManifestConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for the distinct rows changed or added in ``copy``."""
    return (
        _diff_leaves(manifest, copy, config).filter("in_copy").select("doc_id", "leaf")
    )


def _leaves(docs: DataFrame, config: ManifestConfig) -> DataFrame:
    if (
        config.arity < 2
        or not 1 < config.arity**config.block_levels <= MAX_BLOCK_LEAVES
    ):
        raise InputError(
            f"a node needs 2 children or more, and a block {MAX_BLOCK_LEAVES} at most"
        )
    require_columns(
        docs, ["doc_id", config.group, *config.fields], "the table of documents"
    )
    values = (f"string({quoted(field)})" for field in config.fields)
    encoded = listed(
        f"coalesce(octet_length({value}) || ':' || {value}, '-')" for value in values
    )
    tree = f"named_struct('name', {quoted(config.group)}) AS tree"
    return docs.selectExpr("doc_id", tree, f"sha2(concat({encoded}), 256) AS leaf")


def _diff_leaves(
    entries: DataFrame, copy: DataFrame, config: ManifestConfig
) -> DataFrame:
    """Return each ``leaf`` present on only one side, with its ``doc_id`` and ``in_copy`` flag."""
    return (
        entries.selectExpr("doc_id", "leaf", "false AS in_copy")
        .union(_leaves(copy, config).selectExpr("doc_id", "leaf", "true"))
        .groupBy("doc_id", "leaf")
        .agg(
            expr("bool_or(in_copy) AS in_copy"), expr("bool_or(NOT in_copy) AS listed")
        )
        .filter("in_copy != listed")
    )


def _with_copy_leaves(
    entries: DataFrame, copy: DataFrame, config: ManifestConfig
) -> DataFrame:
    """Add ``copy_leaf``, the leaf digest of each entry's matching row in ``copy``."""
    differences = materialize(_diff_leaves(entries, copy, config))
    changed = (
        differences.filter("in_copy")
        .groupBy("doc_id")
        .agg(expr("min(leaf) AS copy_leaf"))
    )
    missing = left_join_lookup(differences.filter("listed"), changed, ["doc_id"])
    return left_join_lookup(
        entries, missing.select("leaf", "listed", "copy_leaf"), ["leaf"]
    ).selectExpr(
        *map(quoted, entries.columns), "IF(listed, copy_leaf, leaf) AS copy_leaf"
    )


def _verify_proofs(entries: DataFrame) -> DataFrame:
    parent_digest = "sha2(step.before || node || step.after, 256)"
    computed_root = f"aggregate(proof, copy_leaf, (node, step) -> {parent_digest})"
    return entries.selectExpr(
        "* EXCEPT (copy_leaf)", f"{evaluate_once(computed_root)} AS folded_root"
    ).selectExpr("*", "folded_root <=> root AS verified")


def _with_proofs(leaves: DataFrame, config: ManifestConfig) -> DataFrame:
    """Replace each leaf's ``tree`` column with its ``subroot``, ``root`` and ``proof``."""
    # The row number is a tiebreaker that spreads the sort of many identical rows across tasks.
    items = materialize(
        leaves.selectExpr(
            *("tree", "leaf AS digest", "struct(* EXCEPT (tree)) AS item"),
            "monotonically_increasing_id() AS row_no",
        )
    )
    lower_tiers, subroots = _build_tiers(
        rank_rows(items, ["item.doc_id", "digest", "row_no"], "tree"), config
    )
    subroots = rank_rows(subroots.select("tree", "item", "digest"), ["tree"])
    upper_tiers, root = _build_tiers(subroots.withColumn("tree", lit(0)), config)

    proofs = root.selectExpr(
        "item", "digest", "digest AS root", f"{_EMPTY_PROOF} AS proof"
    )
    for tier in reversed(upper_tiers):
        proofs = _expand_proofs(tier, proofs, config.arity)
    proofs = proofs.selectExpr("*", "digest AS subroot")
    for tier in reversed(lower_tiers):
        proofs = _expand_proofs(tier, proofs, config.arity)
    return proofs.select("item.*", "subroot", "root", "proof")


def _build_tiers(
    nodes: DataFrame, config: ManifestConfig
) -> tuple[list[_Tier], DataFrame]:
    """Roll up ranked nodes to one root per ``tree``, and return the tiers and the roots.

    Above the first tier, a node's ``item`` identifies the block it represents.
    """
    tiers, max_group_size = [], nodes.selectExpr("max(group_size)").first()[0] or 0
    while max_group_size > 1:
        levels = sum(
            config.arity**level < max_group_size for level in range(config.block_levels)
        )
        block_size = config.arity**levels
        tiers.append(_Tier(materialize(_roll_up(nodes, levels, config.arity)), levels))
        max_group_size = -(-max_group_size // block_size)
        nodes = tiers[-1].blocks.selectExpr(
            *(
                "tree",
                "block AS rank",
                f"(group_size + {block_size - 1}) DIV {block_size} AS group_size",
            ),
            *("struct(tree, block) AS item", "node.digest"),
        )
    return tiers, nodes


def _roll_up(nodes: DataFrame, levels: int, arity: int) -> DataFrame:
    """Aggregate each block's nodes into a nested subtree, using one shuffle for all levels."""
    block_cols = ["tree", "block", "group_size"]
    digit_cols = [f"digit{n}" for n in range(levels)]
    df = nodes.selectExpr(
        *("tree", f"rank DIV {arity**levels} AS block", "group_size"),
        *(
            f"int(rank DIV {arity**n} % {arity}) AS {digit}"
            for n, digit in enumerate(digit_cols)
        ),
        "struct(digest, item) AS node",
    ).repartition("tree", "block")
    for level, digit in enumerate(digit_cols):
        parent_digest = "sha2(array_join(children.digest, ''), 256)"
        digest = f"IF({_has_multiple_nodes(level, arity)}, {parent_digest}, children[0].digest) AS digest"
        df = (
            df.groupBy(*block_cols, *digit_cols[level + 1 :])
            .agg(
                expr(
                    f"sort_array(collect_list(struct({digit}, node))).node AS children"
                )
            )
            .selectExpr("* EXCEPT (children)", f"struct({digest}, children) AS node")
        )
    return df


def _has_multiple_nodes(level: int, arity: int) -> str:
    """Build a SQL predicate that a tree has multiple nodes at ``level``.

    A single remaining node is promoted without rehashing.
    """
    return f"group_size > {arity**level}"


def _expand_proofs(tier: _Tier, proofs: DataFrame, arity: int) -> DataFrame:
    """Expand the proofs of a tier's blocks into proofs for the items they contain."""
    block_proofs = proofs.selectExpr(
        "item.*", "struct(* EXCEPT (item, digest)) AS above"
    )
    df = (
        union_by_name(tier.blocks, block_proofs)
        .groupBy("tree", "block")
        .agg(
            *(
                expr(f"any_value({c}, true) AS {c}")
                for c in ("group_size", "node", "above")
            )
        )
        .select("group_size", "node", "above.*")
    )
    siblings = "array_join(slice(node.children.digest, {}, {}), '')".format
    step = (
        f"struct({siblings(1, 'at')} AS before, {siblings('at + 2', arity)} AS after)"
    )
    for level in reversed(range(tier.levels)):
        proof = (
            f"IF({_has_multiple_nodes(level, arity)}, array({step}) || proof, proof)"
        )
        child_with_proof = f"struct(child AS node, {proof} AS proof)"
        children = f"transform(node.children, (child, at) -> {child_with_proof})"
        df = df.selectExpr("* EXCEPT (node, proof)", f"inline({children})")
    return df.selectExpr("node.*", "* EXCEPT (node, group_size)")
