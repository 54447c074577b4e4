"""Test the manifest against a reference Merkle tree. All documents are synthetic."""

import random
import re

import pytest

from musterbook.errors import InputError
from musterbook.llm.manifest import (
    ManifestConfig,
    audit_copy,
    build_manifest,
    find_unlisted_rows,
    verify_copy,
)
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    compute_root_from_proof,
    leaf_of,
    build_expected_manifest,
)
from tests.llm.made_up import EDGE_CASE_ROWS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def generate_rows(language_counts):
    rng = random.Random(0)
    languages = [
        language for language, count in language_counts.items() for _ in range(count)
    ]
    return [(rng.randint(-(2**62), 2**62), "web", lang, 2, "né") for lang in languages]


def expected_entries(rows, arity=2):
    return [(row[0], *entry) for row, *entry in build_expected_manifest(rows, arity)]


@pytest.mark.parametrize(("arity", "block_levels"), [(2, 10), (2, 2), (3, 2)])
def test_digests_and_proofs_are_independent_of_block_size(spark, arity, block_levels):
    # The last two language names sort differently by UTF-8 bytes than by UTF-16 code units.
    rows = generate_rows({None: 3, "": 1, "a": 2, "b": 16, "c": 17, "￮": 81, "😀": 4})
    config = ManifestConfig(arity=arity, block_levels=block_levels)
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), config)
    assert_same_rows(manifest, expected_entries(rows, arity))


def test_single_row_root_equals_leaf_hash(spark):
    (row,) = generate_rows({"a": 1})
    manifest = build_manifest(spark.createDataFrame([row], SCHEMA))
    assert_same_rows(manifest, [(row[0], *[leaf_of(row)] * 3, [])])


def test_builds_proofs_across_partitions_without_joins(spark, configured, executed):
    rows = generate_rows({"a": 2_500, "b": 5})
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
        (plan,) = executed(lambda: assert_same_rows(manifest, expected_entries(rows)))
    assert not re.search("Join|Window|Python|SinglePartition", plan)


def test_distinguishes_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "web", "ab"[n % 2], 1, "x") for n in range(9)]
    changed = (0, "web", "a", 1, "y")
    moved = (1, "web", None, 1, "x")
    added = (9, "", "a", 0, "")
    docs, copy_df = (
        spark.createDataFrame(data, SCHEMA)
        for data in (rows, [changed, moved, *rows[3:], added])
    )
    build_manifest(docs).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    copy_by_id = {**dict(enumerate(rows)), 0: changed, 1: moved, 2: None}
    expected = [
        (
            row[0],
            copy_by_id[row[0]]
            and compute_root_from_proof(leaf_of(copy_by_id[row[0]]), proof),
            row[0] > 2,
        )
        for row, *_, proof in build_expected_manifest(rows)
    ]
    for result in (verify_copy(manifest, copy_df), audit_copy(docs, copy_df)):
        assert_same_rows(result.select("doc_id", "folded_root", "verified"), expected)
    unlisted = [(row[0], leaf_of(row)) for row in (changed, moved, added)]
    assert_same_rows(find_unlisted_rows(manifest, copy_df), unlisted)


def test_handles_edge_case_rows(odd_docs, no_docs):
    extra_columns = (
        "IF(doc_id > 3, '-', NULL) source",
        "IF(doc_id < 5, 'aa', NULL) lang",
        "doc_id n_chars",
    )
    rows = [
        (n, "-" if n and n > 3 else None, "aa" if n and n < 5 else None, n, text)
        for n, text in EDGE_CASE_ROWS
    ]
    docs = odd_docs.selectExpr("*", *extra_columns)
    empty_df = no_docs.selectExpr("*", *extra_columns)
    expected = [(*entry, entry[3], True) for entry in expected_entries(rows)]
    assert_same_rows(audit_copy(docs, docs), expected)
    assert audit_copy(empty_df, docs).collect() == []


@pytest.mark.parametrize(
    "scheme",
    [ManifestConfig(arity=1), ManifestConfig(block_levels=0), ManifestConfig(arity=16)],
)
def test_rejects_config_with_invalid_block_size(spark, scheme):
    with pytest.raises(InputError, match="block"):
        build_manifest(spark.createDataFrame([], SCHEMA), scheme)
