"""Test the filter audit against a brute-force run of every filter order. All texts are synthetic."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from musterbook.crosscheck import to_equivalent_sql
from musterbook.errors import InputError
from musterbook.llm import queries
from musterbook.llm.filter_audit import (
    LATER_COPY,
    audit_filters,
    count_survivors_gray_code,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS

SCHEMA = "doc_id bigint, text string, source string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        n for n, other, _ in rows if (other or "") == text and None not in (n, doc_id)
    ]
    failures = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text),
        any(n < doc_id for n in same_text_ids),
    ]
    return {filter_id for filter_id, failed in zip("ABCDE", failures) if failed}


def audit_all_filter_orders(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    for partition in {source or "" for *_, source in rows}:
        docs = [
            (n, get_failed_filters(n, text, rows))
            for n, text, source in rows
            if (source or "") == partition
        ]
        steps = []
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                dropped = [n for n, failed in remaining if filter_id in failed]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in docs) - len(
                    dropped
                )
                unique = sum(failed == {filter_id} for _, failed in docs)
                label_counts = [
                    sum(n in ids for n in dropped) for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        filter_id,
                        order,
                        step,
                        len(remaining),
                        len(dropped),
                        redundant,
                        unique,
                        *label_counts,
                    )
                )
        shapley = {
            filter_id: sum(row[4] for row in steps if row[0] == filter_id)
            for filter_id in "ABCDE"
        }
        yield from ((partition, *row, shapley[filter_id]) for filter_id, *row in steps)


@pytest.mark.parametrize("filters", [1, 3, 5, 7])
def test_gray_code_counts_match_brute_force_for_every_filter_subset(filters):
    counts = np.random.default_rng(filters).integers(0, 9, (1 << filters, 4, 3))
    masks = np.arange(len(counts))
    expected = [counts[masks & applied == 0].sum(axis=0) for applied in masks]
    assert np.array_equal(count_survivors_gray_code(counts), expected)


def test_all_filter_masks_and_threshold_boundaries(spark):
    rng, texts = random.Random(0), [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "a b\x0bc " * 25,
        None,
        "",
    ]
    texts += [" ".join(map(str, range(count))) for count in (49, 50)]
    texts += [" ".join(str(n % distinct) for n in range(100)) for distinct in (64, 65)]
    for mask in range(16):
        words = [
            f"w{n % (3 if mask & 2 else 99)}" for n in range(20 if mask & 1 else 60)
        ]
        texts.append(
            " ".join(words).replace("w", "wW"[mask >> 2 & 1]) + "|" * (mask >> 3)
        )
    rows = [
        (n, text, rng.choice(["a", "b", "", None])) for n, text in enumerate(texts * 3)
    ]
    labels = [
        (rng.randrange(90), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(70)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert_same_rows(
        audit_filters(docs, labels_df), audit_all_filter_orders(rows, labels)
    )


def test_custom_filters_and_partition_column(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (2, "x", "a"), (4, "y", "a")], SCHEMA)
    filters = {"K": LATER_COPY, "X": "text = 'x'"}
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    audit = audit_filters(
        docs.selectExpr("*", "7 AS `a year`"), labels_df, filters, "a year"
    )
    assert_same_rows(
        audit.filter("part = '7'").select(
            "filter_order", "step", "kept", "redundant", "shapley"
        ),
        [
            ("KX", 1, 2, 0, 1),
            ("KX", 2, 1, 1, 3),
            ("XK", 1, 1, 0, 3),
            ("XK", 2, 1, 1, 1),
        ],
    )
    with pytest.raises(InputError, match="letter"):
        audit_filters(docs, labels_df, {"short": "size(words) < 3"})


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels = [(4, 1, 0), (4, 0, 1), (None, 1, 1), (8, 1, None)]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA).selectExpr(
        "*", "1 AS mask", "2 AS part"
    )
    audit = audit_filters(odd_docs.selectExpr("*", "string(NULL) AS source"), labels_df)
    assert_same_rows(
        audit, audit_all_filter_orders([(*row, None) for row in EDGE_CASE_ROWS], labels)
    )
    assert (
        audit_filters(no_docs.selectExpr("*", "'a' AS source"), labels_df).collect()
        == []
    )


def test_filter_interactions_query_matches_sql(spark, small_dir):
    query = queries.filter_interactions
    assert_matches_sql(query(spark, small_dir), to_equivalent_sql(query), small_dir)
