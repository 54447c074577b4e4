"""Test line deduplication against an all-pairs comparison of synthetic lines."""

import random
import re

import numpy as np
import pytest

from musterbook.llm import line_keys, line_links, line_pages, lines, queries, word_edits
from tests.compare import assert_same_rows
from tests.llm.brute_force import edit_distance, cluster_all_pairs
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def words_of(line):
    return re.findall(r"\w+", line.lower())


def expected_removals(rows, similarity=0.8):
    def is_match(a, b):
        min_len, max_len = sorted((len(a), len(b)))
        max_edits = (1 - similarity) * max_len + 1e-9
        # Each word missing from the other line requires at least one edit.
        if max_len - min_len > max_edits or len(set(a).difference(b)) > max_edits:
            return False
        return a == b or edit_distance(a, b) <= max_edits

    occurrences = [
        (doc_id, line_no, words)
        for doc_id, text in sorted(rows)
        for line_no, words in enumerate(map(words_of, text.split("\n")))
        if words
    ]
    _, roots = cluster_all_pairs([words for *_, words in occurrences], is_match)
    return [occurrence[:2] for n, occurrence in enumerate(occurrences) if roots[n] != n]


def explode_removed_lines(df):
    return df.selectExpr("doc_id", "explode(removed_lines)")


@pytest.mark.parametrize("similarity", [0.8, 0.5, 0.3])
def test_exact_search_finds_duplicates_at_max_edit_distance(spark, similarity):
    rng, texts = random.Random(0), []
    for length in [*range(1, 32), 57, 100]:
        for edit_ops in ("r", "i", "d", "rid"):
            for extra_edits in (0, 1):
                words = [
                    f"w{len(texts)}x{rng.randrange(2 * length)}" for _ in range(length)
                ]
                texts.append(" ".join(words))
                max_len = length / similarity if edit_ops == "i" else length
                num_edits = int((1 - similarity) * max_len + 1e-9) + extra_edits
                # Evenly spaced edits preserve the fewest adjacent word pairs.
                for n in reversed(range(num_edits)):
                    pos = n * length // num_edits
                    op = rng.choice(edit_ops)
                    words[pos : pos + (op != "i")] = [f"e{len(texts)}x{n}"] * (
                        op != "d"
                    )
                texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = expected_removals(rows, similarity)
    assert 100 < len(expected) < len(rows) / 2
    result = lines.dedup_lines(documents(spark, rows), similarity, min_blocks=None)
    assert_same_rows(explode_removed_lines(result), expected)


def test_deduplicates_lines_with_small_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(1, 12)))) for n in range(400)
    ]
    result = lines.dedup_lines(documents(spark, rows), min_blocks=None)
    assert_same_rows(explode_removed_lines(result), expected_removals(rows))


def test_finds_near_duplicates_among_lines_with_shared_passage(spark):
    texts = [
        f"{generate_text(n, 5 + n % 20)} {generate_text('quoted', 40)}"
        for n in range(60)
    ]
    rows = list(
        enumerate(
            texts
            + [replace_random_words(text, n, n % 14) for n, text in enumerate(texts)]
        )
    )
    result = lines.dedup_lines(documents(spark, rows), min_blocks=None)
    assert_same_rows(explode_removed_lines(result), expected_removals(rows))


@pytest.mark.parametrize(("tile_lines", "similarity"), [(1_024, 0.8), (5, 0.96)])
def test_clusters_match_brute_force(spark, monkeypatch, tile_lines, similarity):
    monkeypatch.setattr(line_links, "TILE_LINES", tile_lines)
    # The same words in a different order are not a near-duplicate.
    bases = [
        generate_text(1, 50),
        " ".join(generate_text(1, 50).split()[::-1]),
        generate_text(2, 40),
    ]
    pool = [
        replace_random_words(base, seed, seed % 3)
        for base in bases
        for seed in range(40)
    ]
    pool += [generate_text(seed, 9) for seed in range(10, 40)] + [
        "",
        "---",
        "Read more",
        "READ  more!",
    ] * 3
    random.Random(0).shuffle(pool)
    rows = [(n, "\n".join(pool[n::30])) for n in range(30)]
    result = lines.dedup_lines(documents(spark, rows), similarity)
    expected = expected_removals(rows, similarity)
    assert len(expected) > len(expected_removals(rows, 1.0)) + 10
    assert_same_rows(explode_removed_lines(result), expected)
    for n, text in result.select("doc_id", "text").collect():
        assert text == "\n".join(
            line for i, line in enumerate(pool[n::30]) if (n, i) not in expected
        )


def test_long_line_with_one_extra_word_is_near_duplicate(spark):
    lengths = [255, 256, 257] * 10
    rows = [
        (n, f"{generate_text(n, length)}\n{generate_text(n, length + 1)}")
        for n, length in enumerate(lengths)
    ]
    result = lines.dedup_lines(documents(spark, rows))
    assert_same_rows(explode_removed_lines(result), [(n, 1) for n, _ in rows])


def test_block_is_bitwise_majority_of_nonzero_hashes(spark):
    rng = np.random.default_rng(0)
    columns = list("abcdefg")
    hashes = rng.integers(-(2**63), 2**63, (70, 7)) * (
        np.arange(7) <= np.arange(70)[:, None] % 7
    )
    bit_counts = (hashes[..., None] >> np.arange(60) & 1).sum(axis=1)
    majority = (2 * bit_counts > (hashes != 0).sum(axis=1, keepdims=True)) @ (
        1 << np.arange(60)
    )
    actual = spark.createDataFrame(hashes.tolist(), columns).selectExpr(
        line_keys._bitwise_majority(columns)
    )
    assert [block for (block,) in actual.collect()] == majority.tolist()


def test_fingerprint_search_has_high_recall(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    approximate, exact, identical = (
        set(explode_removed_lines(lines.dedup_lines(docs, *args)).collect())
        for args in ([], [0.8, None], [1.0])
    )
    assert identical <= approximate <= exact and len(exact - identical) > 100
    assert len(approximate - identical) >= 0.9 * len(exact - identical)


def test_large_cluster_emits_linear_number_of_edges(spark, monkeypatch):
    # The line with the lowest ID contains the shared passage but matches no other line.
    rows = [
        (n, f"{generate_text(n, 4 if n else 60)} {generate_text('quoted', 60)}")
        for n in range(1_500)
    ]
    original_contract = line_links.contract
    edge_counts = []

    def contract_spy(edges, materialize):
        edge_counts.append(edges.count())
        return original_contract(edges, materialize)

    monkeypatch.setattr(line_links, "contract", contract_spy)
    result = lines.dedup_lines(documents(spark, rows))
    assert_same_rows(
        explode_removed_lines(result), [(n, 0) for n in range(2, len(rows))]
    )
    assert sum(edge_counts) < 6 * len(rows)


def test_unrelated_lines_do_not_shuffle_one_row_per_key(spark, executed):
    rows = [(n, " ".join(f"w{n}x{i}" for i in range(1_000))) for n in range(300)]
    removed, docs = [], documents(spark, rows)
    plans = executed(
        lambda: removed.extend(explode_removed_lines(lines.dedup_lines(docs)).collect())
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", "".join(plans)
    )
    # Each of these lines has several hundred keys.
    assert not removed and 0 < sum(map(float, shuffle_row_counts)) < 20 * len(rows)


def get_bucket_members(keys):
    buckets = {}
    for node, bucket in keys:
        buckets.setdefault(bucket, []).append(node)
    return sorted(tuple(sorted(nodes)) for nodes in buckets.values())


@pytest.mark.parametrize("limit", [20_000, 1 << 27])
def test_non_singleton_buckets_retain_all_members(spark, limit):
    rng = random.Random(0)
    nodes = [*range(1_000), *range(4_000, 4_200), *range(limit - 1_000, limit)]
    sizes = [1, 1, 2, 2, 3, 4, 5] * 300 + [*range(6, 60), len(nodes)]
    buckets = [rng.sample(nodes, size) for size in sizes]
    buckets += [range(size) for size in range(2, 40)] + [[7, limit - 1]] * 5
    keys = [
        (node, bucket) for bucket, members in enumerate(buckets) for node in members
    ]
    df = spark.createDataFrame(keys, "node long, bucket long")
    pairs = {members for members in get_bucket_members(keys) if len(members) == 2}
    larger_buckets = [
        members for members in get_bucket_members(keys) if len(members) > 2
    ]
    actual = line_pages.drop_singleton_buckets(df, limit).collect()
    assert get_bucket_members(actual) == sorted([*pairs, *larger_buckets])


@pytest.mark.parametrize("limit", [9_000, 2 * line_pages.MAX_BROADCAST_NODES])
def test_marks_only_listed_nodes(spark, limit):
    all_nodes = spark.range(limit - 9_000, limit).toDF("node")
    nodes = all_nodes.where(f"node % 7 = 0 AND node < {limit - 4_500}")
    expected = [
        (n, n % 7 == 0 and n < limit - 4_500) for n in range(limit - 9_000, limit)
    ]
    assert_same_rows(line_pages.marked(all_nodes, nodes.union(nodes), limit), expected)


def test_normalizes_lines_to_lowercase_words(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aZ9_  \t,-!üÉß語—😀", k=n % 30)) for n in range(600)]
    rows = list(enumerate([*texts, "über " * 50_000]))
    actual = lines._extract_line_occurrences(documents(spark, rows)).select(
        "document.id", "form"
    )
    assert_same_rows(
        actual, [(n, " ".join(words_of(text))) for n, text in rows if words_of(text)]
    )


def test_greedy_upper_bound_holds_and_is_exact_for_isolated_edits(spark):
    rng = random.Random(0)
    pairs = [
        [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(2)]
        for _ in range(2_000)
    ]
    pairs.append([list("abcdefghijklmn"), list("abxcdeghijylmn")])
    df = spark.createDataFrame(pairs, ["ours", "theirs"])
    bounds = [
        bound for (bound,) in df.selectExpr(word_edits._greedy_upper_bound()).collect()
    ]
    assert all(
        bound >= edit_distance(*pair) for bound, pair in zip(bounds, pairs, strict=True)
    )
    assert bounds[-1] == 3


def similar_pairs(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, ["n", "form", "other_form"])
    return sorted(
        n for (n,) in word_edits.filter_similar_pairs(df, 0.8).select("n").collect()
    )


def test_word_hash_collisions_do_not_cause_false_matches(spark):
    codes = (
        spark.range(1)
        .selectExpr(*map(word_edits.word_code, ("'w1628'", "'w4713'")))
        .first()
    )
    assert codes[0] == codes[1]
    line = "w1628 b c d e f g w4713"
    pairs = [
        ("one two three w1628 red", "one two three w4713 blue"),
        (line, "a w4713 b c d e f g w1628"),
        (line, f"a {line}"),
    ]
    assert similar_pairs(spark, pairs) == [2]


def test_edit_distance_bounds_do_not_change_results(spark):
    rng, pairs = random.Random(0), []
    for length in [*range(5, 45), *range(260, 330, 3)]:
        words = generate_text(length, length).split()
        shift = rng.randrange(length // 7 + 1)
        pairs.append(
            (
                words,
                replace_random_words(
                    " ".join(words[shift:] + words[:shift]), 0, length // 20
                ).split(),
            )
        )
    expected = [
        n for n, (a, b) in enumerate(pairs) if edit_distance(a, b) <= len(a) // 5
    ]
    assert 10 < len(expected) < len(pairs) - 10
    assert similar_pairs(spark, [map(" ".join, pair) for pair in pairs]) == expected


def test_bigram_lower_bound_prunes_long_lines_with_swapped_halves(spark):
    encoded = "".join(
        chr(0x10000 + n) for n in random.Random(0).choices(range(5_000), k=80_000)
    )
    rows = [(encoded, encoded[40_000:] + encoded[:40_000], 80_000, 16_000)]
    schema = "letters string, other_letters string, longer int, allowed int"
    df = spark.createDataFrame(rows, schema)
    assert df.selectExpr(f"{word_edits._bigram_lower_bound()} > allowed").first()[0]


def test_drops_documents_reduced_below_min_words(spark):
    rows = [(1, "short"), *((n, f"short\n{generate_text(n, n)}") for n in (9, 10))]
    result = lines.drop_repeated_lines(documents(spark, rows), min_words=10)
    assert_same_rows(result, [rows[0], (10, generate_text(10, 10))])


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    extra_rows = [
        (10, f"{replace_random_words(LONG_TEXT, 1, 3)}\n\nits own line"),
        (11, generate_text(7, 60)),
    ]
    result = lines.dedup_lines(
        odd_docs.union(documents(spark, extra_rows, clashing=True))
    )
    assert result.columns == [*odd_docs.columns, "removed_lines"]
    unchanged = [row for row in EDGE_CASE_ROWS if row != (None, generate_text(7, 60))]
    expected = [*unchanged, (None, ""), (10, "\nits own line"), extra_rows[1]]
    assert_same_rows(result.where("lines = 'extra'").select("doc_id", "text"), expected)
    assert lines.dedup_lines(no_docs).collect() == []


def test_deduplicated_lines_query_matches_brute_force_without_python_udfs(
    spark, tiny_dir, executed
):
    rows = queries.read_table(spark, tiny_dir).select("doc_id", "text").collect()
    removed, query = [], queries.deduplicated_lines
    plans = executed(
        lambda: removed.extend(explode_removed_lines(query(spark, tiny_dir)).collect())
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    assert_same_rows(removed, expected_removals(rows))
