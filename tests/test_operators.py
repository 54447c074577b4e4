"""Compare generic operators with brute-force references on random rows with a hot key and nulls."""

import random
from datetime import date, timedelta

import pytest

from musterbook.errors import InputError
from musterbook.operators import columns, graph, intervals, joins, ranking
from musterbook.operators.keywords import KeywordRules, find_keyword_matches
from musterbook.operators.profile import compute_column_widths
from musterbook.operators.similarity import jaccard_join
from musterbook.operators.sketches import BloomFilter, heavy_hitters
from musterbook.period import Period
from tests.brute_force import reference_label_propagation
from tests.compare import assert_same_rows


@pytest.fixture
def rng():
    return random.Random(7)


def test_normalizes_headers_and_rejects_collisions(spark):
    df = spark.createDataFrame([("a", "b")], [" SALDO FALTANTE ", "x y"])
    assert columns.normalize_headers(df).columns == ["SALDO FALTANTE", "x y"]
    assert columns.normalize_headers(df, True, {"x_y": "z"}).columns == [
        "SALDO_FALTANTE",
        "z",
    ]
    with pytest.raises(InputError, match="x_y"):
        columns.normalize_headers(df, True, {"SALDO_FALTANTE": "x_y"})


def test_union_by_name_fills_missing_columns_with_null(spark):
    first = spark.createDataFrame([("1", "2")], ["a", "b"])
    second = spark.createDataFrame([("3", "4")], ["c", "a"])
    assert_same_rows(
        columns.union_by_name(first, second), [("1", "2", None), ("4", None, "3")]
    )


def test_joins_preserve_duplicates_and_never_match_null_keys(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k bigint, v string"
    )
    right = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "k int, w string")
    assert_same_rows(joins.semi_join(left, right, ["k"]), [(1, "a"), (1, "a")])
    assert_same_rows(joins.anti_join(left, right, ["k"]), [(2, "b"), (None, "c")])
    assert_same_rows(
        joins.left_join_lookup(left, right.distinct(), ["k"]),
        [(1, "a", "x"), (1, "a", "x"), (2, "b", None), (None, "c", None)],
    )


def test_deduplicate_by_key_keeps_entire_first_row_and_groups_null_keys(spark):
    rows = [(1, 5, "late"), (1, 2, None), (None, 9, "b"), (None, 3, "a")]
    df = spark.createDataFrame(rows, "k int, line int, v string")
    assert_same_rows(
        ranking.deduplicate_by_key(df, ["k"], ["line"]), [(1, 2, None), (None, 3, "a")]
    )


@pytest.mark.parametrize("slice_size", [1, 7, 10_000])
def test_number_rows(spark, rng, slice_size):
    rows = [
        (rng.choice("aaab"), position) for position in rng.sample(range(-300, 300), 200)
    ]
    df = spark.createDataFrame(rows, "k string, position bigint")
    expected = [
        (k, p, sum(key == k and other <= p for key, other in rows)) for k, p in rows
    ]
    assert_same_rows(
        ranking.number_rows(df, ["k"], "position", "n", slice_size), expected
    )


EPOCH = date(1970, 1, 1)
WINDOW = Period(EPOCH - timedelta(100), EPOCH + timedelta(150))


@pytest.fixture(params=[WINDOW, None], ids=["within a period", "any day"])
def timeline(request, spark, rng):
    """Generate points and intervals around the Unix epoch, where day numbers change sign."""

    def random_date():
        return EPOCH + timedelta(rng.randrange(-100, 151))

    points = [
        (rng.choice([1, 1, 2, 3, 4, None]), random_date()) for _ in range(400)
    ] + [(1, None)]
    if request.param is None:
        points += [
            (2, date(9999, 12, 31)),
            (2, date(2042, 1, 1)),
            (3, date(1700, 1, 1)),
        ]
    bounds = [
        (2, EPOCH + timedelta(140), date(9999, 12, 31)),
        (3, date(1600, 1, 1), WINDOW.start),
    ]
    bounds += [
        (1, None, random_date()),
        (1, random_date(), None),
        (None, WINDOW.start, WINDOW.end),
    ]
    for start in (random_date() for _ in range(60)):
        length = rng.choice([0, 0, 1, 2, 3, 5, 9, -1] * 4 + [63, 64, 130])
        bounds.append((rng.choice([1, 1, 1, 2, 3]), start, start + timedelta(length)))
    lines = rng.sample(range(1_000), len(bounds))
    spans = [
        (*span, line, rng.choice(["a", "b", None])) for span, line in zip(bounds, lines)
    ]
    dfs = (
        spark.createDataFrame(points, "k int, day date"),
        spark.createDataFrame(
            spans, "k int, start_date date, end_date date, line int, v string"
        ),
    )
    return points, spans, dfs, request.param


def find_covering_intervals(spans, key, day):
    valid = (span for span in spans if None not in (*span[:3], day))
    return sorted(
        (s for s in valid if s[0] == key and s[1] <= day <= s[2]), key=lambda s: s[3]
    )


def test_annotate_first_interval_uses_first_match_even_if_value_is_null(timeline):
    points, spans, dfs, period = timeline
    values = {"line": "line", "v": "v"}
    result = intervals.annotate_first_interval(
        *dfs, ["k"], "day", ["line"], values, period
    )
    assert_same_rows(
        result,
        [
            (*p, *(find_covering_intervals(spans, *p) or [[None] * 5])[0][3:])
            for p in points
        ],
    )


def test_flag_covered(timeline):
    points, spans, dfs, period = timeline
    result = intervals.flag_covered(*dfs, ["k"], "day", "covered", period)
    assert_same_rows(
        result,
        [(*point, bool(find_covering_intervals(spans, *point))) for point in points],
    )


def test_interval_join(timeline):
    points, spans, dfs, period = timeline
    result = intervals.interval_join(*dfs, ["k"], "day", period)
    assert_same_rows(
        result,
        [
            (*p, *span[1:])
            for p in points
            for span in find_covering_intervals(spans, *p)
        ],
    )


RULES = [
    (5, "SUL", "south"),
    (2, "NORTE", "north"),
    (7, "É", "accent"),
    (9, "D'O", "quote"),
]
TEXTS = [
    "SUL E NORTE",
    "CONSULTA",
    "CAFÉ",
    "CAFE",
    "D'OESTE",
    "NOR",
    "",
    None,
    "CONSULTA",
]


@pytest.mark.parametrize("max_inline", [0, 100])
@pytest.mark.parametrize("rules", [RULES, [*RULES, (8, "", "anything")], []])
def test_classify_uses_first_matching_rule(spark, rules, max_inline):
    rules_df = spark.createDataFrame(
        rules, "rule_no bigint, keyword string, label string"
    )
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    matches = {
        t: sorted(rule for rule in rules if t is not None and rule[1] in t)
        for t in TEXTS
    }
    assert_same_rows(
        KeywordRules(rules_df, max_inline).classify(texts_df, "text"),
        [(text, *(matches[text] or [[None] * 3])[0]) for text in TEXTS],
    )
    assert_same_rows(
        find_keyword_matches(texts_df, "text", rules_df),
        [(t, *rule) for t in TEXTS for rule in matches[t]],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_jaccard_join_finds_all_pairs_meeting_threshold(spark, rng, threshold):
    def make_token_sets(alphabet):
        return [(n, rng.sample(alphabet, rng.randrange(11))) for n in range(80)]

    probes = make_token_sets("abcdefghijxy")
    catalog = make_token_sets("abcdefghijk")
    pairs = (
        (p, c, len({*left} & {*right}) / max(len({*left, *right}), 1))
        for p, left in probes
        for c, right in catalog
    )
    result = jaccard_join(
        spark.createDataFrame(probes, "p int, tokens array<string>"),
        "p",
        spark.createDataFrame(catalog, "c int, tokens array<string>"),
        "c",
        threshold,
    )
    assert_same_rows(result, [pair for pair in pairs if pair[2] >= threshold])


def test_connected_components_on_chain_star_and_random_edges(spark, rng):
    edges = [(n, n + 1) for n in range(300)] + [
        (2**63 - 1, n) for n in range(1_000, 1_200)
    ]
    edges += [
        (rng.randrange(-400, -100), rng.randrange(-400, -100)) for _ in range(150)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    df = spark.createDataFrame(
        [*edges, *edges[:9], (5_000, 5_000), (7, None)], "a long, b long"
    )
    assert_same_rows(
        graph.connected_components(df),
        [
            (node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


def test_propagate_labels_uses_majority_of_distinct_neighbours(spark, rng):
    nodes = [*range(-20, 40), 32_768, 32_769, 2**40, 2**63 - 1]
    edges = {(rng.choice(nodes), rng.randrange(50)) for _ in range(130)}
    # Node 900 shares three `tie` values with one neighbour, and one each with two others.
    edges |= {(n, t) for n in (900, 901) for t in (-1, -2, -3)} | {
        (n, -4) for n in (900, 902, 903)
    }
    labels = [(n, rng.choice("abc")) for n in nodes[::9]] + [
        (901, "a"),
        (902, "z"),
        (903, "z"),
    ]
    expected = reference_label_propagation(edges, labels)
    assert (900, "z", 1) in expected and max(
        iteration for *_, iteration in expected
    ) > 2
    result = graph.propagate_labels(
        spark.createDataFrame(sorted(edges), "node long, tie long"),
        spark.createDataFrame(labels, "node long, label string"),
    )
    assert_same_rows(result, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present = spark.range(0, 100_000, 2)
    probes = spark.range(100_000)
    bloom = BloomFilter.sized_for(["id"], 50_000)
    absent = bloom.certainly_absent(probes, bloom.build(present))
    false_negatives, true_negatives = absent.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert false_negatives == 0 and true_negatives >= 0.995 * 50_000


def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark, configured):
    case_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 WHEN id % 600 = 2 THEN -3"
    df = spark.range(0, 120_000, numPartitions=3).selectExpr(
        f"{case_expr} ELSE id END AS number", "IF(id < 600, 'early', NULL) AS word"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"}):
        result = heavy_hitters(df, share=0.005, tolerance=0.0005).collect()
    true_counts = {
        ("number", "-1"): 40_000,
        ("number", "-2"): 800,
        ("word", "early"): 600,
    }
    assert {(row.dimension, row.item) for row in result} == true_counts.keys()
    for row in result:
        assert row.total_rows == 120_000
        assert 0 <= true_counts[row.dimension, row.item] - row.estimated_rows < 60


def test_column_widths_skip_nulls_and_count_code_points(spark):
    rows = [
        ("s", "ação 😀", 0, date(2024, 1, 5)),
        ("s", None, -120, None),
        ("t", "", 0, None),
    ]
    widths = compute_column_widths(
        spark.createDataFrame(rows, "g string, text string, n long, d date"), "g"
    )
    lengths = {"s": {"text": 6, "n": 4, "d": 10}, "t": {"text": 4, "n": 1, "d": 1}}
    assert_same_rows(
        widths,
        [(g, c, n, (n + 2) * 1.2) for g in lengths for c, n in lengths[g].items()],
    )
