"""Tests for large CSV exports: scan counts, source order and mixed dialects, on synthetic data."""

import codecs
import csv
import gzip
import io
import itertools
import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from musterbook.conventions import FULL_DAY_POSTING
from musterbook.errors import InputError
from musterbook.filesystems import arrow_location
from musterbook.inputs import Inputs
from musterbook.plans.reconcile import get_first_postings
from musterbook.sources import broken_records, csv_exports, dialects
from musterbook.sources.csv_exports import scan_csv
from musterbook.sources.delimited import ends_in_quotes
from musterbook.sources.dialects import Dialect, first_line
from musterbook.sources.layouts import LEDGER, Layout
from tests import made_up
from tests.compare import assert_same_rows

TWO_COLUMN_LAYOUT = Layout("pair", ("A", "B"), ordered=True)
SINGLE_LINE_DIALECT = Dialect(";", "UTF-8", multi_line=False)
MULTI_LINE_DIALECT = Dialect(";", "UTF-8", multi_line=True)
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture
def traffic(spark):
    """Return a function that runs an action and reports the file bytes Spark read and wrote."""

    def get_io_totals():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return np.sum(
            [(c.getBytesRead(), c.getBytesWritten()) for c in counters], axis=0
        )

    def measure_io(action):
        before = get_io_totals()
        action()
        return get_io_totals() - before

    return measure_io


@pytest.mark.parametrize("second_header", [("A", "B"), ("B", "A")])
@pytest.mark.parametrize(
    ("dialect", "scans"), [(SINGLE_LINE_DIALECT, 1), (Dialect(";"), 2)]
)
def test_explicit_dialect_needs_one_scan(
    spark, traffic, tmp_path, second_header, dialect, scans
):
    total_bytes = 0
    for name, header in (("a.csv", ("A", "B")), ("b.csv", second_header)):
        rows = [[column * 50 for column in header]] * 10_000
        total_bytes += (tmp_path / name).write_bytes(made_up.csv_file([header, *rows]))

    def run_scan():
        df = scan_csv(spark, str(tmp_path), dialect=dialect)
        assert_same_rows(df.groupBy("A", "B").count(), [("A" * 50, "B" * 50, 20_000)])

    assert traffic(run_scan)[0] / total_bytes == pytest.approx(scans, abs=0.2)


def test_detects_dialects_without_sorting(spark, executed, tmp_path):
    (tmp_path / "a.csv").write_text('"A";"B"\n"1";"two\nlines"\n')
    (tmp_path / "b.csv").write_text('"A";"B"\n"1,";""\n')
    files_df = dialects.describe_files(spark, str(tmp_path), Dialect())
    detected_df = files_df.selectExpr("right(file, 5)", "delimiter", "multi_line")
    expected = [("a.csv", "semicolon", True), ("b.csv", "semicolon", False)]
    assert "Sort" not in "".join(
        executed(lambda: assert_same_rows(detected_df, expected))
    )


def test_ends_in_quotes_matches_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a;"', repeat=n)
    ]
    # An unclosed quote makes csv.reader parse both lines as a single record.
    rows = [
        (line, len(list(csv.reader([line, "next"], delimiter=";"))) == 1)
        for line in lines
    ]
    df = spark.createDataFrame(rows, "line STRING, is_open BOOLEAN")
    assert df.filter(f"is_open != {ends_in_quotes('line', ';')}").collect() == []


def test_finds_header_without_reading_entire_file(tmp_path):
    content = (
        codecs.BOM_UTF8 + b"\r\n \t\nA;\xe7\r\n" + random.Random(0).randbytes(4 << 20)
    )
    # Truncate the gzip file so that a full read would fail.
    (tmp_path / "a b.csv.gz").write_bytes(gzip.compress(content, 1)[:-999])
    (tmp_path / "blank.csv").write_bytes(b"\n \n")
    assert first_line((tmp_path / "a b.csv.gz").as_uri()) == b"A;\xe7"
    assert first_line((tmp_path / "blank.csv").as_uri()) is None


def test_header_read_falls_back_to_spark_for_non_arrow_schemes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dialects, "ARROW_SCHEMES", set())
    (tmp_path / "a.csv").write_text("A|B\n1|2\n")
    (tmp_path / "b.csv").write_text('B|A\n"3|"|4\n')
    df = scan_csv(spark, str(tmp_path), dialect=Dialect("|", "UTF-8", False))
    assert_same_rows(df, [("1", "2"), ("4", "3|")])


def test_s3a_scheme_resolves_to_s3_filesystem():
    filesystem, path = arrow_location("s3a://made-up-bucket/a/b?region=us-east-1")
    assert (filesystem.type_name, path) == ("s3", "made-up-bucket/a/b")


def test_first_postings_follow_source_order_without_materializing_input(
    spark, configured, executed, traffic, tmp_path
):
    entries = [(FULL_DAY_POSTING, n % 700, 1, "05/01/2024", n) for n in range(3_000)]
    # Spark reads the largest file first, which here comes last in source order.
    for name, rows in (("a.csv", entries[:400]), ("b.csv", entries[400:])):
        (tmp_path / name).write_bytes(made_up.csv_file([LEDGER.headers, *rows]))
    inputs = Inputs(
        spark, dialects={"ledger": SINGLE_LINE_DIALECT}, ledger=f"{tmp_path}/*.csv"
    )

    def assert_first_postings():
        first_postings_df = get_first_postings(inputs.postings, "quantity").drop(
            "line_no"
        )
        assert_same_rows(
            first_postings_df, [(n, 1, date(2024, 1, 5), n) for n in range(700)]
        )

    plans = []
    with configured(SMALL_SPLITS):
        _, bytes_written = traffic(
            lambda: plans.extend(executed(assert_first_postings))
        )
    assert bytes_written < (tmp_path / "b.csv").stat().st_size / 20
    assert re.findall(r"- Scan (\w+)", plans[0].partition("Initial Plan")[0]) == ["csv"]


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_reads_mixed_dialects_in_order_without_collecting_paths(
    spark, configured, tmp_path, monkeypatch, broadcast_rows
):
    rng, expected = random.Random(broadcast_rows), []
    for file_no in range(18):
        tokens = [
            "a",
            "é",
            ";",
            ",",
            "\t",
            '"',
            '""',
            " ",
            *["\n", "\n\n", "\r\n"] * (file_no % 2),
        ]
        header = rng.sample(["A", " b", "Extra"], 3) if file_no else ["A", "B"]
        rows = [
            {h: "".join(rng.choices(tokens, k=rng.randrange(5))) for h in header}
            | {"A": str(n)}
            for n in range(rng.choice([0, 3, 600]))
        ]
        content = made_up.csv_file(
            [header, *(map(row.get, header) for row in rows)],
            *map(
                rng.choice,
                (";,\t", ["utf-8", "utf-8-sig", "iso-8859-1"], ["\n", "\r\n"]),
            ),
        )
        (tmp_path / f"{file_no:02} [ç] 100%.csv").write_bytes(content)
        for row in rows:
            expected += [
                (
                    row["A"],
                    row.get("B", row.get(" b")) or None,
                    row.get("Extra") or None,
                )
            ]

    collect, results = DataFrame.collect, []
    monkeypatch.setattr("musterbook.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    with configured(SMALL_SPLITS):
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrame,
                "collect",
                lambda df: results.append(collect(df)) or results[-1],
            )
            csv_df = scan_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT)
        assert csv_df.columns == ["A", "B", "Extra", "line_no"] and ".csv" not in str(
            results
        )
        assert [
            row[:3] for row in sorted(csv_df.collect(), key=lambda row: row.line_no)
        ] == expected


def collect_in_source_order(df):
    return [row[:-1] for row in sorted(df.collect(), key=lambda row: row.line_no)]


@pytest.mark.parametrize("block_lines", [2, 1_024])
def test_reassembles_multiline_records_across_file_splits(
    spark, configured, tmp_path, monkeypatch, block_lines
):
    monkeypatch.setattr(broken_records, "BLOCK_LINES", block_lines)
    rng, expected = random.Random(0), []
    tokens = ["a", "é", ";", '""', "\n", "\n", "\r\n", "\r", '"";""']

    def generate_field():
        quoted = "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 8, 150])))
        # A quote in the middle of an unquoted field is a literal character.
        return rng.choice([f'"{quoted}"', f'"{quoted}"', 'five" nail', "plain", ""])

    for file_no, line_end in enumerate(["\n", "\r\n", "\r"]):
        text = line_end.join(
            ["A;B", *(f"{generate_field()};{generate_field()}" for _ in range(120))]
        )
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
        _, *rows = csv.reader(io.StringIO(text, newline=""), delimiter=";")
        expected += [tuple(value or None for value in row) for row in rows]
    with configured({**SMALL_SPLITS, "spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            collect_in_source_order(
                scan_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT, MULTI_LINE_DIALECT)
            )
            == expected
        )


def test_multiline_file_is_scanned_once_in_parallel(
    spark, configured, traffic, tmp_path
):
    rows = [
        (f"{n:050}", "two\nlines" if n % 1_000 == 0 else "one line")
        for n in range(40_000)
    ]
    file_size = (tmp_path / "a.csv").write_bytes(made_up.csv_file([("A", "B"), *rows]))
    actual = []

    def run_scan():
        df = scan_csv(spark, str(tmp_path), dialect=MULTI_LINE_DIALECT)
        actual.extend(df.selectExpr("*", "spark_partition_id()").collect())

    spark_conf = {
        **SMALL_SPLITS,
        "spark.sql.files.maxPartitionBytes": str(file_size // 8),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark_conf):
        bytes_read, bytes_written = traffic(run_scan)
    assert sorted(row[:2] for row in actual) == rows
    assert np.bincount([row[2] for row in actual]).max() < len(rows) / 2
    assert bytes_read < 1.5 * file_size and bytes_written < file_size / 20


def test_only_irregular_blocks_use_per_record_parsing(spark, tmp_path, monkeypatch):
    rows = [
        (str(n), 'two\r\n"lines"' if n % 500 == 9 else "é;" * (n % 2))
        for n in range(8_000)
    ]
    (tmp_path / "a.csv").write_bytes(made_up.csv_file([("A", "B"), *rows]))
    swapped = [("B", "A"), *(row[::-1] for row in rows)]
    (tmp_path / "b.csv").write_bytes(made_up.csv_file(swapped, "\t", "iso-8859-1"))
    original_align = csv_exports._align
    record_counts = []

    def align_spy(records_df, *args):
        record_counts.append(records_df.count())
        return original_align(records_df, *args)

    monkeypatch.setattr(csv_exports, "_align", align_spy)
    df = scan_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT)
    assert collect_in_source_order(df) == [(a, b or None) for a, b in rows] * 2
    # Only the two blocks that contain a header need per-record parsing.
    assert sum(record_counts) <= 2 * broken_records.BLOCK_LINES


@pytest.mark.parametrize("mark", ["\t", "§"])
def test_irregular_lines_parse_consistently_in_single_line_blocks(
    spark, tmp_path, monkeypatch, mark
):
    monkeypatch.setattr(broken_records, "BLOCK_LINES", 1)
    # Map each malformed or edge-case line to its expected records.
    cases = {
        "A|B": [],
        " \t ": [],
        '"a"b""c|d""e': [('ab"c', 'd""e')],
        "\ufeffa|NULL": [("\ufeffa", "NULL")],
        '"a\x00 longer ""text"|""': [('a\x00 longer "text', None)],
        'NaN|""\r|b': [("NaN", None), (None, "b")],
        "short": [("short", None)],
        "": [],
    }
    (tmp_path / "a.csv").write_bytes(
        "\n".join([*cases] * 2).replace("|", mark).encode()
    )
    df = scan_csv(
        spark, str(tmp_path), TWO_COLUMN_LAYOUT, Dialect(mark, "UTF-8", multi_line=True)
    )
    assert collect_in_source_order(df) == sum(cases.values(), []) * 2


@pytest.mark.parametrize(
    "rest", ["2\n", "2;x\n" * 60 + 'at last"\n'], ids=["unclosed", "long"]
)
def test_rejects_unclosed_or_oversized_quoted_field(spark, tmp_path, monkeypatch, rest):
    monkeypatch.setattr(broken_records, "BLOCK_LINES", 8)
    monkeypatch.setattr(broken_records, "MAX_RECORD_BYTES", 50)
    (tmp_path / "a.csv").write_text('A;B\n1;"stray\n' + rest)
    with pytest.raises(Exception, match="a.csv has a quote that stays open"):
        scan_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("other", ["A;B\n5;6\n", "B,A\n6,5\n"])
def test_skips_blank_lines_and_repeated_headers(spark, tmp_path, other):
    (tmp_path / "a.csv").write_text("\nA;B\n1;2\n \nA;B\n3\n")
    (tmp_path / "b.csv").write_text(other)
    assert_same_rows(
        scan_csv(spark, str(tmp_path)), [("1", "2"), ("3", None), ("5", "6")]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("A,C\n1,2\n", "b.csv lacks the required columns b"),
        ("A,B, b\n1,2,3\n", "b.csv has several columns of one name"),
        ('A,B,"C\nD"\n1,2,3\n', "b.csv has a line break in its header"),
        ("B,A\nx,1,2\n", "b.csv has a record with too many fields: x,1,2"),
    ],
)
def test_error_identifies_invalid_file_in_mixed_folder(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_text("A;B\n1;2\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        scan_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT).filter("A = 'y'").select(
            "B"
        ).collect()


@pytest.mark.parametrize(
    "known", [{"separator": '"'}, {"separator": ";;"}, {"encoding": "UTF-16"}]
)
def test_rejects_unsupported_dialect(known):
    with pytest.raises(InputError):
        Dialect(**known)
