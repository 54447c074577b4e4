"""Tests for scalar functions, covering values seen in real exports and plausible edge cases."""

import sys
import unicodedata
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.errors import InputError
from musterbook.functions import days, headers, parsing, text
from musterbook.functions.sql import literal, quoted
from musterbook.period import Period
from musterbook.plans.workplaces import section_name


def evaluate(spark, build_expr, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [row[1] for row in sorted(df.selectExpr("n", build_expr("value")).collect())]


def check(spark, build_expr, cases):
    assert dict(zip(cases, evaluate(spark, build_expr, cases))) == cases


INVALID_NUMBERS = [
    "1,5",
    "abc",
    "",
    " ",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
    "1 2",
    "\t1",
    "1\n",
    "١٢",
    ".",
    None,
]


def test_parse_code_truncates_toward_zero_without_precision_loss(spark):
    cases = {
        "00123": 123,
        "12345.0": 12345,
        " 12 ": 12,
        "+12.9": 12,
        "-12.9": -12,
        ".9": 0,
        "7.": 7,
        "1e3": 1000,
        "1.000030E+6": 1000030,
        "1e-9999": 0,
        "1e-10000": 0,
        "0e10000": 0,
        "1e-" + "9" * 400: 0,
        "0." + "0" * 20_000 + "7e20001": 7,
        "9.9999999999999999999e-1": 0,
        "19999999999999999999999e-22": 1,
        "9007199254740993": 2**53 + 1,
        "9.007199254740993E+15": 2**53 + 1,
        "12." + "9" * 40: 12,
        "0" * 50 + "5": 5,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e9999": None,
    }
    check(spark, parsing.parse_code, {**cases, **dict.fromkeys(INVALID_NUMBERS)})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[0-9]{0,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_parse_code_matches_exact_arithmetic(spark, values):
    exact = [int(Fraction(value)) for value in values]
    expected = [code if -(2**63) <= code < 2**63 else None for code in exact]
    assert evaluate(spark, parsing.parse_code, values) == expected


def test_normalize_id_defaults_invalid_ids_to_zero(spark):
    check(
        spark,
        parsing.normalize_id,
        {"007": 7, "9" * 20: 0, **dict.fromkeys(INVALID_NUMBERS, 0)},
    )


def test_parse_number(spark):
    check(
        spark,
        parsing.parse_number,
        {" 12.9 ": 12.9, "-1e3": -1000.0, **dict.fromkeys(INVALID_NUMBERS)},
    )


def test_dates_are_parsed_day_first(spark):
    valid = [
        "05/01/2024",
        "5/1/2024",
        " 05/01/2024 08:30 ",
        "5/01/2024 7:05:10",
        "2024-01-05",
    ]
    invalid = [
        "31/02/2024",
        "01/13/2024",
        "05/01/24",
        "00/00/0000",
        "01/01/0000",
        "45300",
        "",
    ]
    invalid += [
        "2024-1-5",
        "2024-01-05 08:30",
        "2024-01-05T00:00:00",
        "05/01/2024 24:00",
    ]
    invalid += ["05/01/2024\n", "05/01/20245", "2024", None]
    cases = {**dict.fromkeys(valid, date(2024, 1, 5)), **dict.fromkeys(invalid)}
    check(spark, parsing.parse_day, {**cases, "2024-02-29 23:59:59": date(2024, 2, 29)})


def test_parse_minutes(spark):
    invalid = dict.fromkeys(
        ["4h", "-04:00", "0", "4:5", "04:60", "104:00", "04:00:", "", None]
    )
    check(
        spark,
        parsing.parse_minutes,
        {"04:00": 240, " 8:05 ": 485, "00:30:59": 30, **invalid},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    long_text = "a" + " " * 200_000 + "b"
    cases = {
        "\t\xa0 a  b \n": "a  b",
        "a ": "a",
        " \xa0": "",
        "": "",
        None: None,
        long_text: long_text,
    }
    check(spark, text.strip, cases)


def test_fold_normalizes_case_accents_and_whitespace(spark):
    cases = {" João \xa0da\tConceição ": "JOAO DA CONCEICAO", "João": "JOAO", "́": ""}
    check(spark, text.fold, cases)


def test_accents_are_removed_by_canonical_decomposition(spark):
    letters = "".join(
        filter(str.isalpha, map(chr, [*range(0x41, 0x530), *range(0x1E00, 0x2200)]))
    )
    decomposed = unicodedata.normalize("NFD", letters)
    expected = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    assert evaluate(spark, text.remove_accents, [letters]) == [expected]


def test_substrings_are_indexed_by_code_point(spark):
    max_char = chr(sys.maxunicode)
    cases = {
        "ababa": ["aba", "bab"],
        "ab": [],
        f"{max_char}a\nb": [f"{max_char}a\n", "a\nb"],
    }
    check(spark, lambda value: text.substrings(value, 3), cases)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\n", "${env:HOME}", "a\tb\n", "`", "100%_"]
)
def test_literal_preserves_special_characters(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quoted_escapes_column_names(spark):
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).columns == [
        "a.b `c`"
    ]


def test_working_days_are_numbered_without_gaps(spark):
    calendar = [date(1969, 12, 15) + timedelta(n) for n in range(40)]
    numbers = evaluate(
        spark, days.working_day_no, [d for d in calendar if d.weekday() < 5], "date"
    )
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))


def test_hours_since_midnight_ignores_daylight_saving(spark, configured):
    def build_hours_expr(timestamp):
        return days.hours_since_midnight("DATE'2024-03-09'", timestamp)

    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 11),
        datetime(2024, 3, 8, 23, 45),
    ]
    with configured({"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, build_hours_expr, timestamps, "timestamp_ntz") == [
            26.5,
            48.0,
            -0.25,
        ]


def test_header_normalization_and_validation(spark):
    def normalize_header(header):
        return headers.clean_header(
            header, underscores=True, upper=True, aliases={"A_B": "AB"}
        )

    def build_validation_expr(header):
        names = normalize_header(header)
        date_column = headers.find_name(names, ["FREQ", "DATA"])
        missing = headers.missing_names(names, ["Z", "AB", "C"])
        return f"struct({headers.has_duplicate_names(names)}, {headers.index_of(names, date_column)}, {missing})"

    values = [[" a b\xa0", None, "", "data freq", "freq data"], ["AB", "a b"], []]
    assert evaluate(spark, build_validation_expr, values, "array<string>") == [
        (False, 3, ["C", "Z"]),
        (True, -1, ["C", "Z"]),
        (False, -1, ["AB", "C", "Z"]),
    ]


def test_section_names(spark):
    cases = {
        "DRE PADRE X": "ESCOLA PAESCOLA X",
        "DRE " + "é" * 40: "ESCOLA " + "é" * 24,
        None: None,
    }
    check(spark, lambda region: section_name(region, "'school'"), cases)
    check(
        spark,
        lambda region: section_name(region, "'admin'"),
        {"DRE PADRE X": "DRE PADRE X"},
    )


def test_period_is_parsed_day_first():
    assert Period.parse("5/1/2024", "05/01/2024") == Period(
        date(2024, 1, 5), date(2024, 1, 5)
    )


@pytest.mark.parametrize(
    "start",
    ["2024-01-05", "05/01/24", "30/02/2024", " 5/1/2024", "", None, "21/12/2024"],
)
def test_rejects_malformed_and_reversed_periods(start):
    with pytest.raises(InputError):
        Period.parse(start, "20/12/2024")
