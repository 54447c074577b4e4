"""Tests for the monthly statement per contract, using synthetic data."""

from datetime import date

import pytest

from musterbook.plans import contracts
from tests.compare import assert_same_rows


def july_date(day):
    return date(2024, 7, day)


@pytest.fixture
def tables(spark):
    def make_df(columns, *rows):
        return spark.createDataFrame(
            rows, f"employee_id LONG, contract_id LONG, {columns}"
        )

    attendance_df = make_df(
        "absence_date DATE, unexcused BOOLEAN, missing_minutes INT",
        *[(7, 1, july_date(day), True, 60) for day in (1, 1, 2, 2, 31, 31)],
        (7, 1, july_date(3), False, 480),
        (7, 1, july_date(30), True, None),
        (7, 1, july_date(31), True, 90),
        (7, 1, july_date(31), False, 480),
        (7, 1, date(2042, 7, 31), False, None),
        (7, 1, None, True, 60),
        (None, 1, july_date(4), True, 30),
    )
    posted_days = [
        (7, july_date(1)),
        (7, july_date(1)),
        (7, july_date(3)),
        (7, None),
        (8, july_date(1)),
        (None, july_date(4)),
    ]
    postings_df = make_df(
        "absence_date DATE", *[(employee, 1, day) for employee, day in posted_days]
    )
    leaves_df = make_df(
        "start_date DATE, end_date DATE",
        *[(employee, 1, date(2024, 6, 1), july_date(4)) for employee in (7, 7, None)],
        (7, 1, july_date(30), None),
    )
    return [df.coalesce(1) for df in (attendance_df, postings_df, leaves_df)]


def test_counts_each_day_once_with_null_duplicate_and_conflicting_rows(tables):
    assert_same_rows(
        contracts.build_monthly_statement(*tables),
        [
            (7, 1, july_date(1), 5, 4, 1, 1, 2, 90),
            (7, 1, date(2042, 7, 1), 1, 0, 0, 0, 0, 0),
            (None, 1, july_date(1), 1, 1, 0, 0, 1, 30),
        ],
    )


def test_statement_is_empty_without_attendance(tables):
    attendance_df, postings_df, leaves_df = tables
    assert contracts.build_monthly_statement(
        attendance_df.limit(0), postings_df, leaves_df
    ).isEmpty()


@pytest.mark.parametrize(
    "lookup, expected",
    [("flag_posted", [1, 2, 4, 30, 31]), ("flag_on_leave", [2, 4, 30, 31])],
)
def test_lookups_join_only_unresolved_days(tables, monkeypatch, lookup, expected):
    original_lookup = getattr(contracts, lookup)
    joined_days = []

    def lookup_spy(days_df, *args, **kwargs):
        joined_days.extend(row.absence_date.day for row in days_df.collect())
        return original_lookup(days_df, *args, **kwargs)

    monkeypatch.setattr(contracts, lookup, lookup_spy)
    contracts.build_monthly_statement(*tables)
    assert sorted(joined_days) == expected
