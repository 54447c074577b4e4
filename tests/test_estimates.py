"""Tests that approximate queries match the exact results within their stated error bounds."""

import math
from pathlib import Path

import pytest

from musterbook.inputs import Inputs
from musterbook.jobs import estimates
from tests.compare import sql_rows


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_absent_staff_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT region, coalesce(month, 'all'), count(*), count(DISTINCT employee_id)
        FROM (SELECT *, strftime(absence_date, '%Y-%m') AS month FROM judged)
        WHERE unexcused AND absence_date IS NOT NULL AND region IS NOT NULL
        GROUP BY GROUPING SETS ((region, month), (region))"""
    exact = {row[:2]: row[2:] for row in sql_rows(query, data_dir)}
    result = estimates.approx_absent_staff(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(exact)
    for row in result:
        row_count, employee_count = exact[row[:2]]
        assert row.row_count == row_count
        assert row.employees == pytest.approx(employee_count, rel=0.05, abs=2)


def test_staff_sketches_stay_small_and_accurate_at_high_cardinality(spark, output):
    absences_df = spark.range(600_000).selectExpr(
        "'R' AS region",
        "id % 250000 AS employee_id",
        "make_date(2024, id % 3 + 1, 1) AS absence_date",
    )
    sketches_df = estimates.store_staff_sketches(absences_df, output)
    assert sketches_df.selectExpr("max(length(staff))").first()[0] < 20_000
    estimated = {
        r.period_label: r.employees
        for r in estimates.estimate_staff(sketches_df).collect()
    }
    expected_monthly = dict.fromkeys(["2024-01", "2024-02", "2024-03"], 200_000)
    assert estimated == pytest.approx({**expected_monthly, "all": 250_000}, rel=0.05)


def test_posting_delay_quantiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT date_trunc('month', absence_date)::DATE, entry_type,
            list_sort(list((epoch(loaded_at) - epoch(absence_date)) / 3600))
        FROM postings WHERE absence_date IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:2]: row[2] for row in sql_rows(query, data_dir)}
    result = estimates.approx_posting_delays(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(exact)
    for row in result:
        delays, count = exact[row[:2]], row.postings
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_absence_heavy_hitters_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT 'employee', employee_id::VARCHAR, count(*) FROM clock WHERE unexcused GROUP BY 2
        UNION ALL SELECT 'workplace', setor, count(setor) FROM clock WHERE unexcused GROUP BY 2"""
    exact = {row[:2]: row[2] for row in sql_rows(query, data_dir)}
    total = sum(
        count for (dimension, _), count in exact.items() if dimension == "employee"
    )
    result = estimates.approx_absence_hot_spots(spark, data_dir).collect()
    heavy_hitters = {row[:2] for row in result}
    assert len(heavy_hitters) == len(result)
    assert heavy_hitters >= {
        item for item, count in exact.items() if count >= 0.005 * total
    }
    for row in result:
        assert row.total_rows == total and exact[row[:2]] >= 0.004 * total
        assert abs(row.estimated_rows - exact[row[:2]]) <= 0.001 * total


def test_unposted_screen_flags_only_unposted_days_with_high_recall(spark, data_dir):
    query = (
        "SELECT employee_id, contract_id, absence_date, row_count FROM unposted_days"
    )
    exact = set(sql_rows(query, data_dir))
    flagged = estimates.approx_unposted_screen(spark, data_dir).collect()
    assert len(set(flagged)) == len(flagged) and set(flagged) <= exact
    assert len(exact) - len(flagged) <= max(0.02 * len(exact), 10)


def test_stored_filter_uses_under_four_bytes_per_posting(spark, small_dir, output):
    inputs = Inputs(spark, small_dir)
    estimates.store_posted_filter(inputs.table("ledger"), output)
    stored_bytes = sum(
        path.stat().st_size for path in Path(output).rglob("*") if path.is_file()
    )
    assert stored_bytes < 4 * inputs.postings.count()
