"""Models are accurate on held-out rows and free of target leakage.

The offices and workplaces built here, including the misspellings, are synthetic.
"""

import random
from datetime import date

import numpy as np
import pytest

from musterbook.crosscheck import with_definitions
from musterbook.inputs import Inputs
from musterbook.models import anomalies, forecast, habits, offices, outcomes
from musterbook.period import SCHOOL_YEAR
from musterbook.plans.placement import infer_missing_regions
from musterbook.plans.reconcile import unexcused
from musterbook.plans.workplaces import place
from musterbook.sinks.tables import Table
from tests import made_up
from tests.brute_force import reference_label_propagation
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows

CUTOFF = outcomes.TRAINING_CUTOFF


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(rows):
    labels = np.array([row[3] for row in rows])
    scores = np.array([row[4] for row in rows])
    assert ((scores >= 0) & (scores <= 1)).all()
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def assert_same_scores(actual, expected):
    scores = [{row[:3]: row[4] for row in rows} for rows in (actual, expected)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_unposted_model_meets_auc_threshold_without_leakage(spark, small_dir, output):
    attendance, postings = Inputs(spark, small_dir).load("attendance", "postings")
    rows = outcomes.run_unposted_model(
        attendance, postings, SCHOOL_YEAR, CUTOFF, output
    ).collect()
    assert area_under_roc(rows) >= 0.64
    metrics = Table(spark, f"{output}/unposted/scores").notes["quality"]
    assert metrics["area_under_roc"] == pytest.approx(area_under_roc(rows), abs=1e-9)
    train_postings = postings.filter(f"absence_date < DATE'{CUTOFF}'")
    rescored = outcomes.run_unposted_model(
        attendance, train_postings, SCHOOL_YEAR, CUTOFF, output
    )
    assert_same_scores(rescored.collect(), rows)


def test_leave_model_meets_auc_threshold_without_leakage(spark, small_dir, output):
    *tables, leaves = Inputs(spark, small_dir).load("attendance", "postings", "leaves")
    rows = outcomes.run_leave_model(
        *tables, leaves, SCHOOL_YEAR, CUTOFF, output
    ).collect()
    assert area_under_roc(rows) >= 0.75
    train_leaves = leaves.filter(f"start_date < DATE'{CUTOFF}'")
    rescored = outcomes.run_leave_model(
        *tables, train_leaves, SCHOOL_YEAR, CUTOFF, output
    )
    assert_same_scores(rescored.collect(), rows)


def test_every_held_out_day_has_a_score_and_true_label(spark, messy_dir):
    select_days = "SELECT DISTINCT employee_id, contract_id, absence_date"
    holdout_filter = f"absence_date >= DATE '{CUTOFF}'"
    sql_by_query = {
        outcomes.predict_unposted: f"""{select_days}, NOT posted AS unposted FROM judged
            WHERE unexcused AND in_period AND {holdout_filter}""",
        outcomes.predict_leave_cover: f"""{select_days}, on_leave AS covered FROM unposted_days
            WHERE {holdout_filter}""",
    }
    for query, sql in sql_by_query.items():
        scored = query(spark, messy_dir)
        scored = scored.filter(f"{scored.columns[-1]} BETWEEN 0 AND 1").drop(
            scored.columns[-1]
        )
        assert_matches_sql(scored, with_definitions(sql), messy_dir)


def test_risk_defaults_to_one_half_without_training_data(spark, messy_dir):
    scored = outcomes.predict_unposted(spark, messy_dir, cutoff=SCHOOL_YEAR.start)
    assert_same_rows(scored.select("risk").distinct(), [(0.5,)])


def test_habit_clusters_are_compact_and_saved(spark, data_dir, output):
    result = habits.run_clustering(Inputs(spark, data_dir).attendance, output)
    count_absent = "count(DISTINCT absence_date) FILTER (unexcused"
    sql = f"""
        SELECT employee_id, contract_id,
            {count_absent}) / count(DISTINCT absence_date) AS unexcused_share,
            {count_absent} AND isodow(absence_date) IN (1, 5)) / {count_absent}) AS edge_share,
            {count_absent} AND missing_minutes < 240) / {count_absent}) AS short_share
        FROM clock GROUP BY 1, 2 HAVING {count_absent}) > 0"""
    assert_matches_sql(result.drop("cluster_no"), with_definitions(sql), data_dir)

    rows = result.collect()
    points = np.array([row[2:5] for row in rows])
    clusters = np.array([row[5] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([points[clusters == n].mean(axis=0) for n in range(4)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), clusters]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored = (
        Table(spark, f"{output}/habit_clusters")
        .read()
        .select("cluster_no", "contracts")
    )
    assert_same_rows(stored, enumerate(np.bincount(clusters)))


def test_forecast_actuals_match_sql(spark, data_dir):
    sql = """
        SELECT region, forecast_date,
            (SELECT count(*) FROM judged j
             WHERE unexcused AND j.region = r.region AND absence_date = forecast_date) AS actual
        FROM (
            SELECT DISTINCT region, make_date(2024, 12, unnest(range(1, 32))) AS forecast_date
            FROM judged
            WHERE unexcused AND region IS NOT NULL
                AND absence_date BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
        ) r"""
    result = forecast.forecast_region_absences(spark, data_dir).filter(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_matches_sql(result.drop("forecast"), with_definitions(sql), data_dir)


def test_forecast_beats_mean_baseline_without_leakage(spark, small_dir, output):
    attendance, placement, rules = Inputs(spark, small_dir).load(
        "attendance", "placement", "rules"
    )
    absences = place(unexcused(attendance), placement, rules)
    result = forecast.run_forecast(absences, forecast.HISTORY, 31, output)
    history = absences.filter(forecast.HISTORY.holds("absence_date"))
    means = {
        region: count / 335
        for region, count in history.groupBy("region").count().collect()
    }
    errors = {
        "forecast": np.mean(
            [abs(row.forecast - row.actual) for row in result.collect()]
        ),
        "plain_mean": np.mean(
            [abs(means[row.region] - row.actual) for row in result.collect()]
        ),
    }
    assert errors["forecast"] <= 0.75 * errors["plain_mean"]
    assert Table(spark, f"{output}/forecast").notes[
        "mean_absolute_error"
    ] == pytest.approx(errors)
    expected = result.drop("actual").collect()
    history_only_result = forecast.run_forecast(history, forecast.HISTORY, 31, output)
    assert_same_rows(history_only_result.drop("actual"), expected)


def test_suggests_regions_for_misspelt_offices_but_not_central_offices(spark, tmp_path):
    towns = {
        "LAGOA SERENA": "DRE LAGOA",
        "PORTO VELHINHO": "DRE PORTO",
        "ITAGUARIM": "DRE ITA",
    }
    departments = ["NÚCLEO DE OBRAS", "POLO DE ENSINO", "GERÊNCIA DE COMPRAS"]
    matched_offices = [
        f"{department} - {town}" for town in towns for department in departments
    ]
    matched_offices += [
        "SETOR DE MERENDA ITAGUARIM",
        "setor de merenda itaguarim",
        " SETOR DE MERENDA ITAGUARIM",
    ]
    towns["XAVANTINA"] = "DRE NEVER SPELT RIGHT"
    held_out = {
        "POLO DE ENSINO - LAGOA SERÊNA": "DRE LAGOA",
        "núcleo de obras lagoa  serena": "DRE LAGOA",
        "ARQUIVO DE PTO. VELHINHO": "DRE PORTO",
        "POLO DE MERENDA ITAGUARIN": "DRE ITA",
        "POLO DE ENSINO DE XAVANTINHA": "DRE NEVER SPELT RIGHT",
        "SETOR DE MERENDA": None,
        "GERÊNCIA DE OBRAS": None,
        " 101-EE PORTO VELHO": None,
        "": None,
    }
    tables = {
        "attendance": [
            (text,) for text in [*matched_offices, *held_out, None, "101-EE ALFA"]
        ],
        "region_rules": [
            (rule_no, *rule) for rule_no, rule in enumerate(towns.items())
        ],
    }
    result = offices.suggest_admin_regions(
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert_same_rows(result.select("setor", "suggested_region"), held_out.items())


def test_workplace_month_counts_match_sql(spark, data_dir):
    sql = """
        SELECT region, kind, workplace, date_trunc('month', absence_date)::DATE AS month_start,
            count(*) AS recorded_days, count(*) FILTER (absent) AS absent_days,
            count(*) FILTER (absent AND NOT posted) AS unposted_days,
            count(*) FILTER (absent AND on_leave) AS leave_days
        FROM (
            SELECT region, kind, coalesce(unit_code::VARCHAR, upper(unit)) AS workplace,
                employee_id, contract_id, absence_date, posted, on_leave,
                bool_or(unexcused) AS absent
            FROM judged WHERE region IS NOT NULL AND absence_date IS NOT NULL GROUP BY ALL
        ) GROUP BY 1, 2, 3, 4"""
    result = anomalies.unusual_workplace_months(spark, data_dir).filter(
        "score BETWEEN 0 AND 1e9"
    )
    assert_matches_sql(
        result.select(result.columns[:8]), with_definitions(sql), data_dir
    )


def test_injected_anomalies_outscore_normal_workplaces_of_any_size(spark):
    rng = random.Random(5)

    def make_month_row(
        name, days, absence_rate=0.25, unposted_rate=0.4, leave_rate=0.15
    ):
        def sample_binomial(trials, probability):
            return sum(rng.random() < probability for _ in range(trials))

        absences = sample_binomial(days, absence_rate + rng.uniform(-0.03, 0.03))
        counts = (
            days,
            absences,
            sample_binomial(absences, unposted_rate),
            sample_binomial(absences, leave_rate),
        )
        return "R", "school", name, date(2024, 5, 1), *counts

    rows = [
        make_month_row(f"ordinary {n}", rng.choice([1, 3, 40, 200, 5_000]))
        for n in range(300)
    ]
    rows += [
        make_month_row("high_absence", 200, absence_rate=0.8),
        make_month_row("high_unposted", 200, unposted_rate=1),
        make_month_row("high_leave", 200, leave_rate=0.9),
    ]
    schema = """region string, kind string, workplace string, month_start date,
        recorded_days long, absent_days long, unposted_days long, leave_days long"""
    scored = anomalies.score_months(spark.createDataFrame(rows, schema))
    top = (
        scored.orderBy("score", ascending=False)
        .select("workplace", "main_signal")
        .take(3)
    )
    assert_same_rows(top, [(row[2], row[2]) for row in rows[-3:]])


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "messy_dir"])
def test_inferred_regions_match_reference_label_propagation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    staffing = (
        "SELECT DISTINCT unit_code, employee_id FROM judged WHERE unit_code IS NOT NULL"
    )
    staffing = sql_rows(staffing, data_dir)
    known_regions = dict(
        sql_rows(
            "SELECT unit_code, region FROM lookup WHERE region IS NOT NULL", data_dir
        )
    )
    expected = {
        code: (code, None, None) for code, _ in staffing if code not in known_regions
    }
    edges = [
        (code, employee) for code, employee in staffing if employee not in (0, 999999)
    ]
    expected.update(
        {row[0]: row for row in reference_label_propagation(edges, known_regions)}
    )
    assert_same_rows(infer_missing_regions(spark, data_dir), expected.values())
