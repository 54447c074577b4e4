"""Compute monthly anomaly scores for each workplace, relative to all workplaces in that month.

Three rates are compared as in a funnel plot with over-dispersion (Spiegelhalter, 2005). A small
workplace needs a large deviation to be an outlier, and a large one is not an outlier merely because
its ordinary deviation is measured precisely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY
from musterbook.functions.days import month_start
from musterbook.functions.sql import listed
from musterbook.inputs import load
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import left_join_lookup
from musterbook.plans.reconcile import filter_by_period, posted_days
from musterbook.plans.report import RECONCILE_INPUTS, flag_on_leave
from musterbook.plans.workplaces import IS_SCHOOL, WORKPLACE_KEY, place
from musterbook.session import checkpoint

# Numerator and denominator columns for each rate.
RATES = {
    "absence": ("absent_days", "recorded_days"),
    "unposted": ("unposted_days", "absent_days"),
    "leave": ("leave_days", "absent_days"),
}

_WORKPLACE_MONTH_KEYS = ["region", "kind", "workplace", "month_start"]
_COUNT_COLUMNS = ["recorded_days", "absent_days", "unposted_days", "leave_days"]


def aggregate_workplace_months(
    attendance: DataFrame, postings: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Count recorded, absent, unposted and on-leave contract days per workplace and month.

    Unposted and on-leave days are subsets of the absent days. ``setor`` is normalized to a
    canonical spelling that resolves to the same placement as the original values.
    """
    canonical_setor = f"concat(IF({IS_SCHOOL}, '', ' '), {WORKPLACE_KEY}) AS setor"
    days = checkpoint(
        filter_by_period(attendance)
        .selectExpr(canonical_setor, *CONTRACT_DAY_KEY, "unexcused")
        .groupBy("setor", *CONTRACT_DAY_KEY)
        .agg(expr("bool_or(unexcused) AS absent"))
    )
    absences = days.filter("absent")
    posted = posted_days(postings, "true AS posted")
    absences = flag_on_leave(
        left_join_lookup(absences, posted, CONTRACT_DAY_KEY), leaves, within=absences
    )
    return (
        union_by_name(absences, days.filter("NOT absent"))
        .groupBy("setor", expr(f"{month_start('absence_date')} AS month_start"))
        .agg(
            expr("count(*) AS recorded_days"),
            expr("count_if(absent) AS absent_days"),
            expr("count_if(absent AND posted IS NULL) AS unposted_days"),
            expr("count_if(on_leave) AS leave_days"),
        )
    )


def _peer_group_stats(events: str, trials: str) -> str:
    """Return a SQL aggregate for the pooled rate (``usual``) and over-dispersion (``spread``)."""
    pooled_rate = f"try_divide(sum({events}), sum({trials}))"
    sum_squares = (
        f"sum(try_divide(pow({events}, 2), {trials})) - sum({events}) * {pooled_rate}"
    )
    chi_square = f"try_divide({sum_squares}, {pooled_rate} * (1 - {pooled_rate}))"
    num_workplaces = f"count_if({trials} > 0)"
    dispersion = (
        f"try_divide({chi_square} - {num_workplaces}, sum({trials}) - {num_workplaces})"
    )
    return f"struct({pooled_rate} AS usual, greatest({dispersion}, 0) AS spread)"


def _z_score(events: str, trials: str, peer_stats: str) -> str:
    """Return SQL for the signed root of the binomial deviance, adjusted for over-dispersion.

    Using the deviance avoids extreme scores for samples of only a few days.
    """

    def deviance_term(observed: str, expected: str) -> str:
        return f"IF({observed} > 0, {observed} * ln({observed} / {expected}), 0)"

    expected = f"({trials} * {peer_stats}.usual)"
    non_event_term = deviance_term(f"({trials} - {events})", f"({trials} - {expected})")
    deviance = (
        f"greatest(2 * ({deviance_term(events, expected)} + {non_event_term}), 0)"
    )
    inflation = f"(1 + ({trials} - 1) * {peer_stats}.spread)"
    return f"IF({trials} > 0, sign({events} - {expected}) * sqrt({deviance} / {inflation}), 0)"


def score_months(monthly_counts: DataFrame) -> DataFrame:
    """Add a z-score per rate, a combined ``score``, and its top contributor as ``main_signal``."""
    peer_stats = monthly_counts.groupBy("month_start").agg(
        *(
            expr(f"{_peer_group_stats(*counts)} AS {rate}_peers")
            for rate, counts in RATES.items()
        )
    )
    z_scores = (
        f"{_z_score(*counts, f'{rate}_peers')} AS {rate}_z"
        for rate, counts in RATES.items()
    )
    signals = listed(
        f"struct(abs({rate}_z) AS size, IF({rate}_z < 0, 'low_{rate}', 'high_{rate}') AS name)"
        for rate in RATES
    )
    return (
        left_join_lookup(monthly_counts, peer_stats, ["month_start"])
        .selectExpr(*_WORKPLACE_MONTH_KEYS, *_COUNT_COLUMNS, *z_scores)
        .selectExpr(
            *_WORKPLACE_MONTH_KEYS,
            *_COUNT_COLUMNS,
            *(f"round({rate}_z, 4) AS {rate}_z" for rate in RATES),
            f"round(sqrt({' + '.join(f'pow({rate}_z, 2)' for rate in RATES)}), 4) AS score",
            f"greatest({signals}).name AS main_signal",
        )
    )


def unusual_workplace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every workplace and month; the highest scores are candidates for on-site audits."""
    attendance, postings, placement, rules, leaves = load(
        spark, data_dir, *RECONCILE_INPUTS, "leaves"
    )
    monthly_df = place(
        aggregate_workplace_months(attendance, postings, leaves), placement, rules
    )
    keyed_df = monthly_df.selectExpr(
        "*", "coalesce(string(unit_code), unit) AS workplace"
    )
    matched_df = keyed_df.filter("region IS NOT NULL").selectExpr(
        *_WORKPLACE_MONTH_KEYS, *_COUNT_COLUMNS
    )
    return score_months(checkpoint(matched_df))
