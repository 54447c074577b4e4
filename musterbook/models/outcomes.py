"""Predict whether an absence day will remain unposted or be covered by a late leave record.

Both models train on days before a cutoff date, and are scored and evaluated on the remaining days.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    IS_IDENTIFIED_EMPLOYEE,
    UNREADABLE_ID,
)
from musterbook.functions.days import month_start
from musterbook.functions.sql import listed, literal
from musterbook.inputs import load
from musterbook.models.classifier import StoredClassifier, evaluate_predictions
from musterbook.operators.joins import broadcast_if_small, left_join_lookup
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.contracts import CONTRACT_WINDOW
from musterbook.plans.reconcile import (
    aggregate_by_day,
    filter_by_period,
    flag_posted,
    unexcused,
)
from musterbook.plans.report import flag_on_leave
from musterbook.plans.workplaces import WORKPLACE_KEY
from musterbook.session import checkpoint, new_work_folder
from musterbook.sinks.tables import Table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 10, 1)

# Minimum shift length; shorter absences count as arriving late or leaving early.
SHIFT_MINUTES = 240

_DAY_FEATURES = {
    "whole_shift": "whole_shift",
    "week_edge": "weekday(absence_date) IN (0, 4)",
    "shared_number": f"NOT {IS_IDENTIFIED_EMPLOYEE}",
    "unreadable_contract": f"contract_id = {UNREADABLE_ID}",
    "dated_after_arrival": "absence_date > arrived_on",
    "shifts_missed_within_3_days": "IF(whole_shift, log1p(shifts_3), 0)",
    "shifts_missed_within_10_days": "IF(whole_shift, log1p(shifts_10), 0)",
}

UNPOSTED_FEATURES = {
    **_DAY_FEATURES,
    "workplace_log_odds": "ln((workplace_unposted + 3) / (workplace_posted + 3))",
    "contract_log_odds": "ln((contract_unposted + 3) / (contract_posted + 3))",
}

LEAVE_FEATURES = {
    **_DAY_FEATURES,
    "unposted_shifts_within_10_days": "IF(whole_shift, log1p(unposted_shifts_10), 0)",
    "contract_unposted_share": "unposted_share",
}


def _centred_window(days: int) -> str:
    return (
        f"OVER ({CONTRACT_WINDOW} RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING)"
    )


def _build_day_features(
    attendance: DataFrame, postings: DataFrame, period: Period
) -> DataFrame:
    """Return the period's unexcused days with ``unposted`` and rolling missed-shift counts."""
    days = aggregate_by_day(
        unexcused(attendance, period),
        f"coalesce(max(missing_minutes) >= {SHIFT_MINUTES}, true) AS whole_shift",
        "date(min(loaded_at)) AS arrived_on",
        f"min(xxhash64({WORKPLACE_KEY})) AS workplace",
    )
    return flag_posted(days, filter_by_period(postings, period)).selectExpr(
        "*",
        "NOT posted AS unposted",
        f"count_if(whole_shift) {_centred_window(3)} AS shifts_3",
        f"count_if(whole_shift) {_centred_window(10)} AS shifts_10",
    )


def _add_posting_history(days: DataFrame, cutoff: date) -> DataFrame:
    """Add counts of posted and unposted days before ``cutoff``, per contract and per workplace.

    Each row's own month is excluded from the counts to prevent target leakage.
    """
    counts = {
        outcome: f"count_if({outcome} AND absence_date < {literal(cutoff)})"
        for outcome in ("posted", "unposted")
    }
    by_contract = f"PARTITION BY {listed(CONTRACT_KEY)}"
    contract_counts = (
        f"{count} OVER ({by_contract}) - {count} OVER ({by_contract}, month) AS contract_{outcome}"
        for outcome, count in counts.items()
    )
    # Rows per workplace are unbounded, so pre-aggregate by month before applying the window.
    workplace_counts = (
        expr(
            f"sum({count}) OVER (PARTITION BY workplace) - {count} AS workplace_{outcome}"
        )
        for outcome, count in counts.items()
    )
    days = days.selectExpr("*", f"{month_start('absence_date')} AS month")
    days = checkpoint(days.selectExpr("*", *contract_counts))
    workplace_history = days.groupBy("workplace", "month").agg(*workplace_counts)
    return left_join_lookup(
        days, broadcast_if_small(workplace_history), ["workplace", "month"]
    )


def run_unposted_model(
    attendance: DataFrame,
    postings: DataFrame,
    period: Period,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Predict the ``risk`` that each absence day on or after ``cutoff`` is never posted.

    The main features are the posting histories of the day's workplace and contract.
    """
    examples = _add_posting_history(
        _build_day_features(attendance, postings, period), cutoff
    )
    return _train_and_score(
        examples, "unposted", "risk", UNPOSTED_FEATURES, cutoff, output_dir
    )


def run_leave_model(
    attendance: DataFrame,
    postings: DataFrame,
    leaves: DataFrame,
    period: Period,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Predict the ``chance`` that each unposted day on or after ``cutoff`` is covered by leave.

    Leave appears as a run of unposted full-shift absences. Leave records are used only for labels.
    """
    days = _build_day_features(attendance, postings, period).selectExpr(
        "* EXCEPT (workplace)",
        f"count_if(whole_shift AND unposted) {_centred_window(10)} AS unposted_shifts_10",
        f"avg(int(unposted)) OVER (PARTITION BY {listed(CONTRACT_KEY)}) AS unposted_share",
    )
    examples = flag_on_leave(days.filter("unposted"), leaves, period)
    examples = checkpoint(examples.withColumnRenamed("on_leave", "covered"))
    return _train_and_score(
        examples, "covered", "chance", LEAVE_FEATURES, cutoff, output_dir
    )


def _train_and_score(
    examples: DataFrame,
    label_col: str,
    probability_col: str,
    features: Mapping[str, str],
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Train on the rows before ``cutoff`` and score the rest.

    Writes ``model`` and ``scores``, with evaluation metrics, under ``<output_dir>/<label_col>``.
    """
    spark = examples.sparkSession
    base_dir = f"{output_dir}/{label_col}"
    before_cutoff = f"absence_date < {literal(cutoff)}"
    model = StoredClassifier(spark, f"{base_dir}/model")
    model.train(examples.filter(before_cutoff), label_col, features)
    predictions = model.score(examples.filter(f"NOT {before_cutoff}"), probability_col)
    scores_table = Table(spark, f"{base_dir}/scores")
    scores_table.replace(
        predictions.selectExpr(*CONTRACT_DAY_KEY, label_col, probability_col)
    )
    metrics = (
        evaluate_predictions(scores_table.read(), label_col, probability_col)
        .first()
        .asDict()
    )
    scores_table.publish(scores_table.draft(), scores_table.entries, quality=metrics)
    log.info("quality of the %s model from %s on: %s", label_col, cutoff, metrics)
    return scores_table.read()


def predict_unposted(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the risk that each recent absence is never posted, to prioritize early follow-up."""
    attendance, postings = load(spark, data_dir, "attendance", "postings")
    return run_unposted_model(
        attendance, postings, period, cutoff, new_work_folder(spark, "model")
    )


def predict_leave_cover(
    spark: SparkSession,
    data_dir: str,
    period: Period = SCHOOL_YEAR,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that a late-arriving leave record covers each recent unposted day."""
    tables = load(spark, data_dir, "attendance", "postings", "leaves")
    return run_leave_model(*tables, period, cutoff, new_work_folder(spark, "model"))
