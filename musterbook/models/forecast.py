"""Forecast daily unexcused absences per region as a smoothed level times weekday seasonality."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.functions.sql import literal
from musterbook.inputs import load
from musterbook.period import Period
from musterbook.plans.reconcile import unexcused
from musterbook.plans.workplaces import place
from musterbook.session import checkpoint, new_work_folder
from musterbook.sinks.tables import Table

log = logging.getLogger(__name__)

HISTORY = Period(date(2024, 1, 1), date(2024, 11, 30))
HORIZON_DAYS = 31

# Half-life, in days, of the exponential weights used to estimate a region's level.
LEVEL_HALF_LIFE = 28

# Weight, in absences, of the pooled weekday profile used as a prior for each region's profile.
POOLED_PROFILE_WEIGHT = 200


def forecast_days(absences: DataFrame, history: Period, horizon_days: int) -> DataFrame:
    """Return ``actual``, ``forecast`` and ``plain_mean`` per region and day after ``history``."""
    calendar = Period(history.start, history.end + timedelta(horizon_days))
    # This aggregation yields one row per region and calendar day, regardless of input size.
    daily_counts = (
        absences.filter(f"region IS NOT NULL AND {calendar.holds('absence_date')}")
        .groupBy("region", "absence_date")
        .count()
        .groupBy("region")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(absence_date, count))) AS counts"
            )
        )
        .selectExpr("*", f"explode({calendar.days()}) AS day")
        .selectExpr("region", "day", "coalesce(counts[day], 0) AS actual")
    )
    in_history = history.holds("day")
    age_days = f"datediff({literal(history.end)}, day)"
    over_region = "OVER (PARTITION BY region)"
    pooled_share = (
        "try_divide(sum(seen) OVER (PARTITION BY weekday(day)), sum(seen) OVER ())"
    )
    weekday_total = "sum(seen) OVER (PARTITION BY region, weekday(day))"
    level = f"try_divide(sum(weight * seen) {over_region}, sum(weight * profile) {over_region})"
    return (
        daily_counts.selectExpr(
            "*",
            f"IF({in_history}, actual, NULL) AS seen",
            f"IF({in_history}, pow(0.5, {age_days} / {LEVEL_HALF_LIFE}), NULL) AS weight",
        )
        .selectExpr(
            "*",
            f"{weekday_total} + {POOLED_PROFILE_WEIGHT} * {pooled_share} AS profile",
        )
        .selectExpr(
            "*",
            f"profile * {level} AS forecast",
            f"avg(seen) {over_region} AS plain_mean",
        )
        .filter(f"NOT {in_history} AND plain_mean > 0")
        .selectExpr(
            "region", "day AS forecast_date", "actual", "forecast", "plain_mean"
        )
    )


def run_forecast(
    absences: DataFrame, history: Period, horizon_days: int, output_dir: str
) -> DataFrame:
    """Write the forecast to ``<output_dir>/forecast`` with its MAE and the mean baseline's MAE."""
    forecast_df = checkpoint(forecast_days(absences, history, horizon_days))
    mae = forecast_df.selectExpr(
        "avg(abs(forecast - actual)) AS forecast",
        "avg(abs(plain_mean - actual)) AS plain_mean",
    ).first()
    log.info("mean absolute error: %s, against %s for the plain mean", *mae)
    table = Table(absences.sparkSession, f"{output_dir}/forecast")
    table.replace(forecast_df.drop("plain_mean"), mean_absolute_error=mae.asDict())
    return table.read()


def forecast_region_absences(
    spark: SparkSession,
    data_dir: str,
    history: Period = HISTORY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual unexcused row counts per region and day over the horizon."""
    attendance, placement, rules = load(
        spark, data_dir, "attendance", "placement", "rules"
    )
    absences = place(unexcused(attendance), placement, rules)
    return run_forecast(
        absences, history, horizon_days, new_work_folder(spark, "forecast")
    )
