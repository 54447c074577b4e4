"""Control totals that account for every input row, and data quality metrics for the input."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import CONTRACT_DAY_KEY, UNREADABLE_ID
from musterbook.functions.parsing import (
    parse_code,
    parse_day,
    parse_minutes,
    parse_number,
)
from musterbook.functions.sql import listed, literal, text_array
from musterbook.functions.text import is_blank
from musterbook.inputs import Inputs
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import left_join_lookup
from musterbook.period import SCHOOL_YEAR, Period
from musterbook.plans.reconcile import filter_by_period, posted_days
from musterbook.plans.report import RECONCILE_INPUTS, flag_on_leave
from musterbook.plans.workplaces import place
from musterbook.session import run_concurrently

# Parser for each typed column, by table.
COLUMN_PARSERS = {
    "attendance": {
        "matricula": parse_code,
        "vinculo": parse_code,
        "datafrequencia": parse_day,
        "horaexecutada": parse_minutes,
        "saldofaltante": parse_minutes,
    },
    "ledger": {
        "numfunc": parse_code,
        "numvinc": parse_code,
        "dtini": parse_day,
        "quantidade": parse_number,
    },
    "leaves": {
        "func": parse_code,
        "vinc": parse_code,
        "datainicial": parse_day,
        "datafinal": parse_day,
    },
}


def count_outcomes(inputs: Inputs, period: Period) -> DataFrame:
    """Count each export's attendance rows by the first audit outcome that applies to them."""
    attendance, postings, placement, rules, leaves = inputs.load(
        *RECONCILE_INPUTS, "leaves"
    )
    posted = posted_days(filter_by_period(postings, period), "true AS posted")
    absences = left_join_lookup(
        attendance.filter("unexcused"), posted, CONTRACT_DAY_KEY
    )
    outcome_expr = f"""CASE
        WHEN absence_date IS NULL THEN 'bad_date'
        WHEN NOT {period.holds("absence_date")} THEN 'outside_period'
        WHEN posted AND {UNREADABLE_ID} IN (employee_id, contract_id) THEN 'posted_as_id_0'
        WHEN posted THEN 'posted'
        ELSE coalesce(reason, IF(on_leave, 'on_leave', 'open'))
    END"""
    enriched = flag_on_leave(place(absences, placement, rules), leaves, period)
    # Most rows are not unexcused; counting them reads only two columns and skips the joins.
    outcomes = union_by_name(
        enriched.selectExpr("export_name", f"{outcome_expr} AS outcome"),
        inputs.undated_attendance.filter("NOT unexcused").selectExpr(
            "export_name", "'not_unexcused' AS outcome"
        ),
    )
    return outcomes.groupBy("export_name", "outcome").agg(
        expr("count(*) AS row_count"),
        expr("count(*) / sum(count(*)) OVER (PARTITION BY export_name) AS share"),
    )


def profile_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Count the missing, unparseable and distinct values of each column in ``parsers``.

    Raw values are aggregated before parsing, so each distinct value is parsed only once.
    """
    raw_values = df.selectExpr(
        f"posexplode(array({listed(parsers)})) AS (position, text)", "1 AS n"
    )
    # Zero-count placeholders give each column an output row even if the table is empty.
    placeholders = df.sparkSession.range(len(parsers), numPartitions=1)
    when_clauses = " ".join(
        f"WHEN {position} THEN string({parse('text')})"
        for position, parse in enumerate(parsers.values())
    )
    return (
        raw_values.union(placeholders.selectExpr("int(id)", "NULL", "0"))
        .groupBy("position", "text")
        .agg(expr("sum(n) AS copies"))
        .selectExpr(
            "*",
            f"CASE position {when_clauses} END AS reading",
            f"{is_blank('text')} AS blank",
        )
        .groupBy("position")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(blank, copies, 0)) AS missing"),
            expr("sum(IF(reading IS NULL AND NOT blank, copies, 0)) AS unreadable"),
            expr("count(reading) AS spellings"),
            expr("count(DISTINCT reading) AS distinct_values"),
            expr("coalesce(max(length(text)), 0) AS max_length"),
        )
        .selectExpr(
            f"{text_array(parsers)}[position] AS column_name", "* EXCEPT (position)"
        )
    )


def audit_funnel(
    spark: SparkSession, data_dir: str, period: Period = SCHOOL_YEAR
) -> DataFrame:
    """Report control totals: attendance row counts by export and audit outcome."""
    return count_outcomes(Inputs(spark, data_dir), period)


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or unparseable IDs, dates and amounts in attendance, ledger and leaves."""
    inputs = Inputs(spark, data_dir)

    def profile_table(table: str) -> DataFrame:
        column_stats = profile_columns(inputs.table(table), COLUMN_PARSERS[table])
        return column_stats.selectExpr(f"{literal(table)} AS table_name", "*")

    return union_by_name(
        *run_concurrently(
            spark, *(partial(profile_table, table) for table in COLUMN_PARSERS)
        )
    )
