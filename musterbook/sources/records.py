"""Add typed columns to raw attendance, ledger and leave rows, in batch or streaming mode.

The raw columns are retained so that rejected rows can be quarantined unmodified. Spark prunes any
columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.conventions import FULL_DAY_POSTING, PART_DAY_POSTING, UNEXCUSED_MARK
from musterbook.functions.parsing import (
    normalize_id,
    parse_day,
    parse_minutes,
    parse_number,
)
from musterbook.functions.sql import literal, evaluate_once
from musterbook.functions.text import is_blank

IS_POSTING = f"frequencia IN ({literal(FULL_DAY_POSTING)}, {literal(PART_DAY_POSTING)})"


def is_unexcused(occurrence: str) -> str:
    """Build a SQL predicate, never null, for whether an occurrence is an unexcused absence."""
    return f"({occurrence} IS NOT NULL AND contains({occurrence}, {literal(UNEXCUSED_MARK)}))"


def parse_attendance(raw_df: DataFrame, with_day: bool = True) -> DataFrame:
    """Add normalized IDs, ``absence_date``, ``missing_minutes`` and an ``unexcused`` flag.

    Date parsing is the only step Spark cannot prune, so pass ``with_day=False`` if it is unused.
    """
    date_exprs = (
        [f"{evaluate_once(parse_day('datafrequencia'))} AS absence_date"]
        if with_day
        else []
    )
    return raw_df.selectExpr(
        "*",
        f"{normalize_id('matricula')} AS employee_id",
        f"{normalize_id('vinculo')} AS contract_id",
    ).selectExpr(
        "*",
        *date_exprs,
        "nome AS employee_name",
        "mf AS occurrence",
        f"{is_unexcused('mf')} AS unexcused",
        "horaexecutada AS hours_worked",
        "saldofaltante AS missing_balance",
        f"{parse_minutes('saldofaltante')} AS missing_minutes",
    )


def parse_postings(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to unexcused absence postings and add normalized IDs and ``absence_date``.

    ``amount`` is the number as entered. ``quantity`` is the same value, converted from minutes to
    hours for ``part_day`` postings.
    """
    amount = parse_number("quantidade")
    is_part_day = f"frequencia = {literal(PART_DAY_POSTING)}"
    return (
        ledger.filter(IS_POSTING)
        .selectExpr(
            "*",
            f"{normalize_id('numfunc')} AS employee_id",
            f"{normalize_id('numvinc')} AS contract_id",
            "frequencia AS entry_type",
            f"{is_part_day} AS part_day",
            f"{amount} AS amount",
            f"{amount} / IF({is_part_day}, 60, 1) AS quantity",
        )
        .selectExpr("*", f"{evaluate_once(parse_day('dtini'))} AS absence_date")
    )


def parse_leaves(raw_df: DataFrame) -> DataFrame:
    """Add the contract key, ``start_date``, ``end_date`` and a validation ``status`` to leaves.

    Only ``valid`` leaves cover any dates. The other statuses are ``bad_start``, ``open`` (no end
    date), ``bad_end`` and ``reversed``.
    """
    status_expr = f"""CASE
        WHEN start_date IS NULL THEN 'bad_start'
        WHEN {is_blank("datafinal")} THEN 'open'
        WHEN end_date IS NULL THEN 'bad_end'
        WHEN start_date > end_date THEN 'reversed'
        ELSE 'valid'
    END"""
    return (
        raw_df.selectExpr(
            "*",
            f"{normalize_id('func')} AS employee_id",
            f"{normalize_id('vinc')} AS contract_id",
            "tipo AS leave_type",
        )
        .selectExpr(
            "*",
            f"{evaluate_once(parse_day('datainicial'))} AS start_date",
            f"{evaluate_once(parse_day('datafinal'))} AS end_date",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )
