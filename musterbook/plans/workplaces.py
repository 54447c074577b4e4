"""Map workplace strings to regions: schools by code, offices by ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import (
    CENTRAL_REGION,
    MUNICIPAL_WORKPLACE,
    SECTION_NAME_LENGTH,
)
from musterbook.functions.parsing import parse_code
from musterbook.functions.sql import literal, evaluate_once
from musterbook.functions.text import strip
from musterbook.inputs import Inputs, load
from musterbook.operators.joins import left_join_lookup
from musterbook.operators.keywords import KeywordRules

# Schools use the format "<code>-<name>". The string is checked untrimmed; null is neither kind.
IS_SCHOOL = "(setor >= '0' AND setor < ':')"
IS_OFFICE = f"NOT {IS_SCHOOL}"

_CODE_TEXT = "substring_index(setor, '-', 1)"
SCHOOL_CODE = f"CASE WHEN {IS_SCHOOL} THEN {parse_code(_CODE_TEXT)} END"

# Normalized workplace key: a school's code, or an office's stripped, uppercased name.
WORKPLACE_KEY = (
    f"IF({IS_SCHOOL}, string({parse_code(_CODE_TEXT)}), upper({strip('setor')}))"
)

IS_AUDITED = f"NOT tplotacao <=> {literal(MUNICIPAL_WORKPLACE)}"

# A workplace's code in the two code systems, the preferred one first.
CODE_TEXTS = "array(codlotacao_seap, cod_lotacao)"


def section_name(region: str, kind: str) -> str:
    """Build the SQL expression for the report section name of a region's schools or offices."""
    name = f"IF({kind} = 'school', replace({region}, 'DRE', 'ESCOLA'), {region})"
    return f"left({name}, {SECTION_NAME_LENGTH})"


def explode_unit_codes(placement: DataFrame) -> DataFrame:
    """Explode audited workplaces by code ``system``, adding ``code_text`` and ``unit_code``."""
    return (
        placement.filter(IS_AUDITED)
        .selectExpr("*", f"posexplode({CODE_TEXTS}) AS (system, code_text)")
        .selectExpr("*", f"{evaluate_once(parse_code('code_text'))} AS unit_code")
    )


def build_lookup(placement: DataFrame) -> DataFrame:
    """Select one workplace per code, by preferred code system and then lowest line number."""
    workplace = "struct(dre AS region, municipio AS municipality, lotacao AS unit_name, line_no)"
    return (
        explode_unit_codes(placement)
        .filter("unit_code IS NOT NULL")
        .groupBy("unit_code")
        .agg(
            expr(f"min_by({workplace}, struct(system, line_no)) AS winner"),
            expr("count(*) AS claims"),
        )
        .selectExpr("unit_code", "winner.*", "claims")
    )


def parse_workplace(df: DataFrame) -> DataFrame:
    """Parse ``setor`` into ``kind``, ``unit_code`` (schools only) and ``unit`` columns."""
    school_name = "IF(contains(setor, '-'), substr(setor, instr(setor, '-') + 1), NULL)"
    return df.selectExpr("*", f"{evaluate_once(SCHOOL_CODE)} AS unit_code").selectExpr(
        "*",
        f"CASE WHEN {IS_SCHOOL} THEN 'school' WHEN setor IS NOT NULL THEN 'admin' END AS kind",
        f"IF({IS_SCHOOL}, concat(unit_code, ' - ', {school_name}), {strip('setor')}) AS unit",
    )


def assign_office_regions(df: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add the matched ``keyword`` and the ``office_region``; both are null for non-office rows."""
    region = f"IF({IS_OFFICE}, coalesce(label, {literal(CENTRAL_REGION)}), NULL)"
    classified = rules.classify(df, f"IF({IS_OFFICE}, upper(setor), NULL)")
    return classified.selectExpr(
        "* EXCEPT (rule_no, label)", f"{region} AS office_region"
    )


def place(df: DataFrame, placement: DataFrame, rules: KeywordRules) -> DataFrame:
    """Resolve each row's ``setor`` to its workplace, ``region``, ``municipality`` and ``section``.

    A row left without a region has a ``reason``: ``null_unit``, ``bad_code`` or ``no_region``.
    """
    lookup = build_lookup(placement).selectExpr(
        "unit_code", "region AS listed_in", "municipality"
    )
    reason = """CASE
        WHEN region IS NOT NULL THEN NULL
        WHEN setor IS NULL THEN 'null_unit'
        WHEN unit_code IS NULL THEN 'bad_code'
        ELSE 'no_region'
    END"""
    return (
        left_join_lookup(
            assign_office_regions(parse_workplace(df), rules), lookup, ["unit_code"]
        )
        .selectExpr(
            "* EXCEPT (listed_in, office_region)",
            "coalesce(listed_in, office_region) AS region",
        )
        .selectExpr(
            "*", f"{section_name('region', 'kind')} AS section", f"{reason} AS reason"
        )
    )


def count_by_workplace(attendance: DataFrame) -> DataFrame:
    """Compute ``row_count`` per distinct ``setor``, so each string is processed only once."""
    return attendance.groupBy("setor").agg(expr("count(*) AS row_count"))


def unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workplace code's region, municipality, name and number of occurrences."""
    return build_lookup(Inputs(spark, data_dir).placement)


def workplace_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct workplace string, parsed, with its region or the reason it has none."""
    attendance, placement, rules = load(
        spark, data_dir, "undated_attendance", "placement", "rules"
    )
    return place(
        attendance.selectExpr("setor").distinct(), placement, rules
    ).selectExpr(
        "setor",
        "kind",
        "unit_code",
        "unit",
        "region",
        "municipality",
        "section",
        "reason",
    )
