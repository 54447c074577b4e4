"""Find gaps in the workplace list and the keyword rules, and suggest fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import IS_IDENTIFIED_EMPLOYEE
from musterbook.functions.parsing import parse_code
from musterbook.functions.sql import evaluate_once
from musterbook.functions.text import remove_accents, substrings
from musterbook.inputs import load
from musterbook.operators.columns import union_by_name
from musterbook.operators.graph import connected_components, propagate_labels
from musterbook.operators.joins import left_join_lookup
from musterbook.operators.keywords import KeywordRules, find_keyword_matches
from musterbook.operators.ranking import deduplicate_by_key
from musterbook.operators.similarity import jaccard_join
from musterbook.plans.workplaces import (
    IS_AUDITED,
    IS_OFFICE,
    IS_SCHOOL,
    SCHOOL_CODE,
    build_lookup,
    count_by_workplace,
)
from musterbook.session import checkpoint


def _codes_with_region(placement: DataFrame) -> DataFrame:
    return (
        build_lookup(placement)
        .filter("region IS NOT NULL")
        .selectExpr("unit_code", "region")
    )


def match_schools_by_name(
    attendance: DataFrame, placement: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match each school string without a region to the most similar listed workplace name.

    Similarity is the Jaccard index of the uppercased strings' character trigrams.
    """
    schools = count_by_workplace(attendance.filter(IS_SCHOOL))
    schools = schools.selectExpr("*", f"{evaluate_once(SCHOOL_CODE)} AS unit_code")
    unmatched = checkpoint(
        left_join_lookup(schools, _codes_with_region(placement), ["unit_code"])
        .filter("region IS NULL")
        .selectExpr("monotonically_increasing_id() AS text_no", "setor", "row_count")
    )
    candidates = placement.filter(
        f"{IS_AUDITED} AND dre IS NOT NULL AND lotacao IS NOT NULL"
    )
    candidates = candidates.selectExpr(
        "line_no", "lotacao AS unit_name", "dre AS region"
    )
    matches = jaccard_join(
        unmatched.selectExpr("text_no", f"{substrings('upper(setor)', 3)} AS tokens"),
        "text_no",
        candidates.selectExpr(
            "line_no", f"{substrings('upper(unit_name)', 3)} AS tokens"
        ),
        "line_no",
        threshold,
    )
    best_matches = deduplicate_by_key(matches, ["text_no"], ["-similarity", "line_no"])
    return unmatched.join(
        left_join_lookup(best_matches, candidates, ["line_no"]), "text_no", "left"
    ).selectExpr("setor", "row_count", *candidates.columns, "similarity")


def compute_rule_coverage(attendance: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count the office rows each rule matches, classifies, or misses only because of accents."""
    offices = rules.classify(
        count_by_workplace(attendance.filter(IS_OFFICE)), "upper(setor)"
    )
    # Retry unmatched strings with accents removed from both the string and the keywords.
    match_text = f"IF(rule_no IS NULL, {remove_accents('upper(setor)')}, upper(setor))"
    office_texts = offices.selectExpr(
        "row_count",
        f"{evaluate_once('rule_no')} AS winner",
        f"{evaluate_once(match_text)} AS text",
    )
    variants = f"stack(2, false, keyword, true, {remove_accents('keyword')}) AS (bare, keyword)"
    matches = find_keyword_matches(
        office_texts, "text", rules.table.selectExpr("rule_no", variants)
    )
    metrics = {
        "matched_rows": "sum(IF(bare, 0, row_count))",
        "won_rows": "sum(IF(rule_no = winner, row_count, 0))",
        "won_workplaces": "count_if(rule_no = winner)",
        "accent_misses": "sum(IF(bare, row_count, 0))",
    }
    totals = (
        matches.filter("bare = (winner IS NULL)")
        .groupBy("rule_no")
        .agg(*(expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()))
    )
    return rules.table.join(totals, "rule_no", "left").selectExpr(
        "rule_no",
        "keyword",
        "label AS region",
        *(f"coalesce({n}, 0) AS {n}" for n in metrics),
    )


def group_codes(attendance: DataFrame, placement: DataFrame) -> DataFrame:
    """Group codes linked by placement rows into connected components with region and row counts."""
    edges = placement.selectExpr(
        f"{evaluate_once(parse_code('codlotacao_seap'))} AS a",
        f"{evaluate_once(parse_code('cod_lotacao'))} AS b",
        "dre",
    )
    components = connected_components(edges).selectExpr(
        "node AS unit_code", "component"
    )
    row_counts = (
        count_by_workplace(attendance.filter(IS_SCHOOL))
        .groupBy(expr(f"{SCHOOL_CODE} AS unit_code"))
        .agg(expr("sum(row_count) AS row_count"))
    )
    code_regions = edges.selectExpr("explode(array(a, b)) AS unit_code", "dre")
    code_records = checkpoint(
        left_join_lookup(
            union_by_name(code_regions, row_counts).filter("unit_code IS NOT NULL"),
            components,
            ["unit_code"],
        ).selectExpr("*", "coalesce(component, unit_code) AS group_code")
    )
    totals = code_records.groupBy("group_code").agg(
        expr("count(DISTINCT unit_code) AS group_size"),
        expr("count(DISTINCT dre) AS group_regions"),
        expr("coalesce(sum(row_count), 0) AS group_rows"),
    )
    codes = (
        code_records.filter("row_count IS NULL")
        .selectExpr("unit_code", "group_code")
        .distinct()
    )
    return left_join_lookup(codes, totals, ["group_code"])


def infer_regions(attendance: DataFrame, placement: DataFrame) -> DataFrame:
    """Infer a school's missing region as the most common among the schools it shares staff with.

    Inferred regions propagate iteratively; ``round_no`` is the distance from a listed school. Both
    are null for a school that is not connected to a listed one through shared staff.
    """
    school_staff = checkpoint(
        attendance.filter(IS_SCHOOL)
        .selectExpr(f"{SCHOOL_CODE} AS unit_code", "employee_id")
        .distinct()
    ).filter("unit_code IS NOT NULL")
    known_regions = _codes_with_region(placement)
    inferred_regions = propagate_labels(
        school_staff.filter(IS_IDENTIFIED_EMPLOYEE).toDF("node", "tie"),
        known_regions.toDF("node", "label"),
    )
    return (
        school_staff.selectExpr("unit_code")
        .distinct()
        .join(known_regions, "unit_code", "left_anti")
        .join(
            inferred_regions.toDF("unit_code", "region", "round_no"),
            "unit_code",
            "left",
        )
    )


def match_unplaced_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similarly named listed school for each school whose code maps to no region."""
    return match_schools_by_name(
        *load(spark, data_dir, "undated_attendance", "placement")
    )


def keyword_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which region keywords take effect, are shadowed, or lack an accented variant."""
    return compute_rule_coverage(*load(spark, data_dir, "undated_attendance", "rules"))


def unit_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked across the two code systems; a multi-region group needs correcting."""
    return group_codes(*load(spark, data_dir, "undated_attendance", "placement"))


def infer_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a likely region for each school that has none in the workplace list."""
    return infer_regions(*load(spark, data_dir, "undated_attendance", "placement"))
