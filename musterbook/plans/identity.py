"""Employee identity resolution: unparseable IDs, name variants and rehires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.conventions import IS_IDENTIFIED_EMPLOYEE, UNREADABLE_ID
from musterbook.functions.sql import evaluate_once
from musterbook.functions.text import fold, has_content
from musterbook.inputs import Inputs
from musterbook.operators.graph import connected_components
from musterbook.operators.joins import (
    left_join_lookup,
    never_broadcast,
    splittable_join,
)
from musterbook.plans.reconcile import unexcused
from musterbook.session import checkpoint

_MATCH_KEYS = ["employee_name", "setor"]


def suggest_employees(attendance: DataFrame) -> DataFrame:
    """Suggest an employee for each name and workplace with an unparseable ID, if exactly one matches."""
    valid_id = f"nullif(employee_id, {UNREADABLE_ID})"
    return (
        attendance.filter("employee_name != '' AND setor != ''")
        .groupBy(*_MATCH_KEYS, "employee_id")
        .count()
        .groupBy(*_MATCH_KEYS)
        .agg(
            expr(f"sum(IF({valid_id} IS NULL, count, 0)) AS row_count"),
            expr(f"count({valid_id}) AS matches"),
            expr(
                f"IF(count({valid_id}) = 1, min({valid_id}), NULL) AS suggested_employee_id"
            ),
        )
        .filter("row_count > 0")
    )


def find_name_variants(attendance: DataFrame) -> DataFrame:
    """Find names that differ from each employee's most frequent name, ignoring accents and case."""
    name_counts = checkpoint(
        attendance.groupBy("employee_id", "employee_name")
        .count()
        .selectExpr("*", f"{evaluate_once(fold('employee_name'))} AS other_name")
        .filter(f"other_name != '' AND {IS_IDENTIFIED_EMPLOYEE}")
        .groupBy("employee_id", "other_name")
        .agg(expr("sum(count) AS other_rows"))
    )
    canonical_names = name_counts.groupBy("employee_id").agg(
        expr("min_by(other_name, struct(-other_rows, other_name)) AS usual_name"),
        expr("max(other_rows) AS usual_rows"),
        expr("count(*) AS names"),
    )
    variants = splittable_join(
        name_counts,
        canonical_names.filter("names > 1"),
        ["employee_id"],
        "inner",
        "other_name != usual_name",
    )
    return variants.selectExpr(
        "employee_id",
        "other_name",
        "usual_name",
        "other_rows",
        "usual_rows",
        "levenshtein(other_name, usual_name) AS edit_distance",
    )


def link_employees(identities: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between employee IDs that share a name and workplace.

    Linking each ID only to its group's smallest gives the same connected components as all pairs.
    """
    shared_keys = (
        identities.groupBy(*_MATCH_KEYS)
        .agg(expr("min(employee_id) AS smallest"), expr("count(*) AS employees"))
        .filter(
            f"employees > 1 AND {has_content('employee_name')} AND {has_content('setor')}"
        )
    )
    linked = splittable_join(
        identities, never_broadcast(shared_keys), _MATCH_KEYS, "inner"
    )
    return linked.selectExpr("employee_id AS a", "smallest AS b")


def assign_person_ids(attendance: DataFrame) -> DataFrame:
    """Assign the same ``person_id`` to all employee IDs in a connected component."""
    identities = checkpoint(
        attendance.selectExpr(*_MATCH_KEYS, "employee_id").distinct()
    )
    identities = identities.filter(IS_IDENTIFIED_EMPLOYEE)
    components = connected_components(link_employees(identities)).toDF(
        "employee_id", "person_id"
    )
    return (
        identities.selectExpr("employee_id", "employee_id AS person_id")
        .union(components)
        .groupBy("employee_id")
        .agg(expr("min(person_id) AS person_id"))
    )


def count_per_person(person_ids: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add each person's counts of distinct employee IDs and unexcused days to ``person_ids``."""
    absence_days = (
        unexcused(attendance).selectExpr("employee_id", "absence_date").distinct()
    )
    totals = (
        person_ids.join(never_broadcast(absence_days), "employee_id", "left")
        .groupBy("person_id")
        .agg(
            expr("count(DISTINCT employee_id) AS group_size"),
            expr("count(DISTINCT absence_date) AS unexcused_days"),
        )
    )
    return left_join_lookup(person_ids, never_broadcast(totals), ["person_id"])


def recover_unreadable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely employee for rows with an unparseable ID, matching on name and workplace."""
    return suggest_employees(Inputs(spark, data_dir).undated_attendance)


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs with several names; a small edit distance suggests a typo, a large one a wrong ID."""
    return find_name_variants(Inputs(spark, data_dir).undated_attendance)


def staff_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the employee IDs that belong to the same person and total their absences."""
    inputs = Inputs(spark, data_dir)
    person_ids = checkpoint(assign_person_ids(inputs.undated_attendance))
    return count_per_person(person_ids, inputs.attendance)
