"""Operators for normalizing, validating and aligning column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from musterbook.errors import InputError


def normalize_headers(
    df: DataFrame, underscores: bool = False, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim column names, optionally replace inner spaces with ``_``, then apply ``aliases``."""
    names = [name.strip() for name in df.columns]
    if underscores:
        names = [name.replace(" ", "_") for name in names]
    names = [(aliases or {}).get(name, name) for name in names]
    duplicates = sorted(
        name for name, count in Counter(names).items() if name and count > 1
    )
    if duplicates:
        raise InputError(f"several columns are named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise if a required column is missing (case-insensitive, as in Spark)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required columns {', '.join(missing)}"
        )
    return df


def mark_extra_columns(df: DataFrame, known: Iterable[str]) -> DataFrame:
    """Prefix columns not in ``known`` with ``extra_`` to avoid collisions with derived columns."""
    known = {name.lower() for name in known}
    names = [
        name.lower() if name.lower() in known else f"extra_{name}"
        for name in df.columns
    ]
    return df if names == df.columns else df.toDF(*names)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
