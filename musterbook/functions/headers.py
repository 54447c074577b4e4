"""Functions for headers stored as arrays of column names, so the schema can vary per file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from musterbook.functions.sql import literal, text_array
from musterbook.functions.text import strip


def clean_header(
    header: str,
    underscores: bool = False,
    upper: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> str:
    """Strip each name, optionally replace spaces with ``_`` and uppercase it, and apply aliases."""
    name_expr = strip("coalesce(name, '')")
    if underscores:
        name_expr = f"replace({name_expr}, ' ', '_')"
    if upper:
        name_expr = f"upper({name_expr})"
    header = f"transform({header}, name -> {name_expr})"
    for alias, canonical_name in (aliases or {}).items():
        rename_expr = f"IF(name = {literal(alias)}, {literal(canonical_name)}, name)"
        header = f"transform({header}, name -> {rename_expr})"
    return header


def non_empty_names(header: str) -> str:
    """Return the non-empty column names in ``header``."""
    return f"array_remove({header}, '')"


def has_duplicate_names(header: str) -> str:
    """Check whether ``header`` has duplicate column names, ignoring empty ones."""
    return f"size(array_distinct({non_empty_names(header)})) < size({non_empty_names(header)})"


def missing_names(header: str, required: Iterable[str]) -> str:
    """Return a sorted array of the ``required`` column names missing from ``header``."""
    return f"array_except({text_array(sorted(required))}, {header})"


def find_name(header: str, tokens: Iterable[str]) -> str:
    """Return the first column name containing all tokens in any order, or null if none matches."""
    contains_all = " AND ".join(f"contains(name, {literal(token)})" for token in tokens)
    return f"get(filter({header}, name -> {contains_all}), 0)"


def index_of(header: str, name: str) -> str:
    """Return the zero-based index of the first column called ``name``.

    A missing column gives -1, for which ``get`` returns null.
    """
    return f"coalesce(CAST(array_position({header}, {name}) AS INT) - 1, -1)"
