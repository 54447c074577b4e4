"""Helpers for building Spark SQL expressions safely."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

# "$" is escaped because Spark substitutes ${...} before it parses an expression.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | date) -> str:
    """Format ``value`` as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"'{value.translate(_STRING_ESCAPES)}'"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(expressions: Iterable[str]) -> str:
    """Join the expressions into a comma-separated list."""
    return ", ".join(expressions)


def text_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({listed(map(literal, values))})"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive ``expression`` so that a select evaluates it exactly once per row.

    Spark inlines a plain alias into every downstream filter and join key that uses it. The output
    of a single-element generator is not inlined, and filters on other columns are still pushed
    down to the scan.
    """
    return f"explode(array({expression}))"
