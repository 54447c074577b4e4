"""Reference DuckDB SQL for cross-checking the named queries on a second engine.

Each statement is in the ``sql`` directory next to its query and favors clarity over speed.
It reads the input tables by name, through the shared definitions in ``plans/sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def to_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL statement equivalent to ``query``, or ``None`` if it has no SQL equivalent."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return with_definitions(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs, such as ``clock`` and ``report``, to ``statement``."""
    definitions = (files("musterbook.plans") / "sql" / "definitions.sql").read_text(
        "utf-8"
    )
    return f"{definitions}\nSELECT * FROM (\n{statement}\n)"
