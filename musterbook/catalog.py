"""Discover named queries: public functions whose parameters start with ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from musterbook import jobs, models, plans, streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by function name."""
    queries = {}
    for package in (jobs, plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    parameters = list(inspect.signature(member).parameters)
                    if parameters[:2] == ["spark", "data_dir"] and not name.startswith(
                        "_"
                    ):
                        queries[name] = member
    return queries
