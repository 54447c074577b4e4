"""User-facing exceptions with actionable messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class InputError(ValueError):
    """Raised when a period, path, column or setting is missing or invalid."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another run commits to the same output first."""


@contextmanager
def reading(name: str) -> Iterator[None]:
    """Re-raise an ``AnalysisException`` from reading input ``name`` as an :class:`InputError`."""
    try:
        yield
    except AnalysisException as error:
        raise InputError(f"cannot read {name}: {error.getMessage()}") from error
