"""The audit period."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from musterbook.errors import InputError
from musterbook.functions.sql import literal

# User-entered date format: day, month and four-digit year, with no time or whitespace.
INPUT_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def parse_input_date(text: str) -> date:
    """Parse a ``dd/MM/yyyy`` date, raising :class:`InputError` if it is invalid."""
    match = re.fullmatch(INPUT_DATE_PATTERN, text or "")
    if not match:
        raise InputError(f"{text!r} is not a day written dd/MM/yyyy")
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise InputError(f"{text!r} is not a real day: {error}") from error


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise InputError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Create a period from two ``dd/MM/yyyy`` date strings."""
        return cls(parse_input_date(start), parse_input_date(end))

    def holds(self, date_expr: str) -> str:
        """Build a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} >= {literal(self.start)} AND {date_expr} <= {literal(self.end)})"

    def days(self) -> str:
        """Build a SQL expression for the array of all dates in the period."""
        return f"sequence({literal(self.start)}, {literal(self.end)})"


# Default audit period for the named queries.
SCHOOL_YEAR = Period(date(2024, 1, 5), date(2024, 12, 20))
