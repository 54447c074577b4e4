"""Calendar arithmetic that does not depend on the session's time zone."""


def month_start(day: str) -> str:
    """Truncate ``day`` to the first day of its month."""
    return f"trunc({day}, 'MONTH')"


def is_working_day(day: str) -> str:
    """Check whether ``day`` falls on Monday to Friday."""
    return f"weekday({day}) < 5"


def working_day_no(day: str) -> str:
    """Return a sequential working-day index in which Monday directly follows Friday."""
    first_monday = "DATE'0001-01-01'"
    return f"(datediff({day}, {first_monday}) DIV 7 * 5 + weekday({day}))"


def descending_time_key(timestamp: str) -> str:
    """Return a sort key that orders ``timestamp`` (TIMESTAMP_NTZ) from latest to earliest."""
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' - {timestamp})"


def hours_since_midnight(day: str, timestamp: str) -> str:
    """Return the fractional hours from the start of ``day`` to ``timestamp`` (TIMESTAMP_NTZ)."""
    seconds = f"CAST({timestamp} - CAST({day} AS TIMESTAMP_NTZ) AS DECIMAL(18, 6))"
    return f"(CAST({seconds} AS DOUBLE) / 3600)"
