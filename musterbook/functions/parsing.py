"""Parse numbers, ids, dates and durations from exported text.

Leading and trailing spaces are ignored and digits must be ASCII. Malformed text returns null
instead of raising. Every cast is guarded by a regex, and the most common format is checked first
because it is the cheapest.
"""

from musterbook.conventions import UNREADABLE_ID

_NUMBER = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_PLAIN_DECIMAL = r"^ *\d{1,18}(?:\.\d*)? *\z"
_EXCESS_DIGIT = r"(^[^1-9eE]*+(?:\.?\d){19}\.?|\G(?!^)\.?)\d"

_PLAIN_DAY = r"^\d\d/\d\d/[1-9]\d{3}\z"
_YEAR = r"((?!0000)\d{4})"
_DAY_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_YEAR_FIRST = rf"{_YEAR}-(\d\d)-(\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_DAY = rf"^ *(?:{_DAY_FIRST}|{_YEAR_FIRST}) *\z"

_DURATION = r"^ *\d\d?:[0-5]\d(?::[0-5]\d)? *\z"


def parse_number(text: str) -> str:
    """Parse a decimal with optional sign, fraction and exponent as a double."""
    # Adding zero normalizes -0.0 to 0.0.
    return f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN CAST({text} AS DOUBLE) + 0 END"


def parse_code(text: str) -> str:
    """Parse a number as an exact 64-bit integer, truncating toward zero. Overflow returns null.

    Significant digits beyond the nineteenth are zeroed so the decimal cast cannot round up. A
    double is used only to classify the magnitude as near zero, in range or too large, which works
    for any exponent.
    """
    bucket = f"int(width_bucket(abs(double({text})), 0.5D, 1e19, 1))"
    bounded = f"elt({bucket} + 1, '0', regexp_replace({text}, r'{_EXCESS_DIGIT}', '$10'), NULL)"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_DECIMAL}' THEN CAST(substring_index({text}, '.', 1) AS BIGINT)
        WHEN {text} RLIKE r'{_NUMBER}'
            THEN try_cast(try_cast({bounded} AS DECIMAL(38, 19)) AS BIGINT)
    END"""


def normalize_id(text: str) -> str:
    """Parse an employee or contract id: ``00123`` and ``123.0`` give 123; invalid or null, 0."""
    return f"coalesce({parse_code(text)}, {UNREADABLE_ID}L)"


def parse_day(text: str) -> str:
    """Parse a ``d/M/yyyy`` or ``yyyy-MM-dd`` date (never month first), dropping any time part."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_PLAIN_DAY}'
            THEN concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))
        WHEN {text} RLIKE r'{_DAY}' THEN regexp_replace({text}, r'{_DAY}', '$3$4-$2$5-$1$6')
    END AS DATE)"""


def parse_minutes(text: str) -> str:
    """Parse an ``H:mm`` or ``HH:mm`` duration into whole minutes, dropping any seconds."""
    hours = f"substring_index({text}, ':', 1)"
    minutes = f"substr({text}, instr({text}, ':') + 1, 2)"
    return f"""CASE WHEN {text} RLIKE r'{_DURATION}'
        THEN CAST({hours} AS INT) * 60 + CAST({minutes} AS INT) END"""
