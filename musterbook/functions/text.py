"""Unicode-aware normalization of names and workplace strings."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from musterbook.functions.sql import literal


def is_blank(text: str) -> str:
    """Check whether ``text`` is null or empty."""
    return f"({text} IS NULL OR {text} = '')"


def has_content(text: str) -> str:
    """Check whether ``text`` contains any character other than Unicode whitespace."""
    return rf"{text} RLIKE r'(?U)\S'"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and NBSPs."""
    return rf"regexp_extract({text}, r'(?Us)\S(?:.*\S)?', 0)"


def normalize_whitespace(text: str) -> str:
    """Strip ``text`` and collapse consecutive whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'(?U)\s+', ' '))"


def remove_accents(text: str) -> str:
    """Remove combining marks and replace each letter with its canonical base character."""
    accented, unaccented = _base_letters()
    without_marks = rf"regexp_replace({text}, r'\p{{M}}', '')"
    return f"translate({without_marks}, {literal(accented)}, {literal(unaccented)})"


def fold(text: str) -> str:
    """Normalize the accents, case and whitespace of ``text`` for comparison."""
    return normalize_whitespace(f"upper({remove_accents(text)})")


def substrings(text: str, length: int) -> str:
    """Extract the array of distinct n-grams of ``length`` code points in a single pass."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{{length}}})).', 1))"


@cache
def _base_letters() -> tuple[str, str]:
    """Return the characters that decompose to one base plus optional marks, and their bases."""
    accented, unaccented = [], []
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        bases = [
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ]
        if len(bases) == 1 and bases[0] != character:
            accented.append(character)
            unaccented.append(bases[0])
    return "".join(accented), "".join(unaccented)
