"""Find and redact credentials.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex only runs
where one of its keywords starts, and matches with an embedded checksum must also pass validation.
Secrets without a keyword are detected by character class: the text is also scanned with every
character in the rule's alphabet masked, so a run of mask characters acts as an ordinary keyword.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from musterbook.llm.frames import checked, map_texts

PLACEHOLDER = "[REDACTED]"
MASK_CHAR = "#"

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0OIl")


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    Each match of ``pattern`` must start with one of the lowercase ``keywords``, ignoring case.
    If ``alphabet`` is set, each keyword is a run of :data:`MASK_CHAR` that matches that many
    characters at the start of a run of alphabet characters.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    alphabet: str = ""


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** n
        for n, digit in enumerate(digits[::-1])
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _has_base58_check(match: re.Match) -> bool:
    data = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", ["akia"], r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Rule("hex", [MASK_CHAR * 24], r"[0-9a-f]+", alphabet="0123456789abcdef"),
)

# Published token, key and card number formats. All except PEM include a checksum.
FORMAT_RULES = (
    Rule(
        "github",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        r"gh[pousr]_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _has_crc32,
    ),
    Rule(
        "npm",
        ["npm_"],
        r"npm_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _has_crc32,
    ),
    Rule(
        "wallet",
        ["xprv", "yprv", "zprv"],
        rf"[xyz]prv[{_BASE58}]{{107}}",
        _has_base58_check,
    ),
    Rule(
        "card",
        [MASK_CHAR * 4],
        r"(?<![\w.])[2-6]\d{3}(\d{11,12}|([ -])\d{4}\2\d{4}\2\d{4})\b",
        _has_luhn_digit,
        alphabet=string.digits,
    ),
    Rule(
        "pem",
        ["-----begin "],
        # The body may start with headers, and inside JSON its line breaks are escaped.
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----(?:[\w+/=\s:,\\]|-(?!-))++-----END [A-Z ]+-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full text and return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Positions are zero-based code point offsets, and ``end`` is exclusive. Each rule's matches are
    leftmost and non-overlapping, including those that later fail validation. Spans are sorted by
    start, then by rule order. Null and empty texts have no spans. Rows are processed independently,
    so null ids and duplicate rows pass through, and empty input returns no rows.
    """

    def make_batch_scanner():
        scanner = Scanner(rules)
        return lambda texts: [[scanner.spans(text.as_py() or "") for text in texts]]

    return map_texts(
        docs,
        make_batch_scanner,
        "spans ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>",
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each span that :func:`find_secrets` detects in ``text`` with ``placeholder``.

    Overlapping spans share one placeholder. All rows are returned, null texts stay null, and other
    columns are unchanged.
    """

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            values = (text.as_py() for text in texts)
            redacted = (text and scanner.redact(text, placeholder) for text in values)
            yield pa.array(redacted, pa.string())

    redacted = arrow_udf(redact, "STRING")(expr("make_valid_utf8(string(text))"))
    return checked(docs).withColumn("text", redacted)


class Scanner:
    """Scans text for secrets using rules compiled into regexes and Aho-Corasick automata."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        automata = defaultdict(ahocorasick.Automaton)
        for rule_id, rule in enumerate(rules):
            automaton = automata[rule.alphabet]
            for keyword in rule.keywords:
                key = f" {keyword}" if rule.alphabet else keyword
                automaton.add_word(
                    key, [*automaton.get(key, []), (len(keyword), rule_id)]
                )
        for automaton in automata.values():
            automaton.make_automaton()
        self._views = [
            (_build_translation_table(alphabet), automaton)
            for alphabet, automaton in automata.items()
        ]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Encode one byte per code point. The leading space makes reported end offsets exclusive.
        ascii_bytes = b" " + text.encode("ascii", "replace")
        candidates = sorted(
            (end - length, rule_id)
            for table, automaton in self._views
            for end, keywords in automaton.iter(ascii_bytes.translate(table).decode())
            for length, rule_id in keywords
        )
        spans, last_end = [], [0] * len(self._rules)
        for start, rule_id in candidates:
            if start >= last_end[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                last_end[rule_id] = match.end()
                if self._rules[rule_id].is_valid(match):
                    spans.append((self._rules[rule_id].kind, start, match.end()))
        return spans

    def redact(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _build_translation_table(alphabet: str) -> bytes:
    """Build a byte table that maps ``alphabet`` to :data:`MASK_CHAR` and everything else to spaces.

    If ``alphabet`` is empty, the table lowercases text instead.
    """
    if not alphabet:
        return bytes(range(256)).lower()
    return "".join(
        MASK_CHAR if chr(byte) in alphabet else " " for byte in range(256)
    ).encode()
