"""Reassemble CSV records with line breaks in quoted fields, using multiple tasks per file.

Lines are packed into blocks. A task cannot tell whether its block starts inside a quoted field,
so it summarizes the block for both cases. A prefix scan over these summaries resolves each block's
actual starting state (Ge et al., 2019). Each block is then split into records independently, and
only records that cross a block boundary are regrouped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import evaluate_once
from musterbook.sources.delimited import (
    QUOTED_TEXT,
    matches_pattern,
    substitute_delimiter,
)
from musterbook.sources.line_blocks import BLOCK_COLUMNS, pack_lines

BLOCK_LINES = 1024
# Without a limit, an unclosed quote would pull the rest of the file into a single record.
MAX_RECORD_BYTES = 64 << 20

_TAIL_LINES = 8

_UNQUOTED = r"(?>[^<D>\r\n]*)"
_FIELD = rf'(?:"{QUOTED_TEXT}(?:"|\z))?+{_UNQUOTED}'
_RECORD = rf"(?![\r\n]|\z){_FIELD}(?:<D>{_FIELD})*+"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:"{QUOTED_TEXT}"|(?!")){_UNQUOTED}[<D>\r\n])*+"'
# Prepending a quote makes the block parse as if it started inside a quoted field.
_CONTINUATION_TEXT = """('"' || text)"""


def reassemble_multiline_records(
    lines: DataFrame, delimiters: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the regular blocks and the records extracted from all other blocks.

    Each record has ``value`` and ``file``, plus ``block_no`` and ``at``, which give source order.

    ``lines`` must have ``_position``, the ``file`` metadata and the decoded ``value`` up to the
    next line feed. Line breaks inside quotes are preserved. Outside quotes, a bare carriage return
    also ends a record. An unclosed quote may hide other records, so the job fails if one is still
    open at the end of the file, or after whole blocks totaling over :data:`MAX_RECORD_BYTES`.
    """
    # All branches below reuse one scan and one shuffle: each needs only the text, and non-nullable
    # join keys stop Spark from pushing a filter into just some of them. Unlike AND, least
    # cannot be split up for predicate pushdown either.
    is_regular = "least(regular, NOT begins_open, NOT ends_open)"
    blocks = pack_lines(lines, BLOCK_LINES, delimiters).repartition(*BLOCK_COLUMNS)
    blocks = blocks.join(
        _compute_quote_states(blocks, delimiters).hint("shuffle_hash"), BLOCK_COLUMNS
    )

    complete = _split_record_fragments(
        blocks.filter(f"NOT {is_regular}"), delimiters
    ).filter("origin IS NULL")
    reassembled = (
        _split_record_fragments(blocks.filter("begins_open OR ends_open"), delimiters)
        .filter("origin IS NOT NULL")
        .groupBy("file", "origin")
        .agg(expr("sort_array(collect_list(struct(block_no, at, value))) AS parts"))
        .selectExpr(
            "file", "parts[0].block_no", "parts[0].at", "array_join(parts.value, '')"
        )
    )
    return blocks.filter(is_regular), complete.drop("origin").union(reassembled)


def _compute_quote_states(
    blocks: DataFrame, delimiters: Mapping[str, str]
) -> DataFrame:
    """Compute ``block_no``, ``begins_open``, ``ends_open`` and ``continues`` for each block.

    ``continues`` is the number of the block in which a carried-over record started.

    A block preserves the quote state, toggles it, or resets it to a fixed value. Its end state is
    therefore the value of the last reset with all later toggles applied. If the last lines of a
    block determine its end state, the earlier lines are not parsed.
    """

    def ends_open(text: str) -> str:
        return matches_pattern(text, _UNCLOSED_QUOTE_PATTERN, delimiters)

    tail = rf"substring_index(text, '\n', -{_TAIL_LINES + 1})"
    if_closed = ends_open(tail)
    if_open = ends_open(f"""'"' || {tail}""")
    has_quote = """contains(text, '"')"""
    first_record_pattern = rf"^{_RECORD}[\r\n]"
    window_spec = "PARTITION BY file ORDER BY split, block"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    last_reset = f"coalesce(last(IF(opens = stays_open, int(opens) + flips, NULL), true) {running_window}, 0)"
    latest_start = f"max(IF(closes OR NOT begins_open, struct(block_no, bytes), NULL)) {running_window}"
    is_last = f"lead(block_no) OVER ({window_spec}) IS NULL"
    is_unclosed = f"ends_open AND {is_last} OR bytes - start.bytes > {MAX_RECORD_BYTES}"
    validated_state = f"IF({is_unclosed}, raise_error(file || ' has a quote that stays open'), begins_open)"
    return (
        blocks.selectExpr("*", f"nullif({if_closed}, NOT {if_open}) AS either_way")
        .selectExpr(
            *(*BLOCK_COLUMNS, "octet_length(text) AS size"),
            f"coalesce(either_way, {has_quote} AND {ends_open('text')}) AS opens",
            f"coalesce(either_way, NOT {has_quote} OR {ends_open(_CONTINUATION_TEXT)}) AS stays_open",
            f"{has_quote} AND {matches_pattern(_CONTINUATION_TEXT, first_record_pattern, delimiters)} AS closes",
        )
        .selectExpr(
            "*",
            f"count(*) {running_window} AS block_no",
            f"sum(size) {running_window} AS bytes",
            f"count_if(opens AND NOT stays_open) {running_window} AS flips",
        )
        .selectExpr("*", f"({last_reset} + flips) % 2 = 1 AS ends_open")
        .selectExpr(
            "*", f"lag(ends_open, 1, false) OVER ({window_spec}) AS begins_open"
        )
        .selectExpr("*", f"{latest_start} AS start")
        .selectExpr(
            *(
                *BLOCK_COLUMNS,
                "block_no",
                f"{validated_state} AS begins_open",
                "ends_open",
            ),
            f"lag(start.block_no) OVER ({window_spec}) AS continues",
        )
    )


def _split_record_fragments(
    blocks: DataFrame, delimiters: Mapping[str, str]
) -> DataFrame:
    """Split blocks into records. A fragment's ``origin`` is the block where its record started."""
    text = f"IF(begins_open, {_CONTINUATION_TEXT}, text)"
    record_pattern = substitute_delimiter(_RECORD, delimiters)
    is_continuation = "begins_open AND at = 0"
    is_incomplete = "ends_open AND at = last_at"
    return (
        blocks.selectExpr(
            "*",
            f"{evaluate_once(f'regexp_extract_all({text}, {record_pattern}, 0)')} AS pieces",
        )
        .selectExpr("*", f"{evaluate_once('size(pieces) - 1')} AS last_at")
        .selectExpr("*", "posexplode(pieces) AS (at, piece)")
        .selectExpr(
            *(
                "file",
                "block_no",
                "at",
                f"IF({is_continuation}, substr(piece, 2), piece) AS value",
            ),
            f"CASE WHEN {is_continuation} THEN continues WHEN {is_incomplete} THEN block_no END AS origin",
        )
    )
