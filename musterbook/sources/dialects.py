"""Detect the header and dialect of each CSV file at a location and return them as a DataFrame."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.filesystems import ARROW_SCHEMES, arrow_location
from musterbook.functions.sql import listed, literal
from musterbook.sources.delimited import (
    DELIMITERS,
    LATIN_1,
    UTF_8,
    detect_delimiter,
    ends_in_quotes,
)

# A line's position in the source. The values depend on how Spark splits the files; their order
# does not.
POSITION = """named_struct('file', _metadata.file_path, 'split', _metadata.file_block_start,
    'row', monotonically_increasing_id())"""

# Like Spark's CSV reader, skip lines with only spaces and control characters. Checking the first
# byte short-circuits the regex for nearly every line.
HAS_CONTENT = r"(value >= '!' OR value RLIKE r'[^\x00-\x20]')"
_BLANK_CHARS = "".join(map(chr, range(0x21)))


@dataclass(frozen=True)
class Dialect:
    """CSV format options for an input. Unspecified options are detected per file.

    ``multi_line`` indicates whether quoted fields may contain line breaks.
    """

    separator: str | None = None
    encoding: str | None = None
    multi_line: bool | None = None

    def __post_init__(self) -> None:
        if self.separator is not None and (
            len(self.separator) != 1 or self.separator in '"\r\n'
        ):
            raise InputError(f"{self.separator!r} cannot separate fields")
        if self.encoding not in (None, UTF_8, LATIN_1):
            raise InputError(
                f"the encoding must be {UTF_8} or {LATIN_1}, not {self.encoding}"
            )

    @property
    def is_complete(self) -> bool:
        return None not in (self.separator, self.encoding, self.multi_line)

    @property
    def delimiters(self) -> dict[str, str]:
        """The candidate delimiters, keyed by name."""
        return {"given": self.separator} if self.separator else DELIMITERS


def describe_files(spark: SparkSession, location: str, given: Dialect) -> DataFrame:
    """Return ``header``, ``delimiter``, ``encoding`` and ``multi_line`` per non-blank ``file``.

    Dialect detection takes a parallel pass over all lines, since sampling could miss an accented
    character late in a file. If ``given`` is complete, tasks read only the first line of each file.
    """
    if given.is_complete and _get_filesystem_scheme(spark, location) in ARROW_SCHEMES:
        listing = spark.read.load(location, "binaryFile").select("_metadata.file_path")
        files = listing.mapInArrow(
            _read_first_lines, "file STRING, header BINARY"
        ).dropna()
    else:
        files = _inspect_lines(spark, location, given)
    encoding = (
        literal(given.encoding)
        if given.encoding
        else f"IF(utf_8, '{UTF_8}', '{LATIN_1}')"
    )
    delimiter = "'given'" if given.separator else detect_delimiter("header")
    detected_multi_line = "array_contains(breaks_with, delimiter)"
    return (
        files.selectExpr("*", f"{encoding} AS encoding")
        .withColumn("header", expr(decoded("header")))
        .selectExpr("*", f"{delimiter} AS delimiter")
        .selectExpr(
            *("file", "header", "delimiter", "encoding"),
            f"{detected_multi_line if given.multi_line is None else given.multi_line} AS multi_line",
        )
    )


def decoded(raw: str) -> str:
    """Return SQL that decodes the bytes of ``raw`` with the row's ``encoding``."""
    as_latin_1 = f"decode(binary({raw}), '{LATIN_1}')"
    return f"IF(encoding = '{UTF_8}', make_valid_utf8(string({raw})), {as_latin_1})"


def _inspect_lines(spark: SparkSession, location: str, given: Dialect) -> DataFrame:
    """Scan all lines to compute ``header``, ``utf_8`` and ``breaks_with`` for each ``file``.

    ``breaks_with`` lists the delimiters for which some line ends inside a quoted field.
    """
    # Including collect_set makes Spark use hash aggregation. Otherwise it would sort all lines.
    multi_line_aggs = (
        f"collect_set(IF({ends_in_quotes('value', sep)}, '{name}', NULL))"
        for name, sep in given.delimiters.items()
    )
    return (
        spark.read.text(location)
        .selectExpr("value", f"{POSITION} AS position")
        .filter(HAS_CONTENT)
        .groupBy("position.file")
        .agg(
            expr("min_by(value, struct(position.split, position.row)) AS header"),
            expr("bool_and(is_valid_utf8(value)) AS utf_8"),
            expr(f"concat({listed(multi_line_aggs)}) AS breaks_with"),
        )
    )


def _get_filesystem_scheme(spark: SparkSession, location: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()


def _read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (uris,) in (batch.columns for batch in batches):
        headers = pa.array(map(first_line, uris.to_pylist()), pa.binary())
        yield pa.record_batch({"file": uris, "header": headers})


def first_line(uri: str) -> bytes | None:
    """Return a file's first non-blank line as bytes, without a byte-order mark."""
    filesystem, path = arrow_location(uri)
    # Latin-1 maps bytes to characters one-to-one, regardless of the actual encoding.
    with io.TextIOWrapper(filesystem.open_input_stream(path), LATIN_1) as lines:
        for line in lines:
            line = line.removeprefix(codecs.BOM_UTF8.decode(LATIN_1))
            if line.strip(_BLANK_CHARS):
                return line.removesuffix("\n").encode(LATIN_1)
    return None
