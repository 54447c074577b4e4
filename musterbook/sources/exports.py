"""Read a complete input from its Parquet, CSV or XLSX exports."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from musterbook.errors import InputError
from musterbook.functions.sql import quoted
from musterbook.operators.columns import (
    normalize_headers,
    require_columns,
    union_by_name,
)
from musterbook.operators.ranking import rank_rows
from musterbook.session import checkpoint
from musterbook.sources.csv_exports import scan_csv
from musterbook.sources.deliveries import read_deliveries
from musterbook.sources.dialects import Dialect
from musterbook.sources.layouts import Layout
from musterbook.sources.workbooks import WorkbookFiles

# Each export gets its own range of line numbers, so earlier exports sort first.
_LINES_PER_EXPORT = 1 << 48
_LINES_PER_SHEET = 1 << 21


def read_exports(
    spark: SparkSession,
    locations: Sequence[str],
    layout: Layout,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read all ``locations``, validate their columns against ``layout`` and union them by name.

    A location is a file, folder or glob, and its format is inferred from file extensions. For an
    ordered layout, ``line_no`` sorts in source order, with rows from earlier locations first.
    """
    exports = [_read_export(spark, location, layout, dialect) for location in locations]
    if len(exports) == 1:
        return exports[0]
    # A union of string and numeric columns would fail on the first non-numeric string.
    string_casts = {column: expr(f"string({column})") for column in layout.columns}
    exports = [export.withColumns(string_casts) for export in exports]
    return union_by_name(
        *(_offset_line_numbers(exports) if layout.ordered else exports)
    )


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Convert ``line_no`` to a 1-based number if it is a CSV position struct. Requires a sort.

    Positions are enough for ordering rows. Numbers are only needed for display and storage.
    """
    if not _has_positions(rows):
        return rows
    numbered = rank_rows(rows, ["line_no"]).withColumn("line_no", expr("rank + 1"))
    return numbered.selectExpr(*map(quoted, rows.columns))


def _has_positions(rows: DataFrame) -> bool:
    return isinstance(rows.select("line_no").schema[0].dataType, StructType)


def _offset_line_numbers(exports: list[DataFrame]) -> list[DataFrame]:
    """Convert ``line_no`` to a common type and offset it so that the exports sort in order."""

    def build_line_no(index: int, export: DataFrame) -> str:
        if _has_positions(export):
            return f"struct({index} AS export, line_no.*)"
        if any(map(_has_positions, exports)):
            return f"struct({index} AS export, '' AS file, 0L AS split, bigint(line_no) AS row)"
        return f"line_no + {index * _LINES_PER_EXPORT}"

    return [
        df.withColumn("line_no", expr(build_line_no(i, df)))
        for i, df in enumerate(exports)
    ]


def _read_export(
    spark: SparkSession, location: str, layout: Layout, dialect: Dialect
) -> DataFrame:
    suffix = _suffix(location)
    if suffix not in (".parquet", ".csv", ".xlsx"):
        listing = spark.read.load(
            location, format="binaryFile", recursiveFileLookup=True
        )
        suffix = _suffix(listing.selectExpr("min(path)").first()[0] or "")
    if suffix == ".xlsx":
        return scan_workbooks(spark, location, layout)
    if suffix in (".csv", ".tsv", ".txt"):
        return scan_csv(spark, location, layout, dialect)
    df = normalize_headers(
        spark.read.parquet(location), layout.underscores, layout.aliases
    )
    return require_columns(df, layout.required, f"{layout.name} at {location}")


def _suffix(path: str) -> str:
    """Return the file extension, ignoring any compression suffix."""
    return posixpath.splitext(re.sub(r"\.(gz|bz2)$", "", path.rstrip("/").lower()))[1]


def scan_workbooks(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    """Read the first sheet of each workbook at ``location``, raising if any is invalid.

    The ingestion jobs are the permissive alternative: they quarantine invalid files and continue.
    """
    workbooks = WorkbookFiles(read_deliveries(spark, [location]), layout)
    workbooks.opened = checkpoint(workbooks.opened)
    error_expr = "concat_ws(': ', file_name, status, error, missing_columns) AS problem"
    if (
        first_error := workbooks.opened.filter("status != 'ok'")
        .selectExpr(error_expr)
        .first()
    ):
        raise InputError(
            f"{layout.name} at {location} cannot be used: {first_error.problem}"
        )
    line_no = f"file_id * {_LINES_PER_SHEET} + row_no AS line_no"
    return (
        workbooks.rows()
        .selectExpr(line_no, *layout.columns)
        .selectExpr(*layout.required)
    )
