"""Read CSV exports of any size, whose files may differ in dialect and column order.

Uniform files are read with Spark's CSV reader. That reader applies one dialect and one header to
all files, and reads a file with quoted line breaks in a single task. Multiline files and mixed
folders are therefore read as lines instead. Each line is joined to its file's metadata, which is
used to decode, split and align it. File paths are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lower
from pyspark.sql.types import StringType, StructField, StructType

from musterbook.errors import InputError
from musterbook.functions.headers import (
    clean_header,
    has_duplicate_names,
    index_of,
    missing_names,
)
from musterbook.functions.sql import listed, literal, evaluate_once, quoted
from musterbook.operators.columns import (
    normalize_headers,
    require_columns,
    union_by_name,
)
from musterbook.operators.joins import hint_join_by_size, splittable_join
from musterbook.session import checkpoint
from musterbook.sources.broken_records import reassemble_multiline_records
from musterbook.sources.delimited import count_fields, ends_in_quotes, split_fields
from musterbook.sources.dialects import (
    HAS_CONTENT,
    POSITION,
    Dialect,
    decoded,
    describe_files,
)
from musterbook.sources.layouts import Layout
from musterbook.sources.line_blocks import read_regular_blocks

# Limit the merged schema, since every headerless file would add its own column names.
MAX_COLUMNS = 2_000

_UNCONSTRAINED_LAYOUT = Layout("the export", ())
_FORMAT_COLUMNS = ["header", "delimiter", "encoding", "multi_line"]


def scan_csv(
    spark: SparkSession,
    location: str,
    layout: Layout = _UNCONSTRAINED_LAYOUT,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV files as string columns, aligned by name and validated against ``layout``.

    If ``dialect`` is fully specified, the lines are read once. Detecting any option takes an extra
    pass, as does a folder in which only some files have line breaks inside quoted fields. A large
    file is split across tasks, unless it is compressed or its header contains such a line break.

    For an ordered layout, ``line_no`` is the record's position: a struct that sorts by path, then
    source order, at no extra cost. A ``line_no`` column in the files takes precedence.

    Records with fewer fields than the header are padded with nulls. A record with more fails the
    job that reads it, because its values may have shifted into the wrong columns. Repeated header
    rows, such as those in concatenated files, are skipped.
    """
    files = checkpoint(describe_files(spark, location, dialect))
    stats = files.selectExpr(
        "count(*) AS files",
        "sum(octet_length(file) + 2 * octet_length(header)) AS text_bytes",
        "count_if(multi_line) AS multi_line",
        f"bool_or({_has_unclosed_quote('header', dialect)}) AS broken_header",
        f"min(struct({listed(_FORMAT_COLUMNS)})) AS form",
        f"max(struct({listed(_FORMAT_COLUMNS)})) AS other_form",
    ).first()
    if not stats.files:
        raise InputError(f"{location} has no header")
    if stats.form == stats.other_form and (stats.broken_header or not stats.multi_line):
        df = _read_uniform_files(spark, location, layout, stats.form, dialect)
    else:
        df = _read_lines(location, layout, files, stats, dialect)
    if layout.ordered:
        has_line_no = "line_no" in map(str.lower, df.columns)
        df = df.withColumn(
            "line_no", expr("bigint(line_no)" if has_line_no else "_position")
        )
    return df.drop("_position")


def _too_many_fields_error(file: str, record: str) -> str:
    return f"raise_error({file} || ' has a record with too many fields: ' || left({record}, 200))"


def _read_uniform_files(
    spark: SparkSession, location: str, layout: Layout, form: Row, dialect: Dialect
) -> DataFrame:
    """Read files that share one dialect and header, adding ``_position`` to each record."""
    separator = dialect.delimiters[form.delimiter]
    reader = spark.read.options(
        sep=separator,
        encoding=form.encoding,
        multiLine=form.multi_line,
        header=True,
        escape='"',
    )
    schema = reader.csv(location).schema
    # Disable column pruning: Spark checks a record's field count only if it parses every field.
    reader = reader.options(columnNameOfCorruptRecord="_uneven", columnPruning=False)
    df = reader.csv(
        location, StructType([*schema, StructField("_uneven", StringType())])
    )
    has_extra_fields = f"{count_fields('_uneven', separator)} > {len(schema)}"
    is_header = " AND ".join(
        f"{quoted(name)} <=> {literal(name)}" for name in schema.names
    )
    error_expr = _too_many_fields_error("_position.file", "_uneven")
    is_record = f"IF({has_extra_fields}, {error_expr}, NOT ({is_header}))"
    df = (
        df.selectExpr("*", f"{POSITION} AS _position").filter(is_record).drop("_uneven")
    )
    df = normalize_headers(df, layout.underscores, layout.aliases)
    return require_columns(df, layout.columns, f"{layout.name} at {location}")


def _read_lines(
    location: str, layout: Layout, files: DataFrame, stats: Row, dialect: Dialect
) -> DataFrame:
    """Read ``files`` as lines and parse them into their merged schema, plus ``_position``."""
    files, columns = _add_column_positions(files, layout, dialect)
    file_metadata = hint_join_by_size(files, stats.files, stats.text_bytes)

    def scan_lines(file_filter: str, line_sep: str | None = None) -> DataFrame:
        scan = files.sparkSession.read.text(location, lineSep=line_sep)
        scan = scan.selectExpr(
            "value", "_metadata.file_path AS file", f"{POSITION} AS _position"
        )
        joined = splittable_join(
            scan, file_metadata.filter(file_filter), ["file"], "inner"
        )
        return joined.selectExpr(
            "* EXCEPT (value)", f"{evaluate_once(decoded('value'))} AS value"
        )

    records = [scan_lines("NOT multi_line")] if stats.multi_line < stats.files else []
    aligned = []
    if stats.multi_line:
        # Split on line feeds only, to preserve carriage returns inside fields.
        regular_blocks, reassembled = reassemble_multiline_records(
            scan_lines("multi_line", "\n"), dialect.delimiters
        )
        regular_blocks = splittable_join(
            regular_blocks, file_metadata.drop("delimiter"), ["file"], "inner"
        )
        aligned.append(read_regular_blocks(regular_blocks, columns, dialect.delimiters))
        reassembled = reassembled.selectExpr(
            "value",
            "file",
            "struct(file, block_no AS split, bigint(at) AS row) AS _position",
        )
        records.append(splittable_join(reassembled, file_metadata, ["file"], "inner"))
    return union_by_name(_align(union_by_name(*records), columns, dialect), *aligned)


def _align(records: DataFrame, columns: list[str], dialect: Dialect) -> DataFrame:
    """Parse ``records``, already joined to file metadata, into ``columns`` plus ``_position``."""
    validated_cells = (
        f"IF(size(cells) > width, {_too_many_fields_error('file', 'value')}, cells)"
    )
    column_exprs = (
        f"nullif(get(fields, places[{i}]), '') {quoted(c)}"
        for i, c in enumerate(columns)
    )
    return (
        records.filter(f"{HAS_CONTENT} AND value != header")
        .selectExpr("*", f"{split_fields('value', dialect.delimiters)} AS cells")
        .selectExpr("*", f"{evaluate_once(validated_cells)} AS fields")
        .selectExpr(*column_exprs, "_position")
    )


def _add_column_positions(
    files: DataFrame, layout: Layout, dialect: Dialect
) -> tuple[DataFrame, list[str]]:
    """Validate the headers of ``files`` and return the file metadata and merged column list.

    Each file gets ``width``, its field count, and ``places``, its index for each merged column.
    """
    fields = split_fields("header", dialect.delimiters)
    names = clean_header(fields, layout.underscores, aliases=layout.aliases)
    files = files.selectExpr("*", f"{evaluate_once(names)} AS names")
    files = files.selectExpr("*", "transform(names, name -> lower(name)) AS keys")
    missing = missing_names("keys", layout.columns)
    error_expr = f"""CASE
        WHEN {_has_unclosed_quote("header", dialect)} THEN 'has a line break in its header'
        WHEN {has_duplicate_names("keys")} THEN 'has several columns of one name'
        WHEN size({missing}) > 0 THEN 'lacks the required columns ' || array_join({missing}, ', ')
    END"""
    if first_error := files.selectExpr(f"min(file || ' ' || {error_expr})").first()[0]:
        raise InputError(f"{layout.name} at {first_error}")

    first_occurrences = (
        files.selectExpr("file", "posexplode(names) AS (at, name)")
        .filter("name != ''")
        .groupBy(lower("name"))
        .agg(expr("min(struct(file, at, name)) AS use"))
        .orderBy("use")
    )
    columns = [
        name for (name,) in first_occurrences.select("use.name").take(MAX_COLUMNS + 1)
    ]
    if len(columns) > MAX_COLUMNS:
        raise InputError(
            f"the files of {layout.name} have over {MAX_COLUMNS} different columns"
        )
    indices = listed(index_of("keys", f"lower({literal(name)})") for name in columns)
    return (
        files.selectExpr(
            "file", *_FORMAT_COLUMNS, "size(keys) width", f"array({indices}) places"
        ),
        columns,
    )


def _has_unclosed_quote(line: str, dialect: Dialect) -> str:
    """Return SQL testing if ``line`` ends inside a quoted field, using the row's ``delimiter``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {ends_in_quotes(line, sep)}"
        for name, sep in dialect.delimiters.items()
    )
    return f"CASE delimiter {branches} END"
