"""Load delivered files as a table of ``file_id``, ``file_name``, ``loaded_at`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from musterbook.functions.headers import (
    clean_header,
    has_duplicate_names,
    index_of,
    missing_names,
)
from musterbook.functions.sql import literal, evaluate_once
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import never_broadcast
from musterbook.operators.ranking import rank_rows
from musterbook.sources.layouts import Layout

DELIVERY_COLUMNS = ["file_id", "file_name", "loaded_at", "content"]
DELIVERY_SCHEMA = (
    "file_id BIGINT, file_name STRING, loaded_at TIMESTAMP_NTZ, content BINARY"
)

# Each file ID is broadcast with a 32-byte path hash, so this many files take a few hundred MB.
MAX_BROADCAST_FILES = 4_000_000


def is_table(location: str) -> bool:
    """Return whether ``location`` is a deliveries table rather than raw delivered files."""
    return location.rstrip("/").endswith(".parquet")


def read_deliveries(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read the ``.parquet`` deliveries tables or the raw files at ``locations``.

    Raw files are assigned IDs in path order. The IDs are broadcast where possible to avoid
    shuffling the file contents.
    """
    if all(map(is_table, locations)):
        table = require_columns(
            spark.read.parquet(*locations), DELIVERY_COLUMNS, locations[0]
        )
        return _repartition_if_needed(table)
    files = spark.read.load(
        list(locations), format="binaryFile", recursiveFileLookup=True
    )
    listing, file_count = _list_files(files)
    ids = listing.select("file_id", "key")
    ids = broadcast(ids) if file_count <= MAX_BROADCAST_FILES else never_broadcast(ids)
    join_key = _hash_path(_normalize_path("_metadata.file_path"))
    scanned = files.selectExpr(
        "*", f"{join_key} AS key", "_metadata.file_name AS encoded_name"
    )
    non_empty_files = scanned.join(ids, "key").selectExpr(
        "file_id",
        f"{_normalize_path('encoded_name')} AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS loaded_at",
        "content",
    )
    # The scan skips empty files, so recover them from the listing to report them.
    empty_files = listing.join(scanned.select("key"), "key", "left_anti")
    empty_files = empty_files.selectExpr(
        "file_id", "substring_index(path, '/', -1)", "NULL", "X''"
    )
    return non_empty_files.union(empty_files)


def _list_files(files: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``path``, ``key`` and ``file_id`` of a scan's input files, and the file count.

    The paths come from Spark's file index for the scan, without passing through Python.
    """
    spark = files.sparkSession
    uris = files._jdf.inputFiles()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    dataset = spark._jsparkSession.createDataset(uri_seq, string_encoder)
    paths = DataFrame(dataset.toDF(), spark).selectExpr(
        f"{_normalize_path('value')} AS path"
    )
    ranked = rank_rows(paths, ["path"])
    return ranked.selectExpr(
        "path", f"{_hash_path('path')} AS key", "rank + 1 AS file_id"
    ), len(uris)


def _normalize_path(uri: str) -> str:
    """Return SQL that normalizes ``file:/a%20b`` and ``file:///a%20b`` to the same path."""
    return f"url_decode(replace(regexp_replace({uri}, '^([^:/]+):/+', '$1:/'), '+', '%2B'))"


def _hash_path(path: str) -> str:
    return f"unhex(sha2({path}, 256))"


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores, but only if the scan would leave most of them idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df._jdf.queryExecution().toRdd().getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions < num_cores else df


def check_headers(files: DataFrame, layout: Layout) -> DataFrame:
    """Validate parsed files, which have ``header`` and ``error`` columns, against ``layout``.

    Adds ``status`` (``unreadable``, ``header_clash``, ``missing_columns`` or ``ok``),
    ``missing_columns``, and each column's index into a row's cells as ``<column>_at``.
    """
    cleaned = clean_header(
        "header", underscores=layout.underscores, aliases=layout.aliases
    )
    missing = missing_names("header", layout.headers)
    status = f"""CASE
        WHEN error IS NOT NULL THEN 'unreadable'
        WHEN {has_duplicate_names("header")} THEN 'header_clash'
        WHEN size({missing}) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END"""
    return files.selectExpr(
        "* EXCEPT (header)", f"{evaluate_once(cleaned)} AS header"
    ).selectExpr(
        "*",
        f"{status} AS status",
        f"IF({status} = 'missing_columns', array_join({missing}, ','), NULL) AS missing_columns",
        *(
            f"{index_of('header', literal(name))} AS {name.lower()}_at"
            for name in layout.headers
        ),
    )


def build_aligned_projection(layout: Layout) -> list[str]:
    """Build select expressions that extract the layout's columns from ``cells`` by header index."""
    return [
        f"nullif(get(cells, {column}_at), '') AS {column}" for column in layout.columns
    ]


def build_quarantine_rows(rejected_files: DataFrame) -> DataFrame:
    """Build quarantine rows with each file's rejection reason and raw content."""
    return rejected_files.selectExpr(
        "file_id",
        "file_name",
        "CAST(NULL AS BIGINT) AS record_no",
        "status AS reason",
        "coalesce(error, missing_columns, array_join(header, ',')) AS detail",
        "content",
    )
