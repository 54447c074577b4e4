"""Shared helpers for corpus operators: materialization, document joins and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.operators.columns import require_columns
from musterbook.operators.joins import hint_join_by_size
from musterbook.session import new_work_folder

# Identifies a document even when ids are null or duplicated. Sorts by id with nulls last.
DOCUMENT_KEY = (
    "named_struct('unnamed', doc_id IS NULL, 'id', doc_id, 'digest', xxhash64(text))"
)

SLICE_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TILES_PER_BATCH = 256

BatchFunctionFactory = Callable[[], Callable[[pa.Array], Sequence]]


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a temporary table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table has size statistics and supports column pruning. Upstream shuffle
    files are cleaned up immediately, and the table is deleted when the application exits.
    """
    return _materialize_to_disk(frame)[0]


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the temporary table when the context exits."""
    table, cleanup = _materialize_to_disk(frame)
    try:
        yield table
    finally:
        cleanup()


def _materialize_to_disk(frame: DataFrame) -> tuple[DataFrame, Callable[[], bool]]:
    """Write ``frame`` to a new directory and return the reloaded data with a cleanup callback."""
    spark = frame.sparkSession
    output_dir = new_work_folder(spark, "corpus")
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            output_dir, compression="zstd"
        )
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(output_dir), lambda: fs.delete(
        path, True
    )


def checked(docs: DataFrame) -> DataFrame:
    """Return ``docs``, or raise if the ``doc_id`` or ``text`` column is missing."""
    return require_columns(docs, ["doc_id", "text"], "the table of documents")


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to a narrow ``attributes`` table with one row per ``document`` key.

    The input columns are nested in the ``row`` struct to avoid name collisions. ``attributes`` is
    the build side of the hash join, so the texts are neither sorted nor held in memory.
    """
    keyed_docs = checked(docs).selectExpr(
        "struct(*) AS row", f"{DOCUMENT_KEY} AS document"
    )
    return keyed_docs.join(attributes.hint("shuffle_hash"), "document", how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to the materialized ``excluded_keys`` on the ``document`` key."""
    keyed_docs = checked(docs).selectExpr(
        "struct(*) AS row", f"{DOCUMENT_KEY} AS document"
    )
    excluded_keys = hint_join_by_size(excluded_keys, excluded_keys.count())
    return keyed_docs.join(excluded_keys, "document", "left_anti").select("row.*")


def select_texts(docs: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """Select the ``passthrough`` expressions and ``text``, replacing invalid UTF-8 with U+FFFD."""
    return checked(docs).selectExpr(
        *passthrough, "make_valid_utf8(string(text)) AS text"
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds a few megabytes in its last column."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    fn_factory: BatchFunctionFactory,
    output_ddl: str,
    passthrough: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Map each row to the ``passthrough`` expressions and ``output_ddl`` columns from its text."""
    return map_values(select_texts(docs, passthrough), fn_factory, output_ddl)


def map_values(
    df: DataFrame, fn_factory: BatchFunctionFactory, output_ddl: str
) -> DataFrame:
    """Replace the last column (string or binary) with the ``output_ddl`` columns computed from it.

    Each task calls ``fn_factory`` once to get a function mapping a batch of values to them.
    """
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in split_text_batches(batches):
            *passthrough, values = batch.columns
            batch_fn = batch_fn or fn_factory()
            yield pa.record_batch(
                [*passthrough, *batch_fn(values)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    tile_fn: Callable[[pa.Table], dict],
    output_ddl: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile, a bounded group of rows with the same integer ``keys``.

    Most tiles have only two or three rows, so many share a batch, unlike in ``applyInArrow``.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in _iter_key_groups(batches, keys):
            results.append(pa.record_batch(tile_fn(tile), schema=schema))
            if len(results) == _TILES_PER_BATCH or len(results[-1]) > _TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, output_ddl)
    )


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal ``keys``, even across batch boundaries."""
    slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if slices and key_values[start].tolist() != current_key:
                yield pa.Table.from_batches(slices)
                slices = []
            current_key = key_values[start].tolist()
            slices.append(batch.slice(start, stop - start))
    if slices:
        yield pa.Table.from_batches(slices)
