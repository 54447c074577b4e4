"""Read inputs as streams and apply each micro-batch to output tables exactly once."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from musterbook.errors import InputError, reading
from musterbook.inputs import Inputs
from musterbook.operators.columns import require_columns, union_by_name
from musterbook.sinks.tables import GrowingTable, Table
from musterbook.sources.deliveries import DELIVERY_SCHEMA, is_table
from musterbook.sources.layouts import ATTENDANCE, LEAVES, LEDGER, Layout

MAX_BYTES_PER_BATCH = 64 << 30

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def _string_columns_ddl(layout: Layout) -> str:
    return ", ".join(f"{column} STRING" for column in layout.columns)


SCHEMAS = {
    "attendance": f"{_string_columns_ddl(ATTENDANCE)}, export_name STRING, loaded_at TIMESTAMP_NTZ",
    "ledger": f"line_no BIGINT, {_string_columns_ddl(LEDGER)}, loaded_at TIMESTAMP_NTZ",
    "leaves": f"line_no BIGINT, {_string_columns_ddl(LEAVES)}, loaded_at TIMESTAMP_NTZ",
    "attendance_books": DELIVERY_SCHEMA,
}
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_stream(
    inputs: Inputs, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read an input's Parquet files as a stream, with a soft limit of ``max_bytes`` per batch.

    Workbooks can also be read from a landing directory, using the path hash as ``file_id``.
    Existing files must contain the input's required columns.
    """

    def read_location(location: str) -> DataFrame:
        # A batch read fails on a missing location, whereas a stream would treat it as empty.
        existing_files = inputs.spark.read.load(location, "binaryFile")
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = inputs.spark.readStream.options(
            maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
        )
        if SCHEMAS[name] != DELIVERY_SCHEMA or is_table(location):
            if not existing_files.isEmpty():
                # Validate up front, since a stream would read a missing column as nulls.
                required = StructType.fromDDL(SCHEMAS[name]).names
                required = [column for column in required if column != "export_name"]
                require_columns(inputs.spark.read.parquet(location), required, name)
            return reader.load(_as_glob(location), "parquet", SCHEMAS[name])
        return reader.load(_as_glob(location), "binaryFile", _FILE_SCHEMA).selectExpr(
            "xxhash64(path) AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "CAST(modificationTime AS TIMESTAMP_NTZ) AS loaded_at",
            "content",
        )

    with reading(name):
        return union_by_name(*map(read_location, inputs.locations(name)))


def _as_glob(location: str) -> str:
    """Return a glob matching exactly ``location``; streams need a glob to read a single file."""
    if re.search(r"[*?\[{]", location):
        return location
    parent_dir, name = posixpath.split(location.rstrip("/"))
    return posixpath.join(parent_dir, "{" + name.replace(",", "[,]") + "}")


@contextmanager
def _enable_aqe(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) to handle skew and avoid small files.

    Spark disables AQE for stateful streams, but the streaming plan is already built at this point.
    """
    previous_value = spark.conf.get(_AQE_ENABLED_KEY)
    spark.conf.set(_AQE_ENABLED_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_AQE_ENABLED_KEY, previous_value)


def start_table_updates(
    stream: DataFrame,
    table: Table | GrowingTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on the updated rows of each batch not yet committed to ``table``.

    A batch can be replayed after a restart, so ``process_batch`` must pass ``batch=<id>`` to every
    write and write to ``table`` last. ``every`` is the trigger interval, such as ``"5 minutes"``;
    without it, the query processes all available data and stops. The checkpoint is stored in a
    hidden directory next to the table.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id + 1):
            raise InputError(
                f"{table.path} is ahead of its stream, whose progress was lost"
            )
        if batch_id and not table.holds(batch_id - 1):
            raise InputError(
                f"{table.path} lacks batches that {table.beside('progress')} has seen"
            )
        if not table.holds(batch_id):
            with _enable_aqe(batch_df.sparkSession):
                process_batch(batch_df, batch_id)
        else:
            # The state store commits only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", table.beside("progress"))
        .trigger(**trigger)
        .outputMode("update")
        .foreachBatch(process_batch_once)
        .start()
    )
