"""Ingest attendance workbooks as they arrive, deduplicating files by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from musterbook.inputs import Inputs
from musterbook.operators.columns import union_by_name
from musterbook.session import cached, run_concurrently, new_work_folder
from musterbook.sinks.tables import GrowingTable, KeyedTable
from musterbook.sources.layouts import ATTENDANCE
from musterbook.sources.records import is_unexcused
from musterbook.sources.workbooks import WorkbookFiles
from musterbook.streaming.runner import start_table_updates, read_stream


def open_intake_log(spark: SparkSession, output: str) -> KeyedTable:
    """Return the log of distinct workbooks, keyed by the SHA-256 ``digest`` of their content."""
    return KeyedTable(
        spark, f"{output}/intake_log", ["digest"], "initial", "left(digest, 1)"
    )


def start_workbook_intake(
    books: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each new workbook's rows to ``<output>/intake_rows``, or quarantine it, and log it.

    A workbook is opened only when its bytes are first seen; later copies just update the log.
    """
    spark = books.sparkSession
    log_table = open_intake_log(spark, output)
    rows_table = GrowingTable(spark, f"{output}/intake_rows")
    quarantine_table = GrowingTable(spark, f"{output}/intake_quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_deduplicate_workbooks(batch_df)) as incoming:
            existing = (
                log_table.read(log_table.parts_of(incoming))
                if log_table.exists
                else None
            )
            new_files = (
                incoming.join(existing, "digest", "left_anti")
                if log_table.exists
                else incoming
            )
            workbooks = WorkbookFiles(new_files, ATTENDANCE)
            with cached(workbooks.opened):
                run_concurrently(
                    spark,
                    lambda: rows_table.append(workbooks.rows(), batch_id),
                    lambda: quarantine_table.append(workbooks.quarantine(), batch_id),
                )
                entries = incoming.join(_count_rows(workbooks), "file_id", "left")
                entries = entries.drop("file_name", "content")
                if log_table.exists:
                    entries = _merge_log_entries(
                        entries, existing.join(incoming, "digest", "left_semi")
                    )
                log_table.upsert(entries, batch=batch_id)

    return start_table_updates(books, log_table, ingest_batch, every)


def _deduplicate_workbooks(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by content hash, keeping the lowest ``file_id`` and counting deliveries."""
    return (
        deliveries.groupBy(expr("sha2(content, 256) AS digest"))
        .agg(
            expr("min_by(struct(file_id, file_name, content), file_id) AS copy"),
            expr("count(*) AS deliveries"),
            expr("min(loaded_at) AS first_loaded_at"),
        )
        .selectExpr("digest", "copy.*", "deliveries", "first_loaded_at")
    )


def _count_rows(workbooks: WorkbookFiles) -> DataFrame:
    unexcused_count = (
        f"size(filter(rows, row -> {is_unexcused('get(row.cells, mf_at)')}))"
    )
    return workbooks.opened.groupBy(
        "file_id", expr(f"{workbooks.ACCEPTED} AS accepted")
    ).agg(
        expr(f"sum(IF({workbooks.ACCEPTED}, size(rows), 0)) AS row_count"),
        expr(f"sum(IF({workbooks.ACCEPTED}, {unexcused_count}, 0)) AS unexcused_rows"),
    )


def _merge_log_entries(
    new_entries: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Merge new and existing log entries by digest; only one side has a file's parse results."""
    return (
        union_by_name(new_entries, existing_entries)
        .groupBy("digest")
        .agg(
            expr("min(file_id) AS file_id"),
            expr("sum(deliveries) AS deliveries"),
            expr("min(first_loaded_at) AS first_loaded_at"),
            *(
                expr(f"max({name}) AS {name}")
                for name in ("accepted", "row_count", "unexcused_rows")
            ),
        )
    )


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest available workbooks and return each distinct one's delivery count and load results."""
    inputs = Inputs(spark, data_dir)
    output = new_work_folder(spark, "intake")
    start_workbook_intake(
        read_stream(inputs, "attendance_books"), output
    ).awaitTermination()
    return open_intake_log(spark, output).read().drop("digest")
