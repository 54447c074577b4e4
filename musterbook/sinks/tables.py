"""Tables stored as plain Parquet that any reader can open. Every write is atomic."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from musterbook.errors import InputError
from musterbook.functions.sql import quoted
from musterbook.session import cached
from musterbook.sinks.folders import Folder, OutputFolder


def repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by ``columns`` to avoid small files and split large partitions."""
    return rows.hint("rebalance", *columns) if columns else rows


class Table(OutputFolder):
    """A table that is overwritten in full. Writes save extra keyword arguments as metadata."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the published rows using the schema they were written with."""
        return self._scan(self.entries)

    def replace(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        *,
        arranged: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the table with ``rows``, retaining the partitions listed in ``keep``.

        Set ``arranged`` to skip the shuffle if :func:`repartition_for_write` was already applied.
        """
        staging_dir = self.draft()
        output_df = rows if arranged else repartition_for_write(rows, self.partition_by)
        output_df.write.parquet(staging_dir, partitionBy=self.partition_by)
        self.publish(staging_dir, keep, schema=rows.schema.jsonValue(), **notes)

    def _scan(self, entries: Sequence[str]) -> DataFrame:
        self.require()
        schema = StructType.fromJson(self.notes["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self.locations(entries)).selectExpr(
            *map(quoted, schema.names)
        )


class Report(Table):
    """The audit report, partitioned by the columns in ``above`` and then by section."""

    def __init__(
        self, spark: SparkSession, path: str, above: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, [*above, "section"])

    def read(self) -> DataFrame:
        """Read all sections of the report."""
        # Spark reads an empty partition value as null. Sections are never null, so restore it.
        return super().read().withColumn("section", expr("coalesce(section, '')"))


class KeyedTable(Table):
    """A table with one row per key. Updates read and rewrite only the affected partitions.

    ``partition_column`` is derived from the keys by the SQL expression ``part``. Keys must be
    non-null, and the partition values must be low-cardinality plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_column: str,
        part: str,
    ) -> None:
        super().__init__(spark, path, [partition_column])
        self.keys = list(keys)
        self._column = partition_column
        self._part = part

    @classmethod
    def by_month(
        cls, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table partitioned by the ``month`` of its last key column.

        Changes cluster in recent months, so updates rewrite few partitions.
        """
        return cls(spark, path, keys, "month", f"left(string({keys[-1]}), 7)")

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the partition directory names for the keys in ``rows``."""
        return {
            f"{self._column}={p}"
            for (p,) in rows.selectExpr(self._part).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the directories listed in ``partitions``."""
        entries = [
            name for name in self.entries if partitions is None or name in partitions
        ]
        return self._scan(entries).drop(self._column)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Merge ``changes``, which must have one row per key, into the table.

        ``combine`` reduces the union of existing and new rows to one row per key.
        """
        self._update(
            changes,
            changes,
            lambda existing: combine(existing.unionByName(changes)),
            notes,
        )

    def upsert(
        self, changes: DataFrame, deleted: str | None = None, **notes: Any
    ) -> None:
        """Upsert one row per key, deleting keys where the column named by ``deleted`` is true."""
        upserts = changes.filter(f"NOT {deleted}").drop(deleted) if deleted else changes

        def apply_changes(existing: DataFrame) -> DataFrame:
            return existing.join(changes, self.keys, "left_anti").unionByName(upserts)

        self._update(changes, upserts, apply_changes, notes)

    def _update(
        self,
        changes: DataFrame,
        initial_rows: DataFrame,
        apply_changes: Callable[[DataFrame], DataFrame],
        notes: dict[str, Any],
    ) -> None:
        partition_expr = expr(self._part)
        if not self.exists:
            self.replace(initial_rows.withColumn(self._column, partition_expr), **notes)
            return
        with cached(changes):
            affected = self.parts_of(changes)
            rows = apply_changes(self.read(affected)).withColumn(
                self._column, partition_expr
            )
            self.replace(
                rows, [name for name in self.entries if name not in affected], **notes
            )


class GrowingTable(Folder):
    """An append-only table. Each batch is a subdirectory committed with one atomic rename."""

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return sum(name.startswith("batch=") for name in self._names_in(self.path))

    def holds(self, batch: int | str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._exists(self._folder_of(batch))

    def append(self, rows: DataFrame, batch: int | str | None = None) -> None:
        """Append ``rows`` as ``batch`` unless it already exists. Defaults to the next batch ID."""
        if batch is None:
            batch = self.batches
            while self.holds(batch):
                batch += 1
        if not self.holds(batch):
            rows.write.parquet(staging_dir := self.draft())
            self.make_folder(self.path)
            self._rename(staging_dir, self._folder_of(batch))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not self.batches:
            raise InputError(f"nothing is stored at {self.path}")
        return self.spark.read.parquet(f"{self.path}/batch=*")

    def _folder_of(self, batch: int | str) -> str:
        return f"{self.path}/batch={quote(str(batch), safe='')}"
