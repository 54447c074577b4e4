"""CSV exports of the report and ledger entries: UTF-8, semicolon-delimited, day-first dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format
from pyspark.sql.types import StructType

from musterbook.sinks.folders import OutputFolder
from musterbook.sinks.tables import repartition_for_write
from musterbook.sources.layouts import LEDGER

DATE_FORMAT = "dd/MM/yyyy"

# An explicit lineSep stops the reader from normalizing line breaks inside quoted values.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}


class CsvExport(OutputFolder):
    """CSV report partitioned by section. Strings round-trip, except empty ones read as null."""

    def replace(self, report: DataFrame) -> None:
        """Publish ``report``, replacing the previous export."""
        report = _format_dates(report)
        staging_dir = self.draft()
        repartition_for_write(report, ["section"]).write.partitionBy("section").csv(
            staging_dir,
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )
        self.publish(staging_dir, schema=report.schema.jsonValue())

    def read(self) -> DataFrame:
        """Read the export, leaving dates as formatted strings."""
        self.require()
        schema = StructType.fromJson(self.notes["schema"])
        df = self.spark.read.option("basePath", self.path).csv(
            self.locations(self.entries),
            schema,
            multiLine=True,
            mode="FAILFAST",
            **_CSV_OPTIONS,
        )
        return df.selectExpr(*schema.names)


class LedgerExport(OutputFolder):
    """CSV export of entries in the ledger extract format, with a header row in each file."""

    def replace(self, entries: DataFrame) -> None:
        """Replace the previous export with ``entries``, which must have the ledger's columns."""
        df = _format_dates(entries.select(*LEDGER.headers))
        staging_dir = self.draft()
        df.hint("rebalance").write.csv(staging_dir, **_CSV_OPTIONS)
        self.publish(staging_dir)

    def read(self) -> DataFrame:
        """Read the export with all columns as strings."""
        self.require()
        schema = ", ".join(f"{name} STRING" for name in LEDGER.headers)
        reader = self.spark.read.options(mode="FAILFAST", **_CSV_OPTIONS)
        return reader.csv(self.locations(self.entries), schema)


def _format_dates(df: DataFrame) -> DataFrame:
    date_columns = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns(
        {name: date_format(name, DATE_FORMAT) for name in date_columns}
    )
