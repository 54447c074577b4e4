"""Job inputs, lazily loaded and validated on first use."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from musterbook.conventions import DEFAULT_REGION_KEYWORDS
from musterbook.errors import InputError, reading
from musterbook.operators.columns import mark_extra_columns, require_columns
from musterbook.operators.keywords import KeywordRules
from musterbook.session import run_concurrently
from musterbook.sources import records
from musterbook.sources.deliveries import DELIVERY_COLUMNS, read_deliveries
from musterbook.sources.dialects import Dialect
from musterbook.sources.exports import read_exports
from musterbook.sources.layouts import ARRIVAL_COLUMNS, LAYOUTS

FILE_INPUTS = ("attendance_books", "ledger_files", "leave_files", "review_books")

Source = DataFrame | str | Sequence[str]


class Inputs:
    """Resolve and load the input tables and delivered files for a run.

    Each input defaults to ``<data_dir>/<name>.parquet``. Override it by passing a DataFrame, a
    path or a list of paths as a keyword argument::

        Inputs(spark, "/data/hr", attendance=["north.xlsx", "south.xlsx"], leaves="leaves.csv")

    ``dialects`` sets the CSV dialect per input, which avoids a full scan to detect it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        dialects: Mapping[str, Dialect] | None = None,
        **sources: Source,
    ) -> None:
        self._dialects = dialects or {}
        if unknown := sorted({*sources, *self._dialects} - {*LAYOUTS, *FILE_INPUTS}):
            raise InputError(f"unknown inputs: {', '.join(unknown)}")
        self.spark = spark
        self._data_dir = data_dir
        self._sources = sources
        self._opened: dict[tuple, DataFrame] = {}

    def replacing(self, **sources: Source) -> Inputs:
        """Return a copy with the given sources overridden."""
        return Inputs(
            self.spark, self._data_dir, self._dialects, **{**self._sources, **sources}
        )

    def with_typed_attendance(self, attendance: DataFrame) -> Inputs:
        """Return a copy that uses already typed attendance instead of the raw exports."""
        inputs = self.replacing()
        inputs.attendance, inputs.attendance_columns = attendance, attendance.columns
        return inputs

    def load(self, *names: str) -> list[Any]:
        """Load the named properties concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def table(self, name: str, ordered: bool = True) -> DataFrame:
        """Read a raw table and validate its required columns.

        With ``ordered=False``, the ``line_no`` column is optional.
        """
        layout = LAYOUTS[name] if ordered else replace(LAYOUTS[name], ordered=False)
        reader = partial(
            read_exports, layout=layout, dialect=self._dialects.get(name, Dialect())
        )
        df = self._open(name, reader, layout.required)
        return mark_extra_columns(df, [*LAYOUTS[name].required, *ARRIVAL_COLUMNS])

    def files(self, name: str) -> DataFrame:
        """Read the delivered files for an input, one row per file."""
        return self._open(name, read_deliveries, DELIVERY_COLUMNS)

    def locations(self, name: str) -> list[str]:
        """Return the paths for an input."""
        source = self._sources.get(name)
        if source is None and self._data_dir:
            return [f"{self._data_dir}/{name}.parquet"]
        if source is None or isinstance(source, DataFrame):
            raise InputError(f"no location was given for {name}")
        return [source] if isinstance(source, str) else list(source)

    @cached_property
    def attendance(self) -> DataFrame:
        """Typed time-clock occurrences."""
        return records.parse_attendance(self.table("attendance"))

    @cached_property
    def attendance_columns(self) -> list[str]:
        """The source attendance columns, used when reporting rejected rows."""
        return self.table("attendance").columns

    @cached_property
    def undated_attendance(self) -> DataFrame:
        """Typed time-clock occurrences, without the overhead of date parsing."""
        return records.parse_attendance(self.table("attendance"), with_day=False)

    @cached_property
    def postings(self) -> DataFrame:
        """Typed ledger entries for unexcused absences."""
        return records.parse_postings(self.table("ledger"))

    @cached_property
    def unordered_postings(self) -> DataFrame:
        """Typed postings for jobs that do not depend on row order."""
        return records.parse_postings(self.table("ledger", ordered=False))

    @cached_property
    def leaves(self) -> DataFrame:
        """Typed leave periods."""
        return records.parse_leaves(self.table("leaves"))

    @property
    def placement(self) -> DataFrame:
        """The workplace lookup table."""
        return self.table("placement")

    @cached_property
    def rules(self) -> KeywordRules:
        """Keyword rules that map offices to regions, or the defaults if no rule table is given."""
        if self._data_dir or "region_rules" in self._sources:
            rules_df = self.table("region_rules")
        else:
            pairs = [
                (word, region)
                for region, words in DEFAULT_REGION_KEYWORDS
                for word in words
            ]
            rows = [(rule_no, *pair) for rule_no, pair in enumerate(pairs, start=1)]
            rules_df = self.spark.createDataFrame(
                rows, "rule_no INT, keyword STRING, dre STRING"
            )
        return KeywordRules(
            rules_df.selectExpr("bigint(rule_no) AS rule_no", "keyword", "dre AS label")
        )

    def _open(
        self, name: str, reader: Callable[..., DataFrame], required: list[str]
    ) -> DataFrame:
        if (cache_key := (name, *required)) not in self._opened:
            source = self._sources.get(name)
            if not isinstance(source, DataFrame):
                with reading(name):
                    source = reader(self.spark, self.locations(name))
            self._opened[cache_key] = require_columns(source, required, name)
        return self._opened[cache_key]


def load(spark: SparkSession, data_dir: str, *names: str) -> list[Any]:
    """Load the named :class:`Inputs` properties from the tables in ``data_dir``."""
    return Inputs(spark, data_dir).load(*names)
