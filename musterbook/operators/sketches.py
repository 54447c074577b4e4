"""Space-efficient sketches for approximate membership and frequency queries on large tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import listed
from musterbook.operators.joins import splittable_join

_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame, with one row per 256-bit block.

    The filter scales with the data and is probed by a join, so no single node holds all of it.
    At 16 keys per block it uses under 2.5 bytes per key, with a false positive rate of about 0.2%.
    """

    keys: Sequence[str]
    blocks: int

    @classmethod
    def sized_for(cls, keys: Sequence[str], key_count: int) -> BloomFilter:
        """Create a filter on the columns ``keys``, sized for ``key_count`` distinct keys."""
        return cls(keys, max(math.ceil(key_count / _KEYS_PER_BLOCK), 1))

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter table from the keys in ``df``."""
        word_aggs = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in self._bits().items()
        )
        return self._hashed(df).groupBy("block").agg(*word_aggs)

    def certainly_absent(self, df: DataFrame, filter_df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not among those used to build ``filter_df``."""
        all_bits_set = " AND ".join(
            f"({mask} & ~{word}) = 0" for word, mask in self._bits().items()
        )
        absent = splittable_join(
            self._hashed(df), filter_df, ["block"], "left_anti", all_bits_set
        )
        return absent.drop("block", "_pattern")

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(1, {listed(self.keys)}), {self.blocks}L) AS block",
            f"xxhash64(2, {listed(self.keys)}) AS _pattern",
        )

    @staticmethod
    def _bits() -> dict[str, str]:
        """Map each word of a block to a SQL expression for the two bits a key sets in it."""

        def build_bit_mask(index: int) -> str:
            return f"shiftleft(1L, CAST(shiftright(_pattern, {6 * index}) & 63 AS INT))"

        return {
            f"word_{n}": f"({build_bit_mask(2 * n)} | {build_bit_mask(2 * n + 1)})"
            for n in range(_WORDS_PER_BLOCK)
        }


def heavy_hitters(df: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Find the values with a relative frequency of at least ``share`` in each column of ``df``.

    Returns ``dimension`` (the column), ``item`` (the value as a string), ``estimated_rows`` and the
    exact ``total_rows``. Estimates undercount by less than ``tolerance`` of the total, so values
    up to that far below ``share`` may also be returned. Nulls are never reported as items.

    Each task keeps a Misra-Gries summary of ``1 / tolerance`` counters per column, and only those
    are shuffled. This takes a single pass regardless of cardinality.
    """
    max_counters = math.ceil(1 / tolerance)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, row_count = {}, 0
        for batch in batches:
            row_count += batch.num_rows
            for name in batch.schema.names:
                summaries[name] = _merge_counts(
                    summaries.get(name), batch[name], max_counters
                )
        for name, summary in summaries.items():
            # A sentinel row with a null item holds the partition's row count.
            items = [*summary["item"].cast(pa.string()).to_pylist(), None]
            yield pa.record_batch(
                {
                    "dimension": [name] * len(items),
                    "item": pa.array(items, pa.string()),
                    "count": [*summary["count"].to_pylist(), row_count],
                }
            )

    # Upper bound on the number of values that can reach the threshold, plus the sentinel row.
    max_candidates = math.floor(1 / (share - tolerance)) + 2
    window_spec = "PARTITION BY dimension ORDER BY estimated_rows DESC, item"
    return (
        df.mapInArrow(
            summarize_partition, "dimension STRING, item STRING, count BIGINT"
        )
        .groupBy("dimension", "item")
        .agg(expr("sum(count) AS estimated_rows"))
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {max_candidates}")
        .selectExpr(
            "* EXCEPT (place)",
            f"first(estimated_rows) OVER ({window_spec}) AS total_rows",
        )
        .filter(
            f"item IS NOT NULL AND estimated_rows > {share - tolerance}D * total_rows"
        )
    )


def _merge_counts(
    summary: pa.Table | None, values: pa.Array, max_counters: int
) -> pa.Table:
    """Merge ``values`` into a summary, then decrement counts until at most ``max_counters`` remain."""
    batch_counts = pc.value_counts(values.drop_null())
    merged = pa.table(
        {"item": batch_counts.field("values"), "count": batch_counts.field("counts")}
    )
    if summary is not None:
        grouped = pa.concat_tables([summary, merged]).group_by(
            "item", use_threads=False
        )
        merged = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
    if merged.num_rows <= max_counters:
        return merged
    counts = merged["count"].to_numpy()
    counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return pa.table({"item": merged["item"], "count": counts}).filter(counts > 0)
