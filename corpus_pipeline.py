"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, so the
next stage can read the materialized output as its input. See the operators' docstrings for how
null, empty, very long and duplicate texts are handled. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from musterbook.errors import InputError
from musterbook.llm.frames import materialize, exclude_documents
from musterbook.llm.jaccard import JaccardJoin
from musterbook.llm.lines import drop_repeated_lines, get_original_texts
from musterbook.llm.packing import pack_sequences
from musterbook.llm.quality import filter_by_quality
from musterbook.llm.queries import TOKENIZER, read_table
from musterbook.llm.secret_scan import redact_secrets
from musterbook.llm.tokens import resolve_vocabulary_path

# After line deduplication, a document must still meet the quality rules' minimum word count.
MIN_WORDS = 10


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that become too short."""
    return _update_char_counts(drop_repeated_lines(docs, min_words=MIN_WORDS))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the lowest id in each group.

    Line deduplication can hide the similarity between near duplicates, so the original texts are
    also compared if ``sf_dir`` contains a documents table.
    """
    try:
        source_docs = read_table(spark, sf_dir)
    except InputError:
        return JaccardJoin(docs).deduplicated()
    dupes = (
        JaccardJoin(get_original_texts(docs, source_docs))
        .groups()
        .filter("doc_id != class_id")
    )
    dupes = materialize(dupes.selectExpr("doc_id AS document").distinct())
    return JaccardJoin(exclude_documents(docs, dupes)).deduplicated()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its token ids."""
    return pack_sequences(docs, resolve_vocabulary_path(TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
