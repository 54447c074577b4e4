"""Queries that run each corpus operator on a table in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.errors import reading
from musterbook.functions.sql import listed, literal
from musterbook.llm import (
    best_fit,
    bpe,
    language,
    lines,
    packing,
    quality,
    secret_scan,
    toxicity,
)
from musterbook.llm.embeddings import CosineJoin
from musterbook.llm.filter_audit import audit_filters
from musterbook.llm.jaccard import JaccardJoin
from musterbook.llm.license_scan import find_licenses
from musterbook.llm.license_texts import BASE_NAMES
from musterbook.llm.tokens import ID_TYPE, resolve_vocabulary_path
from musterbook.session import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    with reading(name):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = language.fit_language_model(docs.filter(f"NOT ({held_out})"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", f"coalesce({held_out}, false) AS held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return lines.dedup_lines(read_table(spark, data_dir).select("doc_id", "text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = packing.pack_sequences(
        read_table(spark, data_dir), resolve_vocabulary_path(TOKENIZER)
    )
    return chunks.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def token_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token id matrices using best-fit packing, and return the index."""
    docs = read_table(spark, data_dir)
    output = output or new_work_folder(spark, "token-shards")
    index = best_fit.write_best_fit_shards(
        docs, resolve_vocabulary_path(TOKENIZER), output
    )
    return index.selectExpr(
        "*", f"concat({literal(f'{output}/shards/')}, shard) AS path"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({held_out})")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    ).selectExpr(
        "doc_id",
        f"coalesce({held_out}, false) AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "evidence",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    base_spans = f"filter(spans, span -> span.kind IN ({listed(map(literal, kinds))}))"
    return secret_scan.find_secrets(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and degree at Jaccard threshold 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir)).groups()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at cosine threshold 0.93."""
    return CosineJoin(
        read_table(spark, data_dir, "embeddings"), within="label"
    ).groups()


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    model = bpe.build_model(bpe.read_ranks(resolve_vocabulary_path(RANKS)))
    return bpe.round_trip(read_table(spark, data_dir), model).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, quality probability and filter decision."""
    return quality.assess_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and where the four base names occur."""
    base_names = listed(literal(template.name) for template in BASE_NAMES)
    format_labels = "array_join(sort_array(array_distinct({}.label)), ',')".format
    return (
        find_licenses(read_table(spark, data_dir))
        .selectExpr(
            "*", f"filter(spans, span -> span.template IN ({base_names})) AS basic"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(basic)) AS n_base",
            "bigint(array_min(basic.start)) AS first_word",
            "bigint(array_max(basic.start)) AS last_word",
            f"{format_labels('basic')} AS base_labels",
            f"{format_labels('spans')} AS labels",
            "score",
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes, by source and step, for all 120 filter orders."""
    return audit_filters(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def _in_fold(fold: int, of: int) -> str:
    """Return a SQL predicate that selects the held-out fold.

    The predicate is null for a null id, so those rows are excluded from training as well.
    """
    return f"crc32(string(doc_id)) % {of} = {fold}"
