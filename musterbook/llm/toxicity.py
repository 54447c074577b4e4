"""k-nearest-neighbour toxicity scoring, using exact TF-IDF cosine similarity over all words.

Plain TF-IDF similarity mostly reflects a shared topic or a few rare words. Supervised term
weighting (Lan et al., 2009) can therefore boost words associated with toxic examples. No word is
dropped or downweighted, so clean texts still match clean neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from musterbook.errors import InputError
from musterbook.llm.arrays import tokenize_lowercase
from musterbook.llm.block_max import BlockMaxIndex, SparseRows
from musterbook.llm.frames import (
    map_texts,
    materialize,
    select_texts,
    split_text_batches,
)
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import hint_join_by_size
from musterbook.operators.ranking import deduplicate_by_key

# Added to each cosine distance so that an identical example gets a large but finite vote weight.
DISTANCE_FLOOR = 0.05
# Weight of the base-rate prior, equivalent to one distant neighbour. Prevents overconfident scores
# when all neighbours are distant.
BASE_VOTE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with calibration parameters.

    ``word_weights`` has one entry per ``vocabulary`` word, plus a final out-of-vocabulary entry.
    """

    vocabulary: pa.Array
    word_weights: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    labels: np.ndarray
    neighbours: int
    base_rate: float
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, nearest: SparseRows) -> np.ndarray:
        """Return each text's uncalibrated log odds, weighting votes by similarity / distance."""
        votes = nearest.values / (1 - nearest.values + DISTANCE_FLOOR)
        bins = 2 * nearest.rows + self.labels[nearest.columns]
        clean_votes, toxic_votes = (
            np.bincount(bins, votes, 2 * nearest.count).reshape(-1, 2).T
        )
        toxic_prior = BASE_VOTE * self.base_rate
        return np.log(
            (toxic_votes + toxic_prior) / (clean_votes + BASE_VOTE - toxic_prior)
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and its nearest neighbours as evidence."""
        vectors = vectorize_texts(texts, self.vocabulary, self.word_weights)
        nearest = self.index.nearest(vectors, self.neighbours)
        offsets = np.searchsorted(nearest.rows, np.arange(len(texts) + 1))
        scores = _sigmoid(self.slope * self.log_odds(nearest) + self.intercept)
        neighbour_structs = pa.StructArray.from_arrays(
            [
                self.example_ids.take(nearest.columns),
                self.labels[nearest.columns],
                nearest.values,
            ],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = pa.ListArray.from_arrays(offsets, neighbour_structs)
        return np.where(np.diff(offsets), scores, self.base_rate), evidence


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 4_000,
    emphasis: float = 4.0,
) -> ToxicityModel:
    """Fit a model on the full text of documents sampled from ``labels`` (``doc_id``, ``toxic``).

    The sample is stratified, with up to half of ``max_examples`` per class, and calibration
    corrects for the sampling bias. Document frequencies are computed over all of ``docs``. Each
    word's weight is boosted by ``emphasis`` times the lower confidence bound of its toxicity log
    odds ratio, so 0 gives plain TF-IDF. Labels with a null id or value are ignored, ids with
    conflicting labels count as toxic, and identical examples are deduplicated.
    """
    if neighbours < 1 or max_examples < 2 or emphasis < 0:
        raise InputError(
            "neighbours must be 1 or more, max_examples 2 or more, emphasis 0 or more"
        )
    valid_labels = materialize(
        require_columns(labels, ["doc_id", "toxic"], "the table of labels")
        .where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
    )
    class_sizes = np.array(
        valid_labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    ids, is_toxic, texts = _sample_examples(docs, valid_labels, max_examples // 2)
    is_toxic = is_toxic.to_numpy()

    vocabulary, word_counts = build_word_count_matrix(texts)
    doc_freqs, n_docs = _document_frequencies(docs, vocabulary)
    # Out-of-vocabulary words only affect the vector norm. Assume a document frequency of 1.
    weights = 1 + np.log((1 + n_docs) / (1 + np.append(doc_freqs, 1)))
    weights[:-1] *= 1 + emphasis * _log_odds_lower_bound(
        word_counts, is_toxic, len(vocabulary)
    )
    vectors = vectorize_texts(texts, vocabulary, weights)
    base_rate = (class_sizes[1] + 0.5) / (class_sizes.sum() + 2)
    index = BlockMaxIndex(vectors, len(vocabulary))
    model = ToxicityModel(
        vocabulary, weights, index, ids, is_toxic, neighbours, base_rate
    )

    logits = model.log_odds(index.nearest(vectors, neighbours, are_examples=True))
    sample_weights = (
        class_sizes[is_toxic]
        / class_sizes.sum()
        * len(is_toxic)
        / np.bincount(is_toxic)[is_toxic]
    )
    slope, intercept = _calibrate(logits, is_toxic, sample_weights)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text and return ``doc_id``, the probability ``score`` and ``evidence``.

    ``evidence`` lists the ``doc_id``, ``toxic`` and ``cosine`` of the nearest neighbours behind the
    score, including all ties for k-th place.

    A text that shares no word with any example, such as a null or empty one, has no neighbours and
    is scored at the base rate of the labels. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input returns no rows.
    """
    id_type = from_arrow_type(model.example_ids.type).simpleString()
    example_type = f"STRUCT<doc_id {id_type}, toxic INT, cosine DOUBLE>"
    return map_texts(
        docs, lambda: model.score, f"score DOUBLE, evidence ARRAY<{example_type}>"
    )


def build_word_count_matrix(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the lowercase vocabulary and document-term matrix, ignoring punctuation and symbols."""
    vocabulary, words, offsets = tokenize_lowercase(
        pc.replace_substring_regex(texts, r"[\pP\pS]+", " ")
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keys, counts = np.unique(rows << 32 | words, return_counts=True)
    return vocabulary, SparseRows(len(texts), keys >> 32, keys.astype(np.int32), counts)


def vectorize_texts(
    texts: pa.Array, vocabulary: pa.Array, word_weights: np.ndarray
) -> SparseRows:
    """Return L2-normalized vectors of sublinear term frequencies multiplied by ``word_weights``.

    Words outside ``vocabulary`` contribute to the norm but are omitted from the result.
    """
    batch_vocabulary, (n_texts, rows, words, term_freqs) = build_word_count_matrix(
        texts
    )
    terms = pc.index_in(batch_vocabulary, vocabulary).fill_null(-1).to_numpy()[words]
    values = (1 + np.log(term_freqs)) * word_weights[terms]
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    return SparseRows(n_texts, rows[terms >= 0], terms[terms >= 0], values[terms >= 0])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> list[pa.Array]:
    """Return the sample's ids, labels and texts, sorted so similar examples share index blocks."""
    clean_df, toxic_df = (
        labels.where(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = hint_join_by_size(clean_df.union(toxic_df), 2 * max_per_class)
    texts = select_texts(docs, ["doc_id"]).join(sampled_labels, "doc_id")
    examples = (
        deduplicate_by_key(texts, ["doc_id"], ["xxhash64(text)"])
        .groupBy("toxic", "text")
        .agg(expr("min(doc_id) AS doc_id"), expr("length(text) AS length"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("toxic", "length", "doc_id")])
    )
    return [examples[name].combine_chunks() for name in ("doc_id", "toxic", "text")]


def _document_frequencies(
    docs: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each ``vocabulary`` word and the total document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the document count.
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_text_batches(batches):
            batch_vocabulary, word_counts = build_word_count_matrix(batch["text"])
            terms = (
                pc.index_in(batch_vocabulary, vocabulary)
                .fill_null(-1)
                .to_numpy()[word_counts.columns]
            )
            counts[:-1] += np.bincount(terms[terms >= 0], minlength=len(vocabulary))
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = select_texts(docs, []).mapInArrow(
        count_partition, "term LONG, documents LONG"
    )
    terms, counts = partial_counts.groupBy("term").sum("documents").toArrow().columns
    doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
    doc_freqs[terms.to_numpy()] = counts.to_numpy()
    return doc_freqs[:-1], doc_freqs[-1]


def _log_odds_lower_bound(
    word_counts: SparseRows, is_toxic: np.ndarray, n_words: int
) -> np.ndarray:
    """Return each word's toxicity log odds ratio minus two standard errors, floored at 0."""
    bins = 2 * word_counts.columns.astype(np.int64) + is_toxic[word_counts.rows]
    class_doc_freqs = np.bincount(bins, minlength=2 * n_words).reshape(-1, 2)
    if not class_doc_freqs.any(axis=0).all():
        return np.zeros(n_words)
    clean_rate, toxic_rate = ((class_doc_freqs + 0.5) / class_doc_freqs.sum(axis=0)).T
    std_error = np.sqrt((1 / (class_doc_freqs + 0.5)).sum(axis=1))
    return np.maximum(np.log(toxic_rate / clean_rate) - 2 * std_error, 0)


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out logits and return the slope and intercept.

    The fit is regularized towards the identity, so a small sample barely changes the scores.
    """
    features = np.stack([logits, np.ones(len(logits))], axis=1)
    identity_params = params = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the logistic loss so that updates cannot overshoot.
    inv_hessian = np.linalg.inv(features.T * sample_weights @ features / 4 + np.eye(2))
    for _ in range(2_000):
        residuals = sample_weights * (_sigmoid(features @ params) - labels)
        params = params - inv_hessian @ (
            residuals @ features + params - identity_params
        )
    return tuple(params.tolist())


def _sigmoid(logits):
    return 1 / (1 + np.exp(-logits))
