"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import literal
from musterbook.llm.arrays import flat_bytes, concat_ranges
from musterbook.llm.byte_cnn import FILTERS_PER_WIDTH, WINDOW, ByteCnn
from musterbook.llm.frames import map_texts
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import broadcast_if_small, splittable_join
from musterbook.operators.ranking import top_n_per_key

UNDETERMINED = "und"

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A trained language classifier and its class labels in alphabetical order."""

    languages: list[str]
    network: ByteCnn

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        text_sizes = np.diff(offsets)
        n_windows = -(-text_sizes // WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + WINDOW * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW)
        weights = lengths / text_sizes[text_indices]
        window_probs = self.network.probabilities(data, starts, lengths)
        text_probs = np.stack(
            [np.bincount(text_indices, p * weights, len(texts)) for p in window_probs.T]
        )

        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        predictions = pa.array(self.languages).take(text_probs.argmax(axis=0))
        scores = text_probs.max(axis=0).clip(max=1.0) * has_letter.to_numpy(
            zero_copy_only=False
        )
        return pc.if_else(has_letter, predictions, UNDETERMINED), scores


def fit_language_model(
    labelled_docs: DataFrame,
    max_per_language: int = 1000,
    max_examples: int = 50_000,
    steps: int = 800,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of a bounded sample.

    The sample has up to ``max_per_language`` texts per language and ``max_examples`` in total, and
    training windows are drawn from any position in them. Sampling is by text hash, so the model is
    independent of row order, and duplicate texts count once. Rows with a null language or no
    letters are ignored. Increase ``steps`` and ``filters_per_width`` when training on many
    languages.
    """
    texts = (
        require_columns(
            labelled_docs, ["text", "lang"], "the table of labelled documents"
        )
        .selectExpr("string(lang) AS lang", "make_valid_utf8(string(text)) AS text")
        .filter(f"lang IS NOT NULL AND text RLIKE {literal(_LETTER)}")
        .selectExpr("*", "shiftrightunsigned(xxhash64(text), 1) AS draw")
    )
    # Prefilter to the lowest hashes so even a large language shuffles only about twice its quota.
    cutoff_expr = (
        f"pow(2, 64) * {max_per_language} / approx_count_distinct(draw) AS cutoff"
    )
    cutoffs = broadcast_if_small(texts.groupBy("lang").agg(expr(cutoff_expr)))
    candidates = splittable_join(
        texts, cutoffs, ["lang"], "inner", "draw <= cutoff"
    ).distinct()
    ranked = top_n_per_key(
        candidates, ["lang"], ["draw", "text"], max_per_language, "rank"
    )
    sample = ranked.orderBy("rank", "lang").limit(max_examples).toArrow()

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    network = ByteCnn(len(languages), filters_per_width)
    if len(sample):
        network.fit(
            *flat_bytes(pc.utf8_lower(sample["text"].combine_chunks())), labels, steps
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, using only its text.

    The full text is split into fixed-size windows. The score is the top language's mean probability
    across windows, weighted by their length in bytes; ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Null ids and duplicate rows are preserved, and empty input yields empty output.
    """
    return map_texts(docs, lambda: model.predict, "lang_pred STRING, score DOUBLE")
