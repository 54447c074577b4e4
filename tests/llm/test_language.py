"""Test language identification on synthetic languages and held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm import queries
from musterbook.llm.byte_cnn import (
    FILTERS_PER_WIDTH,
    WIDTHS,
    WINDOW,
    ByteCnn,
    extract_windows,
)
from musterbook.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

TRAINING_SAMPLES = [
    (generate_text(seed, 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(100, 130)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "dd"), ("123", "ee"), ("ka lo", None)]
    return fit_language_model(
        spark.createDataFrame(TRAINING_SAMPLES + invalid_samples, ["text", "lang"]),
        steps=80,
    )


def test_gradients_match_finite_differences():
    network = ByteCnn(3)
    rng = np.random.default_rng(1)
    network.weights = [weights.astype(float) for weights in network.weights]
    data = rng.integers(0, 256, 300)
    starts = np.array([0, 150])
    lengths = np.array([128, 20])
    gradients = network.gradients(
        extract_windows(data, starts, lengths), np.array([0, 2])
    )

    def compute_loss():
        return -np.log(
            network.probabilities(data, starts, lengths)[[0, 1], [0, 2]]
        ).mean()

    for weights, gradient in zip(network.weights, gradients):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_scores_match_reference_forward_pass(model):
    embedding, filters, bias, output_weights, output_bias = model.network.weights
    text = f"{generate_text(1, 25, 'cc')} {generate_text(2, 9, 'bb')}"
    data, probabilities = text.encode(), 0
    for start in range(0, len(data), WINDOW):
        window = data[start : start + WINDOW]
        padded = embedding[[*window, *[256] * 2 * WINDOW]]
        pooled = [
            max((padded[i : i + width] * kernel[:width]).sum() for i in range(WINDOW))
            for width, kernel in zip(
                np.repeat(WIDTHS, FILTERS_PER_WIDTH),
                filters.T.reshape(len(bias), max(WIDTHS), -1),
            )
        ]
        exp_logits = np.exp(np.maximum(pooled + bias, 0) @ output_weights + output_bias)
        probabilities += exp_logits / exp_logits.sum() * len(window) / len(data)
    (language,), (score,) = model.predict(pa.array([text]))
    assert language.as_py() == model.languages[probabilities.argmax()]
    assert score == pytest.approx(probabilities.max(), abs=1e-5)


def test_tie_resolves_to_first_language():
    network = ByteCnn(2)
    network.weights[3][:] = 0
    (language,), (score,) = LanguageModel(["aa", "bb"], network).predict(
        pa.array(["word"])
    )
    assert (language.as_py(), score) == ("aa", 0.5)


def test_training_uses_full_text(spark, monkeypatch):
    text, fit_inputs = generate_text(0, 5_000), []
    monkeypatch.setattr(
        ByteCnn, "fit", lambda self, data, *args: fit_inputs.append(data.tobytes())
    )
    fit_language_model(spark.createDataFrame([(text, "aa")], ["text", "lang"]))
    assert fit_inputs == [text.encode()]


def test_edge_case_rows_are_classified_or_undetermined(model, odd_docs, no_docs):
    assert model.languages == list(SYLLABLES)
    actual = identify_languages(odd_docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score)"
    )
    has_words = [(n, bool(text) and len(text) > 20) for n, text in EDGE_CASE_ROWS]
    assert_same_rows(
        actual, [(n, "aa" if known else "und", float(known)) for n, known in has_words]
    )
    assert identify_languages(no_docs, model).collect() == []


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 6_000, 'bb').upper()}"
    )
    (row,) = identify_languages(documents(spark, [(1, mixed_text)]), model).collect()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.9


def test_training_ignores_row_order_and_duplicates(spark, model):
    train_df = spark.createDataFrame(TRAINING_SAMPLES[::-1] * 2, ["text", "lang"])
    for actual, expected in zip(
        fit_language_model(train_df, steps=80)[1].weights, model[1].weights
    ):
        assert np.array_equal(actual, expected)


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    model = fit_language_model(no_docs.selectExpr("*", "'aa' AS lang"))
    assert_same_rows(
        identify_languages(odd_docs, model),
        [(n, "und", 0.0) for n, _ in EDGE_CASE_ROWS],
    )


def test_held_out_accuracy(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    rows = queries.document_languages(spark, small_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
