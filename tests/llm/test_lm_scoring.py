"""Tests for the GRU language model and document-level scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import queries
from shelfcast.llm.batches import sizes_to_offsets
from shelfcast.llm.gru import END, Gru
from shelfcast.llm.lm_scoring import ModelSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spaced_words,
    read_table_rows,
)
from tests.support import assert_same_rows, rows

SYMBOLS = 9


@pytest.fixture
def model():
    gru = Gru(np.array([0, 3, 8, SYMBOLS]), embedding_size=3, hidden_size=4)
    gru.weights = np.random.default_rng(0).normal(0, 0.7, len(gru.weights))
    return gru


def expected_unigram_scores(records, is_held_out):
    docs = [(doc_id, [*spaced_words(text), None]) for doc_id, text in records]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    num_train_tokens = counts.total()
    smoothed_total = num_train_tokens + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            num_train_tokens,
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in docs
    ]


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    (inputs, targets), state = rng.integers(0, SYMBOLS, (2, 6, 5)), rng.normal(
        size=(4, 5)
    )
    gradient = np.zeros_like(model.weights)
    initial_weights = model.weights
    numerical_gradient = []
    model.window(inputs, targets, state, gradient)
    for delta in 1e-6 * np.eye(len(initial_weights)):
        losses = []
        for model.weights in (initial_weights + delta, initial_weights - delta):
            losses.append(-model.window(inputs, targets, state)[0].sum())
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("scale", [1, 1000])
def test_factored_softmax_sums_to_one(model, scale):
    model.weights *= scale
    inputs = np.full((1, SYMBOLS), 4)
    targets = np.arange(SYMBOLS)[None]
    log_probs, _ = model.window(inputs, targets, np.ones((4, SYMBOLS)))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_carrying_state_across_windows_matches_single_pass(model):
    offsets = sizes_to_offsets([1, 9000, 40, 2, 40, 700])
    symbols = np.random.default_rng(2).integers(1, SYMBOLS, offsets[-1])
    symbols[offsets[1:] - 1] = END
    expected = [
        model.window(np.roll(sequence, 1), sequence, np.zeros((4, 1)))[0].sum()
        for sequence in np.split(symbols[:, None], offsets[1:-1])
    ]
    assert model.log_likelihoods(symbols, offsets) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("listed_words", [3, 1000])
def test_counts_are_exact_whether_words_are_broadcast_or_joined(spark, listed_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(n, 60) for n in range(30)),
        generate_text(0, 20_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    settings = ModelSettings(symbols=50, shares=1, listed_words=listed_words)
    actual = rows(
        score_documents(documents(spark, records), col("doc_id") % 3 == 0, settings)
    )
    expected = expected_unigram_scores(
        records, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_untrained_gru_matches_unigram_baseline(spark):
    docs_df = documents(spark, [(n, generate_text(n, 2000)) for n in range(20)])
    settings = ModelSettings(symbols=20, shares=1, learning_rate=0, listed_words=60)
    base_scores, scores = zip(
        *rows(score_documents(docs_df, None, settings), "base_score", "score")
    )
    assert scores == pytest.approx(base_scores, rel=1e-4)


def test_learns_word_order_without_training_on_held_out_documents(spark):
    cycle = "red green blue amber grey".split()
    forward_text = " ".join(cycle * 40)
    reversed_text = " ".join(cycle[::-1] * 40)
    records = [(n, forward_text) for n in range(-1, 100)] + [(-2, reversed_text)] * 300
    scored_df = score_documents(documents(spark, records), col("doc_id") < 0)
    scores = {
        doc_id: rest
        for doc_id, *rest in rows(scored_df, "doc_id", "base_score", "score")
    }
    assert scores[-2][1] < scores[-2][0] == pytest.approx(scores[-1][0])
    assert scores[-1][1] > scores[-1][0] / 5


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = rows(queries.language_model_scores(spark, sample_dir))
    records = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = expected_unigram_scores(
        records, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert (
        np.mean(
            [
                score > base_score
                for _, held_out, *_, base_score, score in actual
                if held_out
            ]
        )
        > 0.9
    )


def test_handles_empty_training_set_and_empty_input(spark):
    settings = ModelSettings(shares=1)
    (row,) = rows(score_documents(documents(spark, [(1, "a b")]), lit(True), settings))
    assert row[:-1] == (1, True, 3, 0, 0, 0) and -math.inf < row[-1] < 0
    assert score_documents(documents(spark, []), None, settings).isEmpty()
