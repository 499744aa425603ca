"""Test that the language model is normalised, has exact token counts and learns from context."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from airledger.llm.language_model import SMOOTHING, fit_language_model
from airledger.llm.log_bilinear import LogBilinear
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.llm.plain import count_based_scores
from tests.support.compare import sort_rows, values

SMALL_MODEL_OPTIONS = {
    "own_symbols": 8,
    "shared_symbols": 8,
    "averagings": 1,
    "broadcast_words": 20,
}


def test_network_learns_sequence_and_stays_normalised():
    symbols = np.arange(30_000) % 7
    rng = np.random.default_rng(0)
    contexts = np.stack([np.roll(symbols, 2), np.roll(symbols, 1)], axis=1)
    network = LogBilinear(np.full(7, 1 / 7), dimensions=8)
    for _ in range(3):
        network.learn(contexts, symbols, 0.2, rng)
    assert np.exp(network.log_probabilities(contexts, symbols)).mean() > 0.9
    all_trigrams = np.indices((8, 8, 7)).reshape(3, -1).T
    probabilities = np.exp(
        network.log_probabilities(all_trigrams[:, :2], all_trigrams[:, 2])
    )
    assert probabilities.reshape(64, 7).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_counts_are_exact_for_frequent_rare_and_unseen_words(crowded):
    train_rows = [
        *[(n, generate_text(Random(n), 60)) for n in range(20)],
        *edge_case_rows()[:-3],
    ]
    rows = [
        *edge_case_rows(),
        *train_rows[:3],
        (50, generate_text(Random(50), 60).upper()),
    ]
    model = fit_language_model(documents(crowded, train_rows), **SMALL_MODEL_OPTIONS)
    scored = model.score(documents(crowded, rows))
    actual = values(scored, "doc_id", "n_tokens", "n_known", "base_score", "score")
    reference = count_based_scores(
        [text for _, text in train_rows], [text for _, text in rows]
    )
    expected = sort_rows(
        (doc_id, *metrics) for (doc_id, _), metrics in zip(rows, reference)
    )
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-np.inf < row[4] < 0 for row in actual)
    expected_mass = model.train_tokens + SMOOTHING * (
        model.distinct_tokens + model.symbols.shared
    )
    assert model.masses.sum() == expected_mass


def test_word_order_affects_model_score_but_not_base_score(spark):
    rng = Random(0)
    phrases = ["the cat sat", "a dog ran off", "we like green tea"]
    train_rows = [(n, " ".join(rng.choices(phrases, k=100))) for n in range(200)]
    model = fit_language_model(documents(spark, train_rows), averagings=2)
    rows = [(1, "a dog ran off the cat sat"), (2, "off dog sat a cat ran the")]
    natural, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert natural.base_score == pytest.approx(shuffled.base_score)
    assert natural.score - 4 > natural.base_score > shuffled.score


def test_model_trained_on_empty_corpus_can_score(spark):
    model = fit_language_model(documents(spark, []), **SMALL_MODEL_OPTIONS)
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (model.train_tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert (row.base_score, row.score) == pytest.approx(
        (0, 3 * np.log10(1 / 8)), abs=0.02
    )
    assert model.score(documents(spark, [])).collect() == []
