"""Test the toxicity and quality classifiers on held-out texts. All insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm.samples import collect_sample, sample_labelled_texts
from airledger.llm.subword_classifier import fit_subword_classifier
from airledger.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import values


def fit_classifier(spark, fit_fn, examples, **options):
    docs = documents(
        spark, [*enumerate(text for text, _ in examples), *edge_case_rows()]
    )
    return fit_fn(
        docs, labels(spark, enumerate(label for _, label in examples)), **options
    )


def score_texts(spark, score_col, texts):
    return np.array(
        [
            score
            for _, score in values(
                documents(spark, enumerate(texts)), "doc_id", score_col
            )
        ]
    )


def generate_contextual_insults(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate examples labelled by word-group pair, so that no single term predicts toxicity."""
    rng = Random(seed)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    words = ("Glorp,", "snib!")
    groups = ("«Zorks»", "quuxes")
    return [
        (f"{words[a]} {generate_text(rng, 8, 'aeiou')} {groups[b]}", int(a == b))
        for a, b in pairs
    ]


def test_pairwise_interactions_outperform_single_terms(spark):
    texts, true_labels = zip(*generate_contextual_insults(200, seed=1))

    def compute_accuracy(rank):
        model = fit_classifier(
            spark, fit_toxicity, generate_contextual_insults(600, seed=0), rank=rank
        )
        return np.mean(
            (score_texts(spark, model.score("text"), texts) >= 0.5) == true_labels
        )

    assert compute_accuracy(rank=4) > 0.97
    assert compute_accuracy(rank=0) < 0.8


def test_detects_insult_at_end_of_long_text(spark):
    rng = Random(0)
    examples = [
        (generate_text(rng, 40) + " glorp" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(300)
    ]
    long_text = generate_text(rng, 50_000)
    model = fit_classifier(spark, fit_toxicity, examples)
    toxic_score, *clean_scores = score_texts(
        spark, model.score("text"), [f"{long_text} GLORP.", long_text, *EDGE_CASE_TEXTS]
    )
    assert 1 >= toxic_score > 0.5 > max(clean_scores) >= min(clean_scores) >= 0


def test_quality_classifier_generalizes_to_unseen_words(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: f"{text[:5]} " * 40,
    ]

    def generate_examples(seed):
        rng = Random(seed)
        positives = [(generate_text(rng, rng.randint(20, 80)), 1) for _ in range(200)]
        return positives + [
            (corruptions[n % 3](f"w{seed}{n:03d} {generate_text(rng, 40)}"), 0)
            for n in range(60)
        ]

    classifier = fit_classifier(
        spark, fit_subword_classifier, generate_examples(0), steps=4000
    )
    texts, true_labels = zip(*generate_examples(1))
    scores = score_texts(
        spark, classifier.probability("text", 1), [*texts, *EDGE_CASE_TEXTS]
    )
    assert np.mean((scores[: len(texts)] >= 0.5) == true_labels) > 0.99
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[len(texts)] == scores[len(texts) + 1]


@pytest.mark.parametrize(
    ("examples", "expected"), [([], 0.5), ([("a b", 0)], 0), ([(None, 1)], 1)]
)
def test_insufficient_labels_produce_constant_score(spark, examples, expected):
    quality = fit_classifier(
        spark, fit_subword_classifier, examples, steps=10
    ).probability("text", 1)
    toxicity = fit_classifier(spark, fit_toxicity, examples).score("text")
    for score_col in (quality, toxicity):
        assert score_texts(spark, score_col, ["a b", None]) == pytest.approx(
            expected, abs=0.02
        )
        assert not len(score_texts(spark, score_col, []))


def test_sampling_deduplicates_texts_and_respects_limits(spark):
    rows = [
        (1, "copy"),
        (1, "copy"),
        (2, "copy"),
        (3, "disputed"),
        (4, "disputed"),
        (5, "bare"),
    ]
    docs = documents(
        spark, [*rows, (None, "nameless"), *[(n, f"text {n}") for n in range(10, 90)]]
    )
    label_rows = [(1, 1), (2, 1), (3, 0), (4, 1), (5, None), (None, 1), (6, 1)]
    assert values(
        sample_labelled_texts(docs, labels(spark, label_rows), 9), "text", "label"
    ) == [("copy", 1)]
    sample = sample_labelled_texts(
        docs, labels(spark, [(n, 1) for n in range(10, 90)]), 50
    )
    assert sample.count() == 50
    assert len(collect_sample(sample, 50, F.length("text"), 7 * 20)) == 20
