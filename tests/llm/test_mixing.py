"""Test that sampling rates meet the target domain proportions, in expectation and in the sample."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.mixing import fit_mixture
from airledger.llm.subword_classifier import fit_subword_classifier
from tests.llm.corpora import documents, labels, edge_case_rows, generate_text
from tests.support.compare import values

DOMAIN_ALPHABETS = {"north": "abcd", "south": "mnop", "east": "wxyz"}
DOMAINS = ["north"] * 7 + ["south"] * 2 + ["east"]
SINGLE_DOMAIN_DOCS = [
    (n, generate_text(Random(n), 20 + n % 7, DOMAIN_ALPHABETS[DOMAINS[n % 10]]))
    for n in range(600)
]
MIXED_DOMAIN_DOCS = [
    (600 + n, f"{SINGLE_DOMAIN_DOCS[n][1]} {SINGLE_DOMAIN_DOCS[n + 3][1]}")
    for n in range(100)
]


@pytest.fixture(scope="module")
def classifier(spark):
    train_labels = labels(
        spark, [(n, DOMAINS[n % 10]) for n in range(100)], pa.string()
    )
    return fit_subword_classifier(
        documents(spark, SINGLE_DOMAIN_DOCS), train_labels, steps=2000
    )


def expected_tokens(plan):
    return sum(row.n_tokens * row.rate * np.array(row.posteriors) for row in plan)


def test_soft_assignments_meet_targets_and_sample_matches_plan(spark, classifier):
    docs = documents(
        spark,
        [
            *SINGLE_DOMAIN_DOCS,
            *MIXED_DOMAIN_DOCS,
            *edge_case_rows()[:10],
            *edge_case_rows()[12:],
        ],
    )
    mixture = fit_mixture(
        docs, classifier, {"north": 2, "south": 1, "east": 1, "unknown": 5}
    )
    plan = mixture.plan().collect()
    total_tokens = sum(row.n_tokens for row in plan)
    assert classifier.classes == ("east", "north", "south")
    assert any(max(row.posteriors) < 0.8 for row in plan if row.n_tokens > 20)
    assert expected_tokens(plan) / total_tokens == pytest.approx(
        [0.25, 0.5, 0.25], abs=1e-3
    )
    assert expected_tokens(plan) == pytest.approx(list(mixture.expected.values()))
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in plan)
    sampled_tokens = sum(
        row.n_tokens * row.n_copies * np.array(row.posteriors) for row in plan
    )
    assert sampled_tokens / total_tokens == pytest.approx([0.25, 0.5, 0.25], abs=0.04)

    resampled = mixture.resample(docs)
    assert resampled.dtypes == docs.dtypes
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.n_copies))
    assert Counter(values(resampled, "doc_id")) == planned_counts


def test_stored_rows_yield_same_sample_without_reclassification(
    spark, classifier, capsys
):
    docs = documents(
        spark,
        [
            *SINGLE_DOMAIN_DOCS,
            *MIXED_DOMAIN_DOCS,
            *edge_case_rows()[:10],
            *edge_case_rows()[12:],
        ],
    )
    docs = docs.selectExpr(
        "*", "1 AS row", "2 AS posteriors", "3 AS luck", "4 AS n_tokens"
    )
    weights = dict.fromkeys(DOMAIN_ALPHABETS, 1)
    resampled = fit_mixture(docs, classifier, weights, store_rows=True).resample()
    resampled.explain()
    assert "Python" not in capsys.readouterr().out
    assert resampled.dtypes == docs.dtypes
    assert values(resampled, "*", "doc_id") == values(
        fit_mixture(docs, classifier, weights).resample(), "*", "doc_id"
    )


def test_smallest_domain_limits_total_without_upsampling(spark, classifier):
    weights = {"north": 1, "east": 1}
    mixture = fit_mixture(
        documents(spark, SINGLE_DOMAIN_DOCS), classifier, weights, max_rate=1
    )
    rates = {DOMAINS[row.doc_id % 10]: row.rate for row in mixture.plan().collect()}
    assert rates == pytest.approx({"north": 1 / 7, "south": 0, "east": 1}, abs=0.02)


def test_infeasible_target_is_capped_by_max_rate(spark, classifier):
    docs = documents(spark, SINGLE_DOMAIN_DOCS)
    weights = {"north": 1, "east": 1}
    mixture = fit_mixture(docs, classifier, weights, total_tokens=20_000, max_rate=2)
    assert mixture.expected["north"] == pytest.approx(10_000, rel=0.03)
    east_tokens = sum(20 + n % 7 for n in range(9, 600, 10))
    assert mixture.expected["east"] == pytest.approx(2 * east_tokens, rel=0.03)


def test_redistributes_weight_of_missing_domains(spark, classifier):
    north_docs = documents(
        spark, [row for row in SINGLE_DOMAIN_DOCS if row[0] % 10 < 7]
    )
    mixture = fit_mixture(
        north_docs, classifier, dict.fromkeys(DOMAIN_ALPHABETS, 1), max_rate=1
    )
    assert min(values(mixture.plan(), "rate")) > 0.98


def test_resampling_is_noop_without_rows_or_domains(spark, classifier):
    empty_docs = documents(spark, [])
    docs = documents(spark, SINGLE_DOMAIN_DOCS[:5])
    assert (
        fit_mixture(empty_docs, classifier, {"north": 1}).resample(empty_docs).collect()
        == []
    )
    untrained = fit_subword_classifier(empty_docs, labels(spark, [], pa.string()))
    assert fit_mixture(docs, untrained, {"north": 1}).resample(docs).count() == 5
