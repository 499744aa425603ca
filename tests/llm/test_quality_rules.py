"""Tests that text statistics are exact and rule learning recovers the rules behind the labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd

from airledger.llm.decision_list import Rule, Threshold, learn_rules
from airledger.llm.quality_rules import QualityRules, fit_quality_rules
from airledger.llm.text_statistics import text_statistics
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import values


def test_text_statistics_match_reference(crowded):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices("aaÉ#  \n", k=n)) for n in range(300)],
        "a b " * 5,
    ]
    actual = (
        documents(crowded, enumerate(texts))
        .select("text", text_statistics("text"))
        .collect()
    )
    assert [counts.asDict() for _, counts in actual] == [
        plain.statistics(text) for text, _ in actual
    ]


def test_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_df, test_df = (
        pd.DataFrame(rng.random((4000, 4)), columns=list("abcd")) for _ in range(2)
    )

    def get_true_labels(df):
        return ((df.a > 0.6) & (df.b <= 0.4) | (df.c > 0.9)).to_numpy()

    rules = learn_rules(train_df, get_true_labels(train_df) ^ (rng.random(4000) < 0.02))
    predicted = np.any([rule.holds(test_df) for rule in rules], axis=0)
    assert np.mean(predicted == get_true_labels(test_df)) > 0.99
    assert len(rules) <= 5


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame({"a": rng.random(2000), "tied": np.ones(2000)})
    for target in (rng.random(2000) < 0.1, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_rules(features, target) == []


def test_reports_first_matching_rule(spark):
    uppercase_rule = Rule(
        (Threshold("capital_share", True, 0.5), Threshold("words", False, 100))
    )
    symbol_rule = Rule((Threshold("symbols_per_word", True, 0.1),))
    text = generate_text(Random(0), 30)
    texts = [
        text,
        text.upper().replace(" ", "# "),
        text.replace(" ", "# "),
        "too short",
        None,
    ]
    verdicts = QualityRules([uppercase_rule, symbol_rule]).judge(
        documents(spark, enumerate(texts))
    )
    assert [
        row[1:] for row in values(verdicts, "doc_id", "base_failed", "rule", "kept")
    ] == [
        (False, None, True),
        (False, "capital_share > 0.5 and words <= 100", False),
        (False, "symbols_per_word > 0.1", False),
        (True, None, False),
        (True, None, False),
    ]


def test_fitted_rules_keep_high_quality_rows_and_preserve_schema(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, 40).replace(" ", " " if n % 4 else " | "))
        for n in range(200)
    ]
    docs = documents(spark, [*rows, *edge_case_rows(), rows[1]])
    rules = fit_quality_rules(
        docs, labels(spark, [(n, min(n % 4, 1)) for n in range(100)])
    )
    filtered_df = rules.keep(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == sorted(
        [1, *[n for n in range(200) if n % 4]]
    )


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = fit_quality_rules(documents(spark, []), labels(spark, []))
    assert rules.rules == rules.judge(documents(spark, [])).collect() == []
