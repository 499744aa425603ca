"""Filter texts with interpretable quality rules: two base rules, then a learned decision list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.decision_list import Rule, learn_rules
from airledger.llm.samples import sample_labelled_texts
from airledger.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of its label."""
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def rule_features(statistics: Column) -> dict[str, Column]:
    """Build the feature columns available to rules. Ratios with a zero denominator are 0."""

    def safe_ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / F.greatest(statistics[denominator_field], F.lit(1))

    n_punctuation = (
        statistics["word_chars"] - statistics["n_letters"] - statistics["n_digits"]
    )
    return {
        "words": statistics["n_words"].cast("double"),
        "word_length": safe_ratio(statistics["word_chars"], "n_words"),
        "symbols_per_word": safe_ratio(statistics["n_symbols"], "n_words"),
        "distinct_word_share": safe_ratio(statistics["n_distinct_words"], "n_words"),
        "repeated_word_share": safe_ratio(statistics["n_repeat_words"], "n_words"),
        "repeated_line_share": safe_ratio(statistics["n_dup_lines"], "n_lines"),
        "words_per_line": safe_ratio(statistics["n_words"], "n_lines"),
        "capital_share": safe_ratio(statistics["n_capitals"], "n_letters"),
        "digit_share": safe_ratio(statistics["n_digits"], "word_chars"),
        "punctuation_share": safe_ratio(n_punctuation, "word_chars"),
    }


@dataclass(frozen=True)
class QualityRules:
    rules: Sequence[Rule]

    def objection(self, statistics: Column) -> Column:
        """Return a description of the first learned rule that rejects the text, or null."""
        features = rule_features(statistics)
        rejection_reason = F.when(F.lit(False), "")
        for rule in self.rules:
            rejection_reason = rejection_reason.when(rule.holds(features), str(rule))
        return rejection_reason

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules on the full ``text`` of each row in ``docs`` (``doc_id``, ``text``).

        Returns one row per input row with ``doc_id``, the text statistics, ``base_failed``, the
        first learned ``rule`` that rejects it, and ``kept`` (true if all rules pass). A null or
        empty text has no words and fails; a text exactly at a base threshold passes. Rows with null
        or duplicate ids are evaluated normally. Extra columns are ignored, and empty input gives
        empty output.
        """
        statistics = F.col("statistics")
        doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
        return doc_stats.select(
            "doc_id",
            "statistics.*",
            fails_base_rules(statistics).alias("base_failed"),
            self.objection(statistics).alias("rule"),
            self._accepts(statistics).alias("kept"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as ``kept``, preserving all input columns."""
        return docs.where(self._accepts(text_statistics("text")))

    def _accepts(self, statistics: Column) -> Column:
        return ~fails_base_rules(statistics) & self.objection(statistics).isNull()


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityRules:
    """Fit rules on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Label 0 means low quality. At most ``max_rows`` documents are sampled with
    ``sample_labelled_texts``, and only those that pass the base rules are used for training. No
    rules are learned unless they include both low-quality and high-quality examples.
    """
    sample = sample_labelled_texts(docs, labels, max_rows).withColumn(
        "counts", text_statistics("text")
    )
    features = rule_features(F.col("counts"))
    examples = (
        sample.withColumns({**features, "failed": fails_base_rules(F.col("counts"))})
        .drop("text", "counts")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )
    passing = examples[~examples["failed"]]
    return QualityRules(
        learn_rules(passing[list(features)], passing["label"].to_numpy() == 0)
    )
