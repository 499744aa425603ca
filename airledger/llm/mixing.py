"""Resample a corpus to match target token proportions per domain.

A classifier gives each document a posterior probability per domain. A document with sampling rate
``r``, ``t`` tokens and posteriors ``p`` contributes ``r * t * p`` to the expected domain token
counts. Per-document rates are fitted by projected gradient descent, minimising the squared error
between the expected and target counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.subword_classifier import SubwordClassifier
from airledger.llm.tasks import map_text_batches, store
from airledger.llm.text import split_words


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, represented by the gradient descent ``steps`` that produce them.

    At each step, a document's gradient is the dot product of its posteriors and one small vector.
    Replaying the steps is therefore cheap and avoids materializing the rates between iterations.
    """

    start: float
    max_rate: float
    steps: tuple[dict[str, Any], ...] = ()

    def after(self, momentum: float, excess: np.ndarray) -> SamplingRates:
        return replace(
            self, steps=(*self.steps, {"momentum": momentum, "excess": excess.tolist()})
        )

    def of(self, posteriors: Column) -> Column:
        def apply_step(state: Column, step: Column) -> Column:
            products = F.zip_with(
                posteriors, step["excess"], lambda prob, excess: prob * excess
            )
            gradient = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
            updated = (
                state["rate"]
                + step["momentum"] * (state["rate"] - state["before"])
                - gradient
            )
            projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(self.max_rate))
            return F.struct(projected.alias("rate"), state["rate"].alias("before"))

        steps = F.from_json(
            F.lit(json.dumps(self.steps)),
            "array<struct<momentum: double, excess: array<double>>>",
        )
        initial_state = F.struct(
            F.lit(self.start).alias("rate"), F.lit(self.start).alias("before")
        )
        return F.aggregate(steps, initial_state, apply_step)["rate"]


@dataclass(frozen=True)
class Mixture:
    """A fitted domain mixture.

    ``targets`` and ``expected`` hold the target and expected token counts per domain. ``measured``
    is the narrow statistics table read by the optimiser; ``rows`` also has the full input ``row``.
    """

    classifier: SubwordClassifier
    rates: SamplingRates
    targets: Mapping[Any, float]
    expected: Mapping[Any, float]
    measured: DataFrame
    rows: DataFrame

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` per row."""
        rates_df = self.measured.withColumn("rate", self.rates.of(F.col("posteriors")))
        return rates_df.withColumn(
            "n_copies", _copy_count(F.col("rate"), F.col("luck"))
        ).drop("luck")

    def resample(self, docs: DataFrame | None = None) -> DataFrame:
        """Repeat or drop each row according to its sampling rate, leaving its values unchanged.

        Uses ``docs`` if given, otherwise the fitted rows. Requires no shuffle.
        """
        rows = (
            self.rows
            if docs is None
            else _compute_document_stats(docs, self.classifier)
        )
        # Wrap the posteriors in a single-element array so they are evaluated outside any lambda.
        rate = F.transform(
            F.array("posteriors"), lambda posteriors: self.rates.of(posteriors)
        )[0]
        return rows.select(
            F.inline(F.array_repeat("row", _copy_count(rate, F.col("luck"))))
        )


def fit_mixture(
    docs: DataFrame,
    classifier: SubwordClassifier,
    weights: Mapping[Any, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    store_rows: bool = False,
) -> Mixture:
    """Fit a sampling rate in ``[0, max_rate]`` for each row of ``docs`` (``doc_id``, ``text``).

    Tokens are words, and domains are the classifier's classes. ``total_tokens`` is allocated to the
    domains in proportion to ``weights``. It defaults to the corpus size, capped at what ``max_rate``
    allows. Classes without a weight have a target of 0. If a domain is not the top prediction for
    any document, its weight is redistributed; if no weighted domain remains, the existing
    proportions are kept. Infeasible targets are approximated as closely as possible. Optimisation
    ends when the error relative to the total is within ``tolerance``, or when progress stalls.
    ``store_rows`` materializes the rows alongside their posteriors, which is much cheaper than
    reclassifying them in ``resample``.

    A null or empty text has no tokens but still gets a rate from its posteriors. Identical texts
    get identical rates, duplicate rows are each counted, and ids may be null. Extra columns do not
    affect the fit. Rates are rounded stochastically using a row hash, so reruns are deterministic.
    Empty input gives targets of 0 and empty output.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "weights must not be negative, and the highest rate must be above 0"
        )
    rows = _compute_document_stats(docs, classifier)
    rows = store(rows) if store_rows else rows
    doc_stats = store(rows.drop("row"))
    domains = classifier.classes
    available, is_present = _count_available_tokens(doc_stats, len(domains))
    proportions = (
        np.array([weights.get(domain, 0.0) for domain in domains]) * is_present
    )
    proportions = proportions if proportions.any() else available
    proportions = proportions / (proportions.sum() or 1)
    if total_tokens is None:
        feasible_totals = (
            max_rate * available[proportions > 0] / proportions[proportions > 0]
        )
        total_tokens = feasible_totals.min(initial=available.sum())
    init_rate = min(
        total_tokens / available.sum() if available.any() else 1.0, max_rate
    )
    targets = total_tokens * proportions
    rates, expected = _descend(
        doc_stats,
        SamplingRates(float(init_rate), float(max_rate)),
        available,
        targets,
        tolerance,
        max_steps,
    )
    by_domain = [dict(zip(domains, tokens.tolist())) for tokens in (targets, expected)]
    return Mixture(classifier, rates, *by_domain, doc_stats, rows)


def _compute_document_stats(
    docs: DataFrame, classifier: SubwordClassifier
) -> DataFrame:
    return docs.select(
        "doc_id",
        map_text_batches(_count_words, "bigint", "text").alias("n_tokens"),
        classifier.posteriors("text").alias("posteriors"),
        _deterministic_uniform().alias("luck"),
        F.struct("*").alias("row"),
    )


def _descend(
    doc_stats: DataFrame,
    rates: SamplingRates,
    available: np.ndarray,
    targets: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[SamplingRates, np.ndarray]:
    """Run accelerated projected gradient descent, with one corpus-wide aggregation per step.

    Each domain's squared error is normalised by its available tokens, and each document's gradient
    by its token count. This keeps a step size of 1 stable for any corpus size.
    """
    scale = np.maximum(available, 1)
    abs_tolerance = tolerance * targets.sum()
    expected = previous = rates.start * available
    steps_since_restart = 0
    while (
        len(rates.steps) < max_steps
        and np.abs(expected - targets).sum() > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        rates = rates.after(
            momentum, (expected + momentum * (expected - previous) - targets) / scale
        )
        weighted_tokens = F.col("n_tokens") * rates.of(F.col("posteriors"))
        previous, expected = (
            expected,
            _sum_tokens_by_domain(doc_stats, weighted_tokens, len(targets))[0],
        )
        errors = [
            (np.square(tokens - targets) / scale).sum()
            for tokens in (previous, expected)
        ]
        steps_since_restart = steps_since_restart + 1 if errors[1] < errors[0] else 0
        if np.abs(expected - previous).sum() < abs_tolerance / 100:
            break
    return rates, expected


def _count_available_tokens(
    doc_stats: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray]:
    available, top_domain_tokens = _sum_tokens_by_domain(
        doc_stats, F.col("n_tokens"), n_domains
    )
    return available, top_domain_tokens > 0


def _sum_tokens_by_domain(
    doc_stats: DataFrame, tokens: Column, n_domains: int
) -> np.ndarray:
    """Sum ``tokens`` per domain, both weighted by posterior and assigned by top prediction."""
    exploded = doc_stats.select(
        tokens.alias("tokens"), F.array_max("posteriors").alias("highest"), "posteriors"
    ).select("tokens", "highest", F.posexplode("posteriors").alias("domain", "share"))
    totals = np.zeros((2, n_domains))
    agg_exprs = F.expr("sum(tokens * share)"), F.expr(
        "sum(if(share = highest, tokens, 0))"
    )
    for domain, *domain_totals in exploded.groupBy("domain").agg(*agg_exprs).collect():
        totals[:, domain] = domain_totals
    return totals


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(split_words(texts).counts)


def _deterministic_uniform() -> Column:
    """Hash ``doc_id`` and ``text`` to a uniform value in ``[0, 1)``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), "doc_id", "text"), 32) / 2**32
    )


def _copy_count(rate: Column, uniform_draw: Column) -> Column:
    return F.floor(rate + uniform_draw).cast("int")
