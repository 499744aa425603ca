"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd

# Stop searching after this many consecutive rules fail validation.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping):
        """Evaluate the threshold condition on arrays or Spark columns."""
        feature = features[self.feature]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def learn_rules(
    features: pd.DataFrame,
    labels: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_covered: int = 3,
    max_rules: int = 20,
) -> list[Rule]:
    """Learn high-precision rules for the rows with positive ``labels``, most informative first.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the
    held-out third. It is accepted if most of the holdout rows it covers are positive, and if across
    both splits it covers at least ``min_covered`` positives with at least ``min_precision``.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    while labels.any() and len(rules) < max_rules and failures < _MAX_ATTEMPTS:
        holdout = rng.random(len(labels)) < 1 / 3
        rule = _prune_rule(
            _grow_rule(features[~holdout], labels[~holdout]),
            features[holdout],
            labels[holdout],
        )
        covered = (
            rule.holds(features).to_numpy() if rule else np.zeros(len(labels), bool)
        )
        if labels[covered].sum() >= max(min_covered, min_precision * covered.sum()):
            rules.append(rule)
            features = features[~covered]
            labels = labels[~covered]
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Threshold]:
    """Greedily add the best threshold until only positives remain or there is no further gain."""
    thresholds = []
    while labels.any() and not labels.all():
        candidates = [
            _find_best_threshold(name, features[name].to_numpy(), labels, above)
            for name in features
            for above in (True, False)
        ]
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return thresholds


def _find_best_threshold(
    feature_name: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Threshold]:
    """Return the best split's information gain, relative gap (the tie-breaker) and threshold."""
    order = np.argsort(-values if above else values)
    values = values[order]
    positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(positives, 1) / np.arange(1, len(values))
    gains = np.where(
        values[:-1] != values[1:], positives * np.log2(precision / labels.mean()), 0
    )
    last_included, first_excluded = values[gains.argmax() : gains.argmax() + 2]
    gap = abs(last_included - first_excluded) / (np.ptp(values) or 1)
    return (
        gains.max(),
        gap,
        Threshold(feature_name, above, float(last_included + first_excluded) / 2),
    )


def _prune_rule(
    thresholds: list[Threshold], features: pd.DataFrame, labels: np.ndarray
) -> Rule | None:
    """Return the rule prefix that scores best on the holdout, or None if none scores above zero."""
    best_rule, best_score = None, 0.0
    for length in range(1, len(thresholds) + 1):
        rule = Rule(tuple(thresholds[:length]))
        covered_labels = labels[rule.holds(features).to_numpy()]
        score = (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )
        if score > best_score:
            best_rule, best_score = rule, score
    return best_rule
