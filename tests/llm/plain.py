"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.llm.corpora import words_of


def statistics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    characters = "".join(words)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "word_chars": len(characters),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_capitals": sum(char.isalpha() and char.isupper() for char in characters),
        "n_digits": sum(map(str.isdigit, characters)),
        "n_symbols": sum(char in "#*$%&|<>" for char in characters),
    }


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def jaccard_edges(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        passes_size_filter = (
            0 < threshold * max(len(left), len(right)) <= min(len(left), len(right))
        )
        return passes_size_filter and len(left & right) >= threshold * len(left | right)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def cosine_edges(rows: list[tuple], threshold: float) -> list[tuple[int, int]]:
    """Return index pairs of ``(id, vector, label)`` rows with cosine similarity >= ``threshold``.

    Only vectors with the same label and dimension are compared.
    """
    groups, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        values = np.array([] if vector is None else vector, float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups.setdefault((label, len(values)), {})[index] = (
                values / np.linalg.norm(values)
            )
    for members in groups.values():
        indices, unit_vectors = list(members), np.array(list(members.values()))
        pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
        edges += [(indices[left], indices[right]) for left, right in pairs]
    return edges


def count_based_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return the token count, known-token count and smoothed log10 probability of each text."""
    counts = Counter(
        token for text in train_texts for token in [*words_of(text, True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*words_of(text, True), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in row),
        )
        for row in counts_per_text
    ]
