"""A text classifier with supervised subword embeddings (Joulin et al., 2017).

Each word and each of its character n-grams is hashed to a learned embedding. A text is represented
by the mean of its embeddings and classified by a softmax layer. Used for quality scoring and for
domain classification in data mixing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.samples import collect_sample, sample_labelled_texts
from airledger.llm.tasks import map_text_batches
from airledger.llm.text import (
    as_bytes,
    as_lists,
    hash_spans,
    hash_windows,
    mix,
    concat_ranges,
    read_uint64,
    remaining_in_group,
    select,
    iter_text_slices,
    split_words,
    sum_by_group,
)

NUM_BUCKETS = 1 << 18
NGRAM_SIZES = (2, 3, 4)

# Reserved buckets for two special tokens. _END occurs once per text, so its weight in the mean
# encodes text length. _ECHO marks a consecutive repeated word, which a bag of words cannot detect.
_END, _ECHO = NUM_BUCKETS, NUM_BUCKETS + 1


class _BagsOfWords(NamedTuple):
    """Dictionary-encoded texts: ``words`` holds word IDs, each mapping to a range of ``buckets``."""

    words: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _BagsOfWords:
        spans = split_words(texts)
        encoded = spans.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_repeat = (word_ids == np.roll(word_ids, -1)) & (
            remaining_in_group(spans.bounds) > 1
        )
        return cls(
            word_ids,
            spans.bounds,
            *_hash_subwords(encoded.dictionary),
            sum_by_group(is_repeat, spans.bounds),
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average each row of ``values`` over each text's buckets, returning one row per text."""
        bucket_counts = (
            sum_by_group(np.diff(self.word_bounds)[self.words], self.text_bounds)
            + self.echoes
            + 1
        )
        word_sums = (
            sum_by_group(row[self.buckets], self.word_bounds).astype(float)
            for row in values
        )
        totals = np.stack(
            [sum_by_group(sums[self.words], self.text_bounds) for sums in word_sums],
            axis=1,
        )
        return (
            totals + np.outer(self.echoes, values[:, _ECHO]) + values[:, _END]
        ) / bucket_counts[:, None]

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        buckets_per_word = np.diff(self.word_bounds)
        for (start, end), repeat_count in zip(pairwise(self.text_bounds), self.echoes):
            word_ids = self.words[start:end]
            subword_buckets = self.buckets[
                concat_ranges(self.word_bounds[word_ids], buckets_per_word[word_ids])
            ]
            special_buckets = np.repeat(np.int32([_END, _ECHO]), [1, repeat_count])
            buckets, counts = np.unique(
                np.append(subword_buckets, special_buckets), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each space-padded word and its n-grams, returning the buckets and per-word offsets."""
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, offsets = as_bytes(pc.binary_join_element_wise(empty, words, empty, space))
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    char_hashes = mix(
        read_uint64(data, char_starts, np.diff(char_starts, append=len(data)))
    )
    bounds = np.searchsorted(char_starts, offsets)
    remaining_chars = remaining_in_group(bounds)
    buckets = np.empty((len(char_starts), len(NGRAM_SIZES)), np.int32)
    for column, size in enumerate(NGRAM_SIZES):
        ngram_buckets = (
            hash_windows(char_hashes, size) & np.uint64(NUM_BUCKETS - 1)
        ).view(np.int64)
        buckets[:, column] = np.where(remaining_chars >= size, ngram_buckets, -1)
    # No n-gram starts at the trailing space, so use that slot for the whole-word hash.
    buckets[bounds[1:] - 1, 0] = (
        hash_spans(data, offsets[:-1], offsets[1:]) % NUM_BUCKETS
    )
    return select(buckets.ravel(), len(NGRAM_SIZES) * bounds, buckets.ravel() >= 0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model with one ``embeddings`` row per bucket and one ``output`` row per class."""

    classes: tuple[Any, ...]
    embeddings: np.ndarray
    output: np.ndarray

    def posteriors(self, text: Column | str) -> Column:
        """Return the class probabilities for the full text, without truncation.

        Null text is treated as empty, and empty text is scored by the end-of-text embedding alone.
        Identical texts get identical scores, regardless of other columns.
        """
        # The output layer is linear, so executors only need the per-bucket logits for each class.
        bucket_logits = self.output @ self.embeddings.T

        def classify(texts: pa.Array) -> pa.Array:
            posteriors = _softmax(_BagsOfWords.of(texts).means(bucket_logits))
            return as_lists(
                posteriors.ravel(), len(bucket_logits) * np.arange(len(texts) + 1)
            )

        if not self.classes:
            return F.array().cast("array<double>")
        return map_text_batches(classify, "array<double>", text)

    def probability(self, text: Column | str, label: Any) -> Column:
        """Return the probability of ``label``: 0 if unseen in training, 0.5 if there are no classes."""
        if label not in self.classes:
            return F.lit(0.0 if self.classes else 0.5)
        return self.posteriors(text)[self.classes.index(label)]


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.5,
    max_rows: int = 5000,
    max_bytes: int = 16 << 20,
) -> SubwordClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    The training set comes from ``sample_labelled_texts`` and is capped at ``max_rows`` documents
    and ``max_bytes`` of text. SGD runs for ``steps`` iterations with one document per step.
    The classes are the distinct labels in the sample; empty input gives a model with no classes.
    """
    sample_df = sample_labelled_texts(docs, labels, max_rows)
    examples = collect_sample(sample_df, max_rows, F.octet_length("text"), max_bytes)
    texts = examples["text"].combine_chunks()
    train_labels = examples["label"].to_pylist()
    return _descend(texts, train_labels, dimensions, steps, learning_rate)


def _descend(
    texts: pa.Array, labels: list, dimensions: int, steps: int, learning_rate: float
) -> SubwordClassifier:
    classes = tuple(sorted(set(labels)))
    bags = [
        bag
        for text_slice in iter_text_slices(texts)
        for bag in _BagsOfWords.of(texts[text_slice]).shares()
    ]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_ECHO + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (len(classes), dimensions)).astype(
        np.float32
    )
    # View each row as a single value, which NumPy gathers and scatters several times faster.
    packed_rows = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    for step, example_idx in enumerate(
        rng.permutation(steps) % len(bags) if bags else ()
    ):
        buckets, weights = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(output @ mean)
        error[classes.index(labels[example_idx])] -= 1
        error *= learning_rate * (1 - step / steps)
        # Normalize the update so the change in the mean is independent of the number of vectors.
        vectors -= (weights / (weights @ weights))[:, None] @ (error @ output)[None]
        packed_rows[buckets] = vectors.view(packed_rows.dtype).ravel()
        output -= np.outer(error, mean) / dimensions
    return SubwordClassifier(classes, embeddings, output)
