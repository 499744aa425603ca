"""Toxicity scoring with a factorization machine over hashed term features.

A linear model only sums per-term weights. A factorization machine also models pairwise
interactions, so it can learn that an insult and a group name are toxic together but not alone.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
)
from airledger.llm.samples import collect_sample, sample_labelled_texts
from airledger.llm.tasks import map_text_batches, store
from airledger.llm.text import (
    as_bytes,
    as_lists,
    classify_bytes,
    distinct,
    mix,
    counts_to_offsets,
    concat_ranges,
    read_uint64,
    find_byte_runs,
    select,
)

PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes, including duplicates, and their per-text offsets.

    A term is a lowercased run of letters and digits. Its prefixes are also emitted as terms, so
    rare inflections share features with common ones.
    """
    data, offsets = as_bytes(pc.utf8_lower(texts))
    words = find_byte_runs(
        data, offsets, classify_bytes(data, _is_part_of_term).view(bool)
    )
    prefix_counts = np.searchsorted(PREFIX_BYTE_LENGTHS, words.ends - words.starts)
    prefix_lengths = np.take(PREFIX_BYTE_LENGTHS, concat_ranges(0, prefix_counts))
    prefix_hashes = mix(
        read_uint64(data, np.repeat(words.starts, prefix_counts), prefix_lengths)
    )
    prefix_offsets = counts_to_offsets(prefix_counts)
    terms = np.insert(prefix_hashes, prefix_offsets[:-1], words.hashes())
    return terms.view(np.int64), words.bounds + prefix_offsets[words.bounds]


def _is_part_of_term(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _extract_features(
    vocabulary: pd.Index, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    terms, bounds = extract_terms(texts)
    features = vocabulary.get_indexer(terms).astype(np.int32)
    return distinct(*select(features, bounds, features >= 0))


@dataclass(frozen=True)
class ToxicityModel:
    terms: pd.Index
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, based only on its distinct terms.

        Null or empty text scores the same as text with no in-vocabulary terms. Scores are not
        normalized by length. Identical texts get identical scores, regardless of other columns.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(*_extract_features(self.terms, texts))
            )

        return map_text_batches(toxicity, "double", text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rank: int = 4,
    max_terms: int = 4096,
    max_rows: int = 30_000,
    max_features: int = 5_000_000,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Label 1 means toxic. Up to ``max_rows`` documents are sampled with ``sample_labelled_texts``,
    and Spark selects the ``max_terms`` most informative terms as the vocabulary. The factorization
    machine has ``rank`` factors per term and is fitted on at most ``max_features`` occurrences of
    those terms. With no labelled documents, every text scores 0.5; with only one class, that class
    is always predicted.
    """
    sample_df = sample_labelled_texts(docs, labels, max_rows).withColumn(
        "label", F.col("label") == 1
    )
    vocabulary = _select_informative_terms(sample_df, max_terms)

    def featurize(texts: pa.Array) -> pa.Array:
        return as_lists(*_extract_features(vocabulary, texts))

    features_df = sample_df.select(
        "draw", "label", map_text_batches(featurize, "array<int>", "text").alias("row")
    )
    examples = collect_sample(store(features_df), max_rows, F.size("row"), max_features)
    feature_rows = examples["row"].combine_chunks()
    model = fit_factorization_machine(
        feature_rows.flatten().to_numpy(),
        counts_to_offsets(feature_rows.value_lengths().to_numpy()),
        examples["label"].to_numpy(),
        len(vocabulary),
        rank=rank,
    )
    return ToxicityModel(vocabulary, model)


def _select_informative_terms(sample_df: DataFrame, max_terms: int) -> pd.Index:
    """Select the top terms by information gain among those found in at least two documents."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return as_lists(*distinct(*extract_terms(texts)))

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        per_class = [
            F.when(n > 0, n * F.log(n / n_texts)).otherwise(0.0)
            for n in (n_toxic, n_texts - n_toxic)
        ]
        return per_class[0] + per_class[1]

    count_exprs = F.count_if("label").alias("toxic"), F.count("*").alias("texts")
    totals = sample_df.agg(*count_exprs).first()
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    score = log_likelihood(n_toxic, n_texts) + log_likelihood(
        totals.toxic - n_toxic, totals.texts - n_texts
    )
    term = F.explode(map_text_batches(extract_distinct_terms, "array<bigint>", "text"))
    top_terms_df = (
        sample_df.select("label", term.alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .where(n_texts > 1)
        .orderBy(score.desc(), "term")
        .limit(max_terms)
    )
    return pd.Index(top_terms_df.toArrow()["term"].to_numpy())
