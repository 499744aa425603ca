"""Score texts by their probability under a neural language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. Each
token's probability has two factors. First, a log-bilinear network predicts the token's *symbol*
(word class) from the previous two. The most frequent words have dedicated symbols; all others are
hashed into shared symbols by prefix and suffix. Second, a word's probability within its symbol is
proportional to its smoothed corpus count, with one pseudocount reserved for unseen words. This
keeps the network size fixed and the probabilities normalised over an unbounded vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.log_bilinear import CONTEXT_SIZE, LogBilinear
from airledger.llm.tasks import map_text_batches, slice_batches, tree_sum_partitions
from airledger.llm.text import (
    WordSpans,
    lower_case_words,
    mix,
    concat_ranges,
    read_uint64,
    sum_by_group,
    strings_as_words,
)
from airledger.llm.word_table import (
    MAX_BROADCAST_WORDS,
    ROW_KEY,
    WordIndex,
    WordTable,
    count_words,
    join_on_row_key,
    select_keyed_texts,
)

# Additive smoothing pseudocount, applied to both seen and unseen words.
SMOOTHING = 0.5


def tokens_of(texts: pa.Array) -> WordSpans:
    """Split each text into words and append an EOS token, represented by the empty word."""
    words = lower_case_words(texts)
    eos_idx = words.bounds[1:]
    eos_pos = np.append(0, words.ends)[eos_idx]
    bounds = words.bounds + np.arange(len(words.bounds))
    return WordSpans(
        words.data,
        np.insert(words.starts, eos_idx, eos_pos),
        np.insert(words.ends, eos_idx, eos_pos),
        bounds,
    )


@dataclass(frozen=True)
class SymbolVocabulary:
    """Map words to symbol ids: one per word in ``own``, then ``shared`` hash buckets for others."""

    own: WordIndex
    shared: int

    def __len__(self) -> int:
        return len(self.own) + self.shared

    def of(self, words: WordSpans) -> np.ndarray:
        lengths = words.ends - words.starts
        suffix_lengths = np.minimum(lengths, 2)
        prefixes = read_uint64(words.data, words.starts, np.minimum(lengths, 1))
        suffixes = read_uint64(words.data, words.ends - suffix_lengths, suffix_lengths)
        buckets = (mix(suffixes * 256 + prefixes) % self.shared).view(np.int64)
        word_ids = self.own.find(words)
        return np.where(word_ids >= 0, word_ids, len(self.own) + buckets)

    def with_contexts(self, tokens: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding symbols in its text) and its symbol id."""
        symbols = self.of(tokens)
        positions = concat_ranges(0, tokens.counts)
        lagged_symbols = [
            np.where(positions >= lag, np.roll(symbols, lag), len(self))
            for lag in range(CONTEXT_SIZE, 0, -1)
        ]
        return np.stack(lagged_symbols, axis=1), symbols


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``masses`` holds the total smoothed word count per symbol."""

    words: WordTable
    symbols: SymbolVocabulary
    masses: np.ndarray
    network: LogBilinear
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row in ``docs`` (``doc_id``, ``text``).

        Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``base_score`` (smoothed unigram log10 probability) and ``score`` (model log10
        probability). A null or empty text contains only the EOS token. Rows with null or duplicate
        ids are scored normally. Extra columns are ignored.
        """
        frequent_bc = self.words.frequent
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.symbols, self.masses, self.network)
        )

        def score_tokens(texts: pa.Array) -> pa.Array:
            vocab, masses, network = model_bc.value
            tokens = tokens_of(texts)
            contexts, symbols = vocab.with_contexts(tokens)
            log_per_count = (
                network.log_probabilities(contexts, symbols) - np.log(masses)[symbols]
            )
            word_ids = frequent_bc.value.find(tokens)
            log_counts = np.zeros(len(word_ids))
            counts = frequent_bc.value.columns["count"].to_numpy()[
                word_ids[word_ids >= 0]
            ]
            log_counts[word_ids >= 0] = np.log10(counts + SMOOTHING)
            totals = {
                "n_tokens": tokens.counts,
                "n_rare": sum_by_group(word_ids < 0, tokens.bounds),
                "log_counts": sum_by_group(log_counts, tokens.bounds),
                "log_per_count": sum_by_group(log_per_count, tokens.bounds)
                / np.log(10),
            }
            return pa.record_batch(totals).to_struct_array()

        texts = select_keyed_texts(docs)
        schema = (
            "n_tokens bigint, n_rare bigint, log_counts double, log_per_count double"
        )
        scored = texts.select(
            *ROW_KEY, map_text_batches(score_tokens, schema, "text").alias("totals")
        )
        # Use averages rather than sums so that duplicate rows do not inflate the result.
        rare_stats = (
            self.words.rare_occurrences(texts)
            .groupBy(*ROW_KEY)
            .agg(
                F.avg(F.col("count").isNotNull().cast("int")).alias("rare_known"),
                F.avg(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                    "rare_log_count"
                ),
            )
        )
        joined = join_on_row_key(scored.select(*ROW_KEY, "totals.*"), rare_stats)
        n_tokens = F.col("n_tokens")
        n_rare = F.col("n_rare")
        log_counts = F.col("log_counts") + n_rare * F.col("rare_log_count")
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        return joined.fillna(0, ["rare_known", "rare_log_count"]).select(
            "doc_id",
            "n_tokens",
            (n_tokens - F.round(n_rare * (1 - F.col("rare_known"))).cast("long")).alias(
                "n_known"
            ),
            (log_counts - n_tokens * float(np.log10(smoothed_total))).alias(
                "base_score"
            ),
            (log_counts + F.col("log_per_count")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    own_symbols: int = 1024,
    shared_symbols: int = 1024,
    dimensions: int = 16,
    epochs: int = 1,
    averagings: int = 4,
    learning_rate: float = 0.2,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Fit word counts and the network on every token of ``text``, including duplicate rows.

    The network is trained with noise-contrastive estimation. Each epoch splits the texts into
    ``averagings`` shards. Each task trains on its partition of a shard, and the local models are
    averaged, weighted by token count, before the next shard. The network therefore depends slightly
    on partitioning; the counts do not. Empty input gives a roughly uniform symbol distribution.
    """
    texts = select_keyed_texts(docs)
    words = WordTable(
        count_words(texts, tokens_of), tokens_of, max(broadcast_words, own_symbols)
    )
    train_tokens, distinct_tokens = words.rows.agg(F.sum("count"), F.count("*")).first()
    top_words = words.frequent_rows.take(
        np.arange(min(own_symbols, len(words.frequent_rows)))
    )
    vocab = SymbolVocabulary(WordIndex(top_words), shared_symbols)
    masses = _compute_symbol_masses(words.rows, vocab)
    network = LogBilinear(masses / masses.sum(), dimensions)
    for step in range(epochs * averagings):
        shard = texts.filter(
            F.pmod(F.hash(*ROW_KEY), F.lit(averagings)) == step % averagings
        )
        network = _train_and_average(
            network, vocab, shard.select("text"), learning_rate, step
        )
    return LanguageModel(
        words, vocab, masses, network, train_tokens or 0, distinct_tokens
    )


def _compute_symbol_masses(
    word_counts: DataFrame, vocab: SymbolVocabulary
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        masses = np.zeros(len(vocab))
        for batch in batches:
            smoothed = batch["count"].to_numpy() + SMOOTHING
            np.add.at(masses, vocab.of(strings_as_words(batch["word"])), smoothed)
        return masses

    masses = tree_sum_partitions(word_counts, sum_partition, len(vocab))
    masses[len(vocab.own) :] += SMOOTHING
    return masses


def _train_and_average(
    network: LogBilinear,
    vocab: SymbolVocabulary,
    texts: DataFrame,
    lr: float,
    step: int,
) -> LogBilinear:
    unigram = network.unigram
    dimensions = network.dimensions
    state = network.state

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = LogBilinear(unigram, dimensions, state)
        n_tokens = 0
        for batch in slice_batches(batches):
            contexts, targets = vocab.with_contexts(tokens_of(batch["text"]))
            local_model.learn(
                contexts, targets, lr, np.random.default_rng([step, targets.sum()])
            )
            n_tokens += len(targets)
        return n_tokens * np.append(local_model.state, 1.0)

    total = tree_sum_partitions(texts, train_partition, len(state) + 1)
    return (
        LogBilinear(unigram, dimensions, total[:-1] / total[-1])
        if total[-1]
        else network
    )
