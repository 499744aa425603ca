"""A vocabulary table with one row per distinct word in a corpus, and helpers to join it to texts.

Word frequencies are highly skewed, so the join is split in two. The most frequent words, capped in
number and length, are broadcast and cover most of any text. The remaining occurrences go through a
shuffle join, where only a word over the length limit can still be a hot key, and Spark's skew
handling splits it. Every word is covered by one of the two paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import clean_text, prepare_workers, slice_batches, store
from airledger.llm.text import WordSpans, strings_as_words

Tokenizer = Callable[[pa.Array], WordSpans]

MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_LENGTH = 64
# The text hash distinguishes rows that have the same id but different texts.
ROW_KEY = ("doc_id", "version")

_WORD_COUNT_BATCH_SIZE = 2_000_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the cleaned ``text`` of every row."""
    text = clean_text("text")
    return docs.select(
        "doc_id", F.xxhash64("text").alias("version"), text.alias("text")
    )


def join_on_row_key(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have at most one row per ``ROW_KEY``."""
    lookup_df = lookup_df.withColumnsRenamed({key: f"found_{key}" for key in ROW_KEY})
    join_condition = [F.col(key).eqNullSafe(F.col(f"found_{key}")) for key in ROW_KEY]
    return rows.join(lookup_df, join_condition, "left").drop(
        *[f"found_{key}" for key in ROW_KEY]
    )


def count_words(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each ``word`` and its ``count`` across all texts, pre-aggregating within each task."""
    prepare_workers(texts.sparkSession)

    def aggregate_counts(words: list[pa.Array]) -> pa.RecordBatch:
        values, counts = pc.value_counts(
            pa.chunked_array(words, pa.large_string())
        ).flatten()
        return pa.record_batch({"word": values.cast(pa.string()), "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(tokenizer(batch["text"]).strings())
            if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
                yield aggregate_counts(buffer)
                buffer = []
        yield aggregate_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class WordIndex:
    """An in-memory index of word table rows, keyed by ``word``."""

    def __init__(self, rows: pa.Table):
        self.columns = {name: rows[name].combine_chunks() for name in rows.column_names}

    def __len__(self) -> int:
        return len(self.columns["word"])

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray]:
        hashes, row_indices = np.unique(
            strings_as_words(self.columns["word"]).hashes(), return_index=True
        )
        return pd.Index(hashes), np.append(row_indices, -1)

    def find(self, words: WordSpans) -> np.ndarray:
        """Return each word's row index, or -1. Hash matches are verified by string comparison."""
        hashes, row_indices = self._by_hash
        candidates = row_indices[hashes.get_indexer(words.hashes())]
        is_match = pc.equal(
            self.columns["word"].take(pa.array(candidates, mask=candidates < 0)),
            words.strings(),
        )
        return np.where(
            is_match.fill_null(False).to_numpy(zero_copy_only=False), candidates, -1
        )


class WordTable:
    """Stores ``rows`` (``word``, ``count`` and any other columns) and broadcasts the top words."""

    def __init__(
        self,
        rows: DataFrame,
        tokenizer: Tokenizer,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        self.rows = store(rows)
        self.split = tokenizer
        self.frequent_rows = _collect_top_words(self.rows, broadcast_words)
        self.frequent = rows.sparkSession.sparkContext.broadcast(
            WordIndex(self.frequent_rows)
        )

    def rare_occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one row per occurrence of a word that is not in the broadcast index.

        ``texts`` is the output of ``select_keyed_texts``. Each result row has the ``ROW_KEY``, the
        word's ``position`` in its text and the table's columns, which are null for
        out-of-vocabulary words.
        """
        tokenizer = self.split
        broadcast_index = self.frequent

        def extract_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words = tokenizer(batch["text"])
                rare_indices = np.flatnonzero(broadcast_index.value.find(words) < 0)
                row_indices = (
                    np.searchsorted(words.bounds, rare_indices, side="right") - 1
                )
                keys = batch.select(ROW_KEY).take(row_indices)
                positions = pa.array(
                    rare_indices - words.bounds[row_indices], pa.int32()
                )
                rare_words = words.strings().take(rare_indices).cast(pa.string())
                yield keys.append_column("position", positions).append_column(
                    "word", rare_words
                )

        schema = f"{texts.select(*ROW_KEY).schema.toDDL()}, position int, word string"
        return texts.mapInArrow(extract_rare_words, schema).join(
            self.rows, "word", "left"
        )


def _collect_top_words(rows: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, in descending count order.

    A histogram determines the cutoff, which avoids a global sort.
    """
    short_words = rows.where(F.octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
    # Hash-based jitter spreads tied counts over several buckets, so the cutoff can fall among them.
    jitter = F.pmod(F.xxhash64("word"), F.lit(16)) / 16
    bucket = F.floor(16 * F.log2(F.col("count") + jitter))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([num_words for _, num_words in histogram]) <= max_words
    cutoff_bucket = histogram[within_limit.sum()][0] if not within_limit.all() else -1
    top_words = short_words.where(bucket > cutoff_bucket).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])
