"""Bitmaps stored as one row per 64-bit word, to avoid shuffling every row of a large table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.money import zero_if_null
from airledger.operators.skew import get_broadcast_threshold

# Caps the broadcast size of a Bloom filter, regardless of the number of keys.
MAX_FILTER_WORDS = 1_000_000

# These settings give a false positive rate of about 2%.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
# Number of bits needed to index a position in a 64-bit word.
_BIT_INDEX_WIDTH = 6


def with_bloom_filter_flag(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    expected: int,
) -> DataFrame:
    """Add ``flag_col``, true for all rows whose key is in ``reference_df`` and some false positives.

    Matching is null-safe. The reference keys are broadcast as a Bloom filter, so ``df`` is not
    shuffled. Exceeding ``expected`` keys, or the maximum filter capacity, only raises the false
    positive rate. If broadcasting is disabled for the session, all rows are flagged.
    """
    if get_broadcast_threshold(df.sparkSession) < 0:
        return df.withColumn(flag_col, F.lit(True))
    num_words = min(expected // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    *bit_hashes, word_hash = [
        F.shiftright("_hash", _BIT_INDEX_WIDTH * n) for n in range(_BITS_PER_KEY + 1)
    ]
    word_index = F.pmod(word_hash, F.lit(num_words))
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(_bit_mask, bit_hashes))
    # Align the key types, since equal values of different types hash differently.
    cast_keys = [F.col(name).cast(dtype) for name, dtype in df.select(*keys).dtypes]
    bloom_filter = (
        reference_df.select(F.xxhash64(*cast_keys).alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        df.withColumn("_hash", F.xxhash64(*keys))
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .select(
            *df.columns,
            (zero_if_null("_bits").bitwiseAND(mask) == mask).alias(flag_col),
        )
    )


def count_ids(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the counts of ``rows`` and of ``distinct_ids`` in an integer column.

    Both counts are exact for any ids; the distinct count excludes nulls. Nearby ids are packed into
    a single word before the shuffle.
    """
    ids = F.col(column).cast("bigint")
    return (
        df.groupBy(F.shiftright(ids, _BIT_INDEX_WIDTH))
        .agg(F.count("*").alias("rows"), F.bit_or(_bit_mask(ids)).alias("bits"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.bit_count("bits")).alias("distinct_ids"),
        )
        .fillna(0)
    )


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low-order bits of ``number``."""
    bit_index = number.bitwiseAND((1 << _BIT_INDEX_WIDTH) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
