"""Compute each text's set of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from airledger.llm.tasks import map_text_batches
from airledger.llm.text import (
    as_lists,
    distinct,
    hash_windows,
    lower_case_words,
    mix,
    counts_to_offsets,
    concat_ranges,
    select,
    sum_by_group,
)


def shingle_set(text: Column | str, shingle_size: int, listed: float = 1.0) -> Column:
    """Return a struct describing the distinct shingles of ``shingle_size`` words in the full text.

    Words are ASCII-lowercased. A text with fewer words yields a single shingle, and one with no
    words yields the empty set. ``size`` and the 128-bit fingerprint ``key`` cover the full set.
    ``shingles`` contains only the hashes in the lowest ``listed`` fraction of the hash range, so
    sampling is consistent across texts.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, bounds = _sets(texts, shingle_size)
        key_parts = {
            "high": sum_by_group(hashes, bounds),
            "low": sum_by_group(mix(hashes), bounds),
        }
        key = pa.record_batch(
            {name: part.view(np.int64) for name, part in key_parts.items()}
        )
        sample_mask = (hashes >> np.uint64(32)) < int(listed * 2**32)
        sampled = as_lists(*select(hashes.view(np.int64), bounds, sample_mask))
        fields = {
            "key": key.to_struct_array(),
            "size": np.diff(bounds),
            "shingles": sampled,
        }
        return pa.record_batch(fields).to_struct_array()

    schema = (
        "key struct<high: bigint, low: bigint>, size bigint, shingles array<bigint>"
    )
    return map_text_batches(compute_shingles, schema, text)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = lower_case_words(texts)
    # Zero-pad each text so that sliding windows never cross into the next one.
    offsets = counts_to_offsets(words.counts + size - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    n_windows = np.maximum(words.counts - size + 1, words.counts > 0)
    return distinct(
        hash_windows(padded, size)[concat_ranges(offsets[:-1], n_windows)],
        counts_to_offsets(n_windows),
    )
