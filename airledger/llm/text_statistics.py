"""Per-text statistics: word, character, line and repetition counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from airledger.llm.tasks import map_text_batches
from airledger.llm.text import (
    WordSpans,
    as_bytes,
    classify_bytes,
    distinct,
    hash_windows,
    offsets_to_group_ids,
    remaining_in_group,
    find_byte_runs,
    select,
    split_words,
    sum_by_group,
)

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_symbols",
)

_OTHER, _SMALL_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _NOT_COUNTED = range(6)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for the full text; all fields are 0 for null or empty text.

    Words are split on ASCII whitespace and compared without normalization. ``n_repeat_words``
    counts words covered by a repeated 5-gram. Lines are split on line feeds, ignoring blank lines;
    ``n_dup_lines`` counts duplicates of an earlier line. Character counts are in code points and
    exclude ASCII whitespace. Words, n-grams and lines are compared by their 64-bit hashes.
    """
    return map_text_batches(
        _statistics, ", ".join(f"{name} bigint" for name in STATISTICS), text
    )


def _statistics(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(texts), as_bytes(texts)
    hashes = words.hashes()
    counts = {
        "n_words": words.counts,
        "n_distinct_words": np.diff(distinct(hashes, words.bounds)[1]),
        "n_repeat_words": sum_by_group(
            _in_repeated_window(hashes, words.bounds), words.bounds
        ),
        **_line_counts(find_byte_runs(data, offsets, data != 0x0A), words),
        **_character_counts(data, offsets),
    }
    return pa.record_batch(counts).to_struct_array()


def _in_repeated_window(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(remaining_in_group(bounds) >= REPEAT_WINDOW)
    window_keys = hash_windows(hashes, REPEAT_WINDOW) + offsets_to_group_ids(
        bounds
    ).view(np.uint64)
    repeated_starts = starts[pd.Index(window_keys[starts]).duplicated(keep=False)]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered


def _line_counts(lines: WordSpans, words: WordSpans) -> dict[str, np.ndarray]:
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    hashes, bounds = select(lines.hashes(), lines.bounds, has_words)
    n_distinct = np.diff(distinct(hashes, bounds)[1])
    return {"n_lines": np.diff(bounds), "n_dup_lines": np.diff(bounds) - n_distinct}


def _character_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    classes = classify_bytes(data, _classify_character)
    classes[(data & 0xC0) == 0x80] = _NOT_COUNTED
    n_other, n_capitals, n_digits, n_symbols, n_ignored = (
        np.diff(np.searchsorted(np.flatnonzero(classes == char_class), offsets))
        for char_class in (_OTHER, _CAPITAL, _DIGIT, _SYMBOL, _NOT_COUNTED)
    )
    n_chars = np.diff(offsets) - n_ignored
    return {
        "word_chars": n_chars,
        "n_letters": n_chars - n_other - n_digits - n_symbols,
        "n_capitals": n_capitals,
        "n_digits": n_digits,
        "n_symbols": n_symbols,
    }


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _NOT_COUNTED
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL_LETTER
    return (
        _DIGIT if character.isdigit() else _SYMBOL if character in SYMBOLS else _OTHER
    )
