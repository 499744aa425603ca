"""Tests that the vectorized text functions match pure Python on arbitrary text."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.text import SLICE_BYTES, iter_text_slices, split_words
from tests.llm.corpora import words_of

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text() | st.text("ab\0é \n\t", max_size=40), max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None, derandomize=True)
def test_split_words_matches_reference_without_hash_collisions(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_chunk_order_and_last_byte():
    first, second = "a" * 8, "b" * 8
    texts = [
        f"{'x' * 8}{first}{second}",
        f"{'x' * 8}{second}{first}",
        "x" * 999,
        "x" * 998 + "y",
    ]
    assert len(set(split_words(pa.array(texts)).hashes())) == 4


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array([None, "x" * 3 * SLICE_BYTES, *["y" * (SLICE_BYTES // 4)] * 9])
    batches = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    assert pa.concat_arrays(batches) == texts
    assert [len(batch) for batch in batches] == [2, 4, 4, 1]
