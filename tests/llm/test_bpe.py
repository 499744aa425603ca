"""Test that BPE encoding and decoding exactly match the tokenizers library."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import bpe
from airledger.llm.byte_level import ByteLevelVocabulary
from airledger.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import sort_rows, values

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [*"'sS \n\u3000\x1cé7!", "ll", "re", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(library, vocabulary, texts):
    words = vocabulary.split(pa.array(texts, pa.string()))
    word_strings = words.strings().to_pylist()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        ids = [
            token_id
            for word in word_strings[start:end]
            for token_id in vocabulary.encode_word(word)
        ]
        assert ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_words", [0, 30, 100_000])
def test_broadcast_and_shuffle_joins_preserve_token_order(
    crowded, library, vocabulary, broadcast_words
):
    rows = [*[(n, generate_text(Random(n), 80)) for n in range(20)], *edge_case_rows()]
    encoded = bpe.encode(documents(crowded, rows), vocabulary, broadcast_words)
    expected = [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    assert values(encoded, "doc_id", "ids") == sort_rows(expected)


def test_round_trip_preserves_text(spark, library, vocabulary):
    result = bpe.encode_and_decode(
        documents(spark, edge_case_rows()), vocabulary
    ).collect()
    texts = sort_rows((row.doc_id, row.text) for row in result)
    assert texts == sort_rows((doc_id, text or "") for doc_id, text in edge_case_rows())
    for row in result:
        ids = library.encode(row.text).ids
        assert (np.frombuffer(row.tokens, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )


def test_decoding_arbitrary_ids_matches_library(spark, library, vocabulary):
    rng = Random(0)
    id_lists = [
        list(range(50_260)),
        [],
        *[rng.choices(range(300), k=9) for _ in range(200)],
    ]
    rows = [*enumerate([*id_lists, None, [64, None, -1]])]
    df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded = [text for _, text in values(df, "n", bpe.decode("ids", vocabulary))]
    assert decoded == [
        *[library.decode(ids, skip_special_tokens=False) for ids in id_lists],
        "",
        "a",
    ]


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The input is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(x'61ff62' AS string) AS text")
    assert values(bpe.encode_and_decode(docs, vocabulary), "text") == ["a\ufffdb"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))
