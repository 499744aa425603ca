"""Byte-pair encoding (BPE) and decoding using word and token lookup tables.

BPE merges are the expensive step, and words repeat heavily in a corpus. Each distinct word is
therefore encoded once, and its token IDs are joined back to every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.byte_level import ByteLevelVocabulary
from airledger.llm.tasks import make_arrow_udf, store
from airledger.llm.text import (
    WordSpans,
    as_bytes,
    as_lists,
    as_strings,
    counts_to_offsets,
    iter_text_slices,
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
from airledger.operators.skew import is_broadcastable


def encode(
    docs: DataFrame,
    vocabulary: ByteLevelVocabulary,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and token ``ids`` for each row of ``docs``.

    The IDs match the ``tokenizers`` library, with no special token insertion, padding or
    truncation. Added tokens that appear in the text map to their own IDs. Null or empty text yields
    no tokens. Rows with a null or duplicate ``doc_id`` are encoded normally. Other columns are
    ignored, and empty input gives empty output. ``max_broadcast_words`` only controls whether a
    word is resolved by the broadcast lookup or the rare-word join; it does not affect the result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def split_words(texts: pa.Array) -> WordSpans:
        return broadcast_vocab.value.split(texts)

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocab.value.encode_word, words.to_pylist()),
            pa.list_(pa.int32()),
        )

    texts = select_keyed_texts(docs)
    word_token_ids = make_arrow_udf(encode_words, "array<int>")("word")
    word_table = WordTable(
        count_words(texts, split_words).withColumn("ids", word_token_ids),
        split_words,
        max_broadcast_words,
    )
    frequent_index = word_table.frequent
    sorted_occurrences = F.sort_array(F.collect_set(F.struct("position", "ids")))
    rare_tokens = store(
        word_table.rare_occurrences(texts)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(sorted_occurrences["ids"].alias("rare_ids"))
    )
    needs_shuffle = not is_broadcastable(rare_tokens)

    def assemble_token_ids(texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        texts = _decompress_texts(texts) if needs_shuffle else texts
        chunks = [
            _merge_token_ids(
                split_words(texts[row_slice]), frequent_index.value, rare_ids[row_slice]
            )
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    if needs_shuffle:
        texts = texts.withColumn("text", make_arrow_udf(_pack, "binary")("text"))
    token_ids = make_arrow_udf(assemble_token_ids, "array<int>")("text", "rare_ids")
    return join_on_row_key(texts, rare_tokens).select("doc_id", token_ids.alias("ids"))


def _pack(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd. They dominate the final shuffle, whose codec compresses text poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.binary(),
    )


def _merge_token_ids(
    words: WordSpans, frequent_index: WordIndex, rare_ids: pa.Array
) -> pa.Array:
    """Build each text's token IDs from the broadcast index, filling misses from ``rare_ids`` in order."""
    row_indices = frequent_index.find(words)
    is_frequent = row_indices >= 0
    id_sources = [
        (is_frequent, frequent_index.columns["ids"].take(row_indices[is_frequent])),
        (~is_frequent, rare_ids.flatten()),
    ]
    token_counts = np.zeros(len(row_indices), np.int64)
    for mask, id_lists in id_sources:
        token_counts[mask] = id_lists.value_lengths().to_numpy()
    offsets = counts_to_offsets(token_counts)
    token_ids = np.empty(offsets[-1], np.int32)
    for mask, id_lists in id_sources:
        token_ids[np.repeat(mask, token_counts)] = id_lists.flatten().to_numpy()
    return as_lists(token_ids, offsets[words.bounds])


def decode(token_ids: Column | str, vocabulary: ByteLevelVocabulary) -> Column:
    """Decode an array of token IDs to text.

    Null and unknown IDs are skipped, and a null array decodes to an empty string. Invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    return make_arrow_udf(_build_token_decoder(vocabulary), "string")(token_ids)


def encode_and_decode(docs: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``tokens`` and ``text``.

    ``tokens`` holds the IDs as little-endian 32-bit integers, ready to write to a training file.
    """
    decode_batch = _build_token_decoder(vocabulary)

    def pack_and_decode(id_lists: pa.Array) -> pa.Array:
        token_counts = id_lists.value_lengths().to_numpy().astype(np.int64)
        id_bytes = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
        tokens = as_strings(id_bytes, 4 * counts_to_offsets(token_counts)).cast(
            pa.binary()
        )
        fields = {
            "n_tokens": token_counts,
            "tokens": tokens,
            "text": decode_batch(id_lists),
        }
        return pa.record_batch(fields).to_struct_array()

    result_struct = make_arrow_udf(
        pack_and_decode, "n_tokens bigint, tokens binary, text string"
    )("ids")
    return (
        encode(docs, vocabulary)
        .withColumn("both", result_struct)
        .select("doc_id", "both.*")
    )


def _build_token_decoder(
    vocabulary: ByteLevelVocabulary,
) -> Callable[[pa.Array], pa.Array]:
    """Build a decoder that hash joins token ID lists to the broadcast vocabulary.

    It operates on whole Arrow batches, where each list's token bytes end up contiguous. This avoids
    exploding tokens into rows and shuffling them back into documents.
    """
    broadcast_pieces = SparkSession.active().sparkContext.broadcast(vocabulary.pieces())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(
            id_lists.flatten(), value_set=broadcast_pieces.value["id"]
        )
        text_bytes, piece_offsets = as_bytes(
            broadcast_pieces.value["piece"].take(piece_indices).combine_chunks()
        )
        text_offsets = piece_offsets[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(text_bytes[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    return decode_batch
