"""Byte-level BPE vocabulary: pre-tokenization, word encoding and the token id to bytes mapping."""

from __future__ import annotations

import json
import re
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airledger.llm.text import WordSpans, as_bytes, classify_bytes, read_uint64

# Contraction suffixes that byte-level tokenizers split into separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


class ByteLevelVocabulary:
    """Vocabulary built from a ``tokenizers`` JSON definition, ignoring truncation and padding."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_config(config)
        self._definition = tokenizer_json
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    @classmethod
    def from_file(cls, path: str) -> ByteLevelVocabulary:
        """Load a tokenizer file on the driver; executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _merger(self):
        return Tokenizer.from_str(self._definition).model

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids for a single word produced by ``split``."""
        if word in self._added:
            return [self._added[word]]
        mapped_word = word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in self._merger.tokenize(mapped_word)]

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its bytes (``piece``)."""
        vocab = json.loads(self._definition)["model"]["vocab"]
        pieces = {
            i: piece.translate(_UNICODE_TO_BYTE).encode("latin-1")
            for piece, i in vocab.items()
        }
        pieces |= {i: token.encode() for token, i in self._added.items()}
        return pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )

    def split(self, texts: pa.Array) -> WordSpans:
        """Pre-tokenize texts into the words that BPE merges apply within, preserving every byte.

        A word is an added token, a contraction, a run of whitespace, or a run of letters, of
        numbers or of other characters with an optional leading space.
        """
        data, offsets = as_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans.ravel()] = True
        char_classes = classify_bytes(data, _classify_character)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_last_spaces(is_start, is_boundary, data, char_classes == _SPACE)
        _split_contractions(is_start, is_boundary, data)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        splits = np.flatnonzero(is_start)
        return WordSpans(
            data, splits[:-1], splits[1:], np.searchsorted(splits, offsets)
        )

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content = data.tobytes()
        tokens = [token.encode() for token in self._added if token.encode() in content]
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        text_spans = zip(offsets[:-1], offsets[1:]) if tokens else ()
        spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _split_last_spaces(
    is_start: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
):
    """Split off the last whitespace character before a word; attach a plain space to the word."""
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces + 1] = data[last_spaces] != 0x20
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True


def _split_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
):
    quotes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    bounds = np.flatnonzero(is_boundary)
    lookahead = read_uint64(
        data, quotes, bounds[np.searchsorted(bounds, quotes, "right")] - quotes
    )
    for suffix in CONTRACTIONS:
        matches = quotes[
            lookahead % (1 << 8 * len(suffix)) == int.from_bytes(suffix, "little")
        ]
        is_start[matches + 1], is_start[matches + len(suffix)] = False, True


@cache
def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, whose Unicode version is not Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    match_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without normalising or dropout, is supported"
        )
