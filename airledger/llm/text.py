"""Vectorized tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are dozens of times larger than the text, so batches are sliced to this size.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Ordered byte spans of ``data``; spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return as_strings(self.data, offsets).take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``SLICE_BYTES`` plus at most one text."""
    start_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(start_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def as_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def strings_as_words(strings: pa.Array) -> WordSpans:
    """Treat each string as a single word, without tokenizing it."""
    data, offsets = as_bytes(strings)
    return WordSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    data, offsets = as_bytes(texts)
    return find_byte_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def lower_case_words(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters, then tokenize with ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def find_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> WordSpans:
    """Find the maximal runs of bytes where ``mask`` is true, without crossing text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Return each byte's character class, calling ``classify_char`` once per distinct character."""
    ascii_classes = bytes(classify_char(chr(code)) for code in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    _, first_indices, inverse = np.unique(read_uint64(data, starts, widths), True, True)
    characters = (
        data[starts[i] : starts[i] + widths[i]].tobytes().decode()
        for i in first_indices
    )
    multibyte_classes = np.array(
        [classify_char(character) for character in characters], np.uint8
    )
    classes[concat_ranges(starts, widths)] = np.repeat(
        multibyte_classes[inverse], widths
    )
    return classes


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte span, deterministic across batches and machines."""
    lengths = ends - starts
    hashes = mix(read_uint64(data, starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = read_uint64(
        data, starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
    )
    hashes[long_spans] += sum_by_group(
        mix(mix(chunks) + chunk_offsets.view(np.uint64)),
        counts_to_offsets(n_extra_chunks),
    )
    return mix(hashes + lengths.view(np.uint64))


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of ``size`` values starting at each position, zero-padding the end."""
    padded = np.concatenate([values, np.zeros(size, np.uint64)])
    combined = values.copy()
    for shift in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += padded[shift : shift + len(values)]
    return mix(combined)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the boundary offsets of contiguous groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_group(bounds: np.ndarray) -> np.ndarray:
    """Count the elements from each position (inclusive) to the end of its contiguous group."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each contiguous group, returning 0 for empty groups. ``bounds`` must cover ``values``."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each contiguous group, returning the values and updated bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return select(values, bounds, is_first[:-1])


def select(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter ``values`` by ``mask``, returning the selected values and updated group bounds."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, bounds)
