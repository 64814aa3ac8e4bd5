"""Executor-side NumPy helpers for hashing, ragged arrays and word tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BLOCK_BYTES = 2 * 2**20
# Hashing is vectorized for spans up to this length; longer spans are hashed individually.
SHORT_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    columns: Iterable[str] = ("text",),
    size: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about `size` bytes of text to bound memory."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        starts = run_starts(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def to_utf8_buffer(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[np.ndarray, ...]:
    """Return the UTF-8 bytes of all texts, each followed by `terminator`, and their offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    terminator, empty = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(filled, terminator, empty).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero((lengths > 8) & (lengths <= SHORT_SPAN_BYTES))
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining > 8]
    for index in np.flatnonzero(lengths > SHORT_SPAN_BYTES):
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace.

    Every text in `data` is newline-terminated. The bytes of text `n` start at `byte_offsets[n]` and
    its words at `offsets[n]`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordSpans:
        data, byte_offsets = to_utf8_buffer(texts, b"\n")
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every `width`-word shingle and the number of shingles per text.

        A text with fewer than `width` words, even an empty one, yields a single shingle.
        """
        starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes()
        n_windows = len(padded) - width + 1
        window_hashes = padded[:n_windows].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[offset : offset + n_windows]
        shingle_counts = np.maximum(self.counts - width + 1, 1)
        return window_hashes[concat_ranges(starts[:-1], shingle_counts)], shingle_counts


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element of a flattened ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def hash_with_parent(hashes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Salt hashes with their parent index so that equal elements match only within a parent."""
    return hashes + parents.astype(np.uint64) * MIX_MULTIPLIERS[0]
