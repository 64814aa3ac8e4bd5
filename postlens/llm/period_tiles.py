"""Split texts into overlapping tiles and find the periodic runs in each tile using Z-functions.

An octave is the range of periods from one power of two up to the next. Each octave has its own
tiles, which overlap by the minimum run length for its longest period. Every minimum-length window
of a run is therefore fully contained in some tile, so tiles can be processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from postlens.llm.arrays import (
    WordSpans,
    is_space,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

WORD_ID_DTYPE = np.dtype("<i4")
# Minimum stride between consecutive tiles, as a multiple of the overlap.
OVERLAPS_PER_STRIDE = 3
# Words compared for all shifts in the initial pass. In ordinary prose, few shifts match further.
PROBE_WORDS = 4


@dataclass(frozen=True)
class RepeatThresholds:
    """Thresholds for reporting a run: at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run must repeat at least twice")

    def least_length(self, period: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


@dataclass(frozen=True)
class TileBatch:
    """Tiles for periods in `[octave, 2 * octave)`, each with its text index, offset and word ids."""

    octave: int
    text: np.ndarray
    offset: np.ndarray
    words: pa.BinaryArray


def split_into_tiles(
    texts: pa.Array, thresholds: RepeatThresholds, stride: int, batch_words: int
) -> Iterator[TileBatch]:
    """Yield tiles for every octave that fits the texts, in batches of about `batch_words` words."""
    words = WordSpans.of(texts)
    word_ids, octave = _encode_words(words), 1
    while len(
        eligible := np.flatnonzero(words.counts >= thresholds.least_length(octave))
    ):
        overlap = thresholds.least_length(2 * octave - 1)
        step = max(stride, OVERLAPS_PER_STRIDE * overlap)
        n_tiles = np.maximum(1, -((overlap - words.counts[eligible]) // step))
        text_idx = np.repeat(eligible, n_tiles)
        offset = step * concat_ranges(np.zeros_like(n_tiles), n_tiles)
        size = np.minimum(step + overlap, words.counts[text_idx] - offset)
        split_points = run_starts(lengths_to_offsets(size)[:-1] // batch_words)[1:]
        for tile_idx in np.split(np.arange(len(text_idx)), split_points):
            tile_words = word_ids.take(
                concat_ranges(
                    words.offsets[text_idx[tile_idx]] + offset[tile_idx], size[tile_idx]
                )
            )
            byte_offsets = lengths_to_offsets(size[tile_idx]) * WORD_ID_DTYPE.itemsize
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(tile_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(tile_words)],
            )
            yield TileBatch(
                octave, text_idx[tile_idx], offset[tile_idx], packed.cast(pa.binary())
            )
        octave *= 2


def find_runs_in_tiles(
    words: np.ndarray,
    tile_offsets: np.ndarray,
    octave: int,
    thresholds: RepeatThresholds,
) -> tuple[np.ndarray, ...]:
    """Return the tile index, period, start and end of each qualifying within-tile run of an octave.

    Tile n starts at `tile_offsets[n]` in `words`. Anchors are spaced closely enough that the first
    and last anchor inside any such run are at least a period apart. A forward scan from the anchors
    then covers the run from its first anchor onwards, and a backward scan covers the rest.
    """
    spacing = (thresholds.min_repeats - 1) * octave // 2 + 1
    n_anchors = -(-np.diff(tile_offsets) // spacing)
    tile_idx = parent_indices(n_anchors)
    anchors = tile_offsets[tile_idx] + spacing * concat_ranges(
        np.zeros_like(n_anchors), n_anchors
    )
    max_scan_length = spacing + 2 * octave

    def find_matches(
        sequence: np.ndarray, origins: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        row, shift, length = z_functions(
            sequence, origins, np.minimum(remaining, max_scan_length), 2 * octave
        )
        in_octave = shift >= octave
        return anchors[row[in_octave]], shift[in_octave], length[in_octave]

    position, period, length = find_matches(
        words, anchors, tile_offsets[tile_idx + 1] - anchors
    )
    forward_matches = period, position, position + length
    reversed_anchors = len(words) - 1 - anchors
    position, period, length = find_matches(
        words[::-1], reversed_anchors, anchors - tile_offsets[tile_idx] + 1
    )
    backward_matches = period, position + 1 - period - length, position + 1 - period

    # Within each interval, words[i] == words[i + period].
    period, start, end = _merge_intervals(
        *map(np.concatenate, zip(forward_matches, backward_matches)), len(words)
    )
    is_long_enough = end + period - start >= thresholds.least_length(period)
    period = period[is_long_enough]
    start = start[is_long_enough]
    end = end[is_long_enough]
    run_tile_idx = np.searchsorted(tile_offsets, start, "right") - 1
    return (
        run_tile_idx,
        period,
        start - tile_offsets[run_tile_idx],
        end + period - tile_offsets[run_tile_idx],
    )


def z_functions(
    words: np.ndarray, origins: np.ndarray, lengths: np.ndarray, n_shifts: int
) -> tuple[np.ndarray, ...]:
    """Return the row, shift and value of the non-zero entries of a batch of Z-functions.

    Row n covers the `lengths[n]` words starting at `origins[n]`. Its value at each shift below
    `n_shifts` is the length of the longest common prefix of the row and its suffix at that shift.
    All rows are processed together, one Z-box per iteration.
    """
    words = np.concatenate((words, np.full(n_shifts, -1, words.dtype)))
    windows = sliding_window_view(words[1:], n_shifts - 1)[origins]
    row, shift = np.divmod(
        np.flatnonzero(windows == words[origins, None]), n_shifts - 1
    )
    in_bounds = shift + 1 < lengths[row]
    nonzero = row, shift = row[in_bounds], shift[in_bounds] + 1

    def extend_matches(
        row: np.ndarray, shift: np.ndarray, limit: np.ndarray | int
    ) -> None:
        n_matched = z[row, shift]
        remaining = np.minimum(lengths[row] - shift, limit) - n_matched
        z[row, shift] += _common_prefix_length(
            words, origins[row] + n_matched, shift, remaining
        )

    z = np.zeros((len(origins), n_shifts), np.int32)
    z[:, 0], z[nonzero] = lengths, 1
    extend_matches(row, shift, PROBE_WORDS)
    is_pending = z[row, shift] == PROBE_WORDS
    while is_pending.any():
        row, shift = row[is_pending], shift[is_pending]
        row_starts = run_starts(row)
        extend_matches(row[row_starts], shift[row_starts], lengths[row[row_starts]])
        # Up to the end of its Z-box, a row is periodic with the box's shift as its period.
        period = np.repeat(shift[row_starts], np.diff(row_starts, append=len(row)))
        box_remaining = period + z[row, period] - shift
        prefix_z = z[row, shift % period]
        z[row, shift] = np.maximum(z[row, shift], np.minimum(prefix_z, box_remaining))
        is_pending = (box_remaining <= 0) | (prefix_z == box_remaining)
    return *nonzero, z[nonzero]


def remove_repeats(texts: pa.Array, runs: pa.ListArray) -> pa.StringArray:
    """Collapse each of a text's `runs` to its first period.

    The whitespace preceding each removed word is also removed.
    """
    words = WordSpans.of(texts)
    flat_runs = runs.flatten()
    start, length, period = (
        flat_runs.field(name).to_numpy() for name in ("start", "length", "period")
    )
    first_word_idx = words.offsets[runs.value_parent_indices().to_numpy()] + start
    coverage_deltas = np.zeros(len(words.data), np.int32)
    np.add.at(coverage_deltas, words.ends[first_word_idx + period - 1], 1)
    np.add.at(coverage_deltas, words.ends[first_word_idx + length - 1], -1)
    keep_mask = np.cumsum(coverage_deltas, dtype=np.int32) == 0
    keep_mask[words.byte_offsets[1:] - 1] = False
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, words.byte_offsets[:-1], dtype=np.int64)
    )
    buffers = map(pa.py_buffer, (offsets, words.data[keep_mask]))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())


def _encode_words(words: WordSpans) -> np.ndarray:
    """Dictionary-encode words, so that two ids are equal if and only if their words are."""
    data_buffer = pa.py_buffer(words.data[~is_space(words.data)])
    offsets_buffer = pa.py_buffer(lengths_to_offsets(words.ends - words.starts))
    word_strings = pa.LargeStringArray.from_buffers(
        len(words.starts), offsets_buffer, data_buffer
    )
    return word_strings.dictionary_encode().indices.to_numpy().astype(WORD_ID_DTYPE)


def _common_prefix_length(
    words: np.ndarray, start: np.ndarray, shift: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the words at `start` and `start + shift`, up to `limit`."""
    n_matched = np.zeros(len(start), np.int32)
    chunk_size = 1
    active = np.flatnonzero(limit > 0)
    while len(active):
        sizes = np.minimum(chunk_size, limit[active] - n_matched[active])
        positions = concat_ranges(start[active] + n_matched[active], sizes)
        offsets = lengths_to_offsets(sizes)
        mismatches = np.flatnonzero(
            words[positions] != words[positions + np.repeat(shift[active], sizes)]
        )
        first_mismatch = np.append(mismatches, offsets[-1])[
            np.searchsorted(mismatches, offsets[:-1])
        ]
        n_matched[active] += np.minimum(first_mismatch - offsets[:-1], sizes)
        active = active[
            (first_mismatch >= offsets[1:]) & (n_matched[active] < limit[active])
        ]
        chunk_size *= 4
    return n_matched


def _merge_intervals(
    period: np.ndarray, start: np.ndarray, end: np.ndarray, n_words: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals that have the same period."""
    period_offset = period * (n_words + 1)
    starts = np.sort(period_offset + start)
    ends = np.sort(period_offset + end)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    period, start = np.divmod(starts[is_gap[:-1]], n_words + 1)
    return period, start, ends[is_gap[1:]] % (n_words + 1)
