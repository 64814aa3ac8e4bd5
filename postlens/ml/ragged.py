"""Helpers for ragged arrays: variable-length lists flattened into one array, as in Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list."""
    return np.cumsum(sizes) - sizes


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans defined by `starts` and `sizes`."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def batch_ranges(sizes: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Split the lists into consecutive (start, end) ranges of about `batch_size` elements each."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_size)) + 1
    return pairwise([0, *boundaries, len(sizes)] if len(sizes) else [])


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as its own batch, for tables that store a block of packed arrays per row."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def unpacked(
    row: pa.RecordBatch, column_name: str, dtype: np.dtype | str
) -> np.ndarray:
    """Decode a binary column of a single-row batch into a NumPy array."""
    return np.frombuffer(row[column_name][0].as_py(), dtype)
