"""Count tables stored as hash-sorted arrays, which Spark shuffles as compressed parts.

With one row per n-gram, every shuffle costs about 30 bytes and a microsecond per n-gram. In a
serialized count table, an n-gram costs little more than the size of its hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from postlens.llm.arrays import GOLDEN_RATIO_64, MIX_MULTIPLIERS, run_starts

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


@dataclass(frozen=True)
class CountTable:
    """Unsigned integer columns, where `keys` identify an entry and `amounts` are additive values."""

    keys: Sequence[np.ndarray]
    amounts: Sequence[np.ndarray] = ()

    @classmethod
    def gathered(cls, parts: Iterable[pa.BinaryScalar]) -> CountTable:
        """Deserialize one or more parts and concatenate their entries."""
        n_keys, *column_chunks = zip(
            *(decompress_columns(part.as_buffer()) for part in parts), strict=True
        )
        columns = [np.concatenate(chunks) for chunks in column_chunks]
        return cls(columns[: n_keys[0][0]], columns[n_keys[0][0] :])

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_keys(self.keys)

    def take(self, indices: np.ndarray | slice) -> CountTable:
        return CountTable(
            [key[indices] for key in self.keys],
            [amount[indices] for amount in self.amounts],
        )

    def added_up(self) -> CountTable:
        """Sum the amounts by key, returning one entry per key, sorted by hash."""
        order = np.argsort(self.hashes)
        run_ends = np.append(run_starts(self.hashes[order]), len(order))[1:] - 1
        cumsums = (
            np.cumsum(amount[order], dtype=np.uint64)[run_ends]
            for amount in self.amounts
        )
        sums = [np.diff(cumsum, prepend=np.uint64(0)) for cumsum in cumsums]
        return CountTable(CountTable(self.keys).take(order[run_ends]).keys, sums)

    def parts(self, n_shards: int) -> Iterator[tuple[int, bytes]]:
        """Split a sorted table into equal-width hash ranges, yielding (shard, serialized part)."""
        shard_ids = self.hashes // np.uint64(min(2**64 // n_shards + 1, 2**64 - 1))
        for start, end in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            yield int(shard_ids[start]), self.take(slice(start, end)).packed()

    def packed(self) -> bytes:
        return compress_columns([np.array([len(self.keys)]), *self.keys, *self.amounts])

    def among(self, hashes: np.ndarray) -> CountTable:
        """Binary-search for the entries matching `hashes`. The table must be sorted and non-empty."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.take(indices[self.hashes[indices] == hashes])

    def amounts_at(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Look up each amount column at `hashes`, which may repeat. Missing hashes get 0."""
        indices = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        return (np.append(amount.astype(float), 0)[indices] for amount in self.amounts)


def hash_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the key columns into one 64-bit hash per entry. A single column is used as is."""
    hashes = keys[0].astype(np.uint64, copy=len(keys) > 1)
    for key in keys[1:]:
        hashes *= MIX_MULTIPLIERS[0]
        hashes += key
        hashes *= GOLDEN_RATIO_64
    return hashes


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Split non-negative integer columns into byte planes (byte shuffle) and compress with zstd."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [np.array([len(columns), *widths, *map(len, columns)], "<u4")]
    for column, width in zip(columns, widths, strict=True):
        planes += (
            (column >> 8 * n if n else column).astype(np.uint8) for n in range(width)
        )
    return _COMPRESSOR.compress(b"".join(planes))


def decompress_columns(compressed: bytes | pa.Buffer) -> list[np.ndarray]:
    data = np.frombuffer(_DECOMPRESSOR.decompress(compressed), np.uint8)
    offset = 4 + 8 * int(data[:4].view("<u4")[0])
    columns = []
    for width, length in data[4:offset].view("<u4").reshape(2, -1).T.tolist():
        column = np.zeros(
            (length, np.min_scalar_type(256**width - 1).itemsize), np.uint8
        )
        for plane in range(width):
            column[:, plane] = data[offset : offset + length]
            offset += length
        columns.append(column.view(f"<u{column.shape[1]}").ravel())
    return columns
