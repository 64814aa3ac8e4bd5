"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

The permutation needs no lookup table, so a data loader can map any row to its slot, or any slot to
its row, from just the row count and the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, call_function, col, lit, struct

from postlens.llm.arrays import mix64
from postlens.llm.documents import unwrap_rows, wrap_rows
from postlens.llm.ranges import with_row_number
from postlens.llm.staging import store

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in [0, `size`).

    The network's domain is `size` rounded up to a power of four. Out-of-range outputs are fed back
    in until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encrypt)

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        return self._walk(positions, self._decrypt)

    def _walk(
        self, indices: Sequence[int] | np.ndarray, cipher: Callable
    ) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(*np.divmod(values[pending], self._half))
            values[pending] = left * self._half + right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys:
            left, right = right, left ^ mix64(right ^ key) % self._half
        return left, right

    def _decrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys[::-1]:
            left, right = right ^ mix64(left ^ key) % self._half, left
        return left, right

    @property
    def _half(self) -> np.uint64:
        return np.uint64(2 ** -(-(self.size - 1).bit_length() // 2))

    @property
    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(FEISTEL_ROUNDS, dtype=np.uint64))


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its consecutive, zero-based `slot` within that shard.

    Rows are numbered in `order_by` order, nulls first. Permuted row number p maps to shard
    p mod `n_shards` and slot p div `n_shards`, so shard row counts differ by at most one.
    The result is independent of input partitioning, except that rows tied on `order_by`, such as
    duplicates, may swap positions. Existing `shard` and `slot` columns are overwritten. All other
    columns pass through unchanged, including null, empty and very long values. Empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df = with_row_number(wrap_rows(df, key=struct(*order_by)), ["key"], store)
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return unwrap_rows(
        numbered_df.withColumn("position", permute("row_number")),
        shard=(col("position") % n_shards).cast("int"),
        slot=call_function("div", col("position"), lit(n_shards)),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names sorting in slot order.

    Large shards are split across multiple write tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
