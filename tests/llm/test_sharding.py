from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat_ws, lit

from postlens.llm import queries
from postlens.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_document_rows,
    table,
)


def split_mix(value: int) -> int:
    # Constants from the published SplitMix64 algorithm.
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_shuffle_position(index: int, size: int, seed: int) -> int:
    """Compute one row's shuffled position with integer arithmetic, as a data loader would."""
    half_range = 1
    while half_range * half_range < size:
        half_range *= 2
    while True:
        left, right = divmod(index, half_range)
        for round_index in range(8):
            round_key = split_mix(split_mix(seed % 2**64) + round_index)
            left, right = right, left ^ split_mix(right ^ round_key) % half_range
        index = left * half_range + right
        if index < size:
            return index


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(positions) == [
        reference_shuffle_position(index, size, -3) for index in range(size)
    ]
    assert list(permutation.backward(positions)) == list(indices)


def test_permutation_depends_on_seed_and_supports_large_sizes():
    indices = np.arange(5000)
    first, second = (FeistelPermutation(5000, seed).forward(indices) for seed in (1, 2))
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(2**62 + 1)
    assert list(
        large_permutation.backward(large_permutation.forward([0, 2**62]))
    ) == [0, 2**62]
    with pytest.raises(ValueError, match="Only the numbers"):
        large_permutation.forward([-1])


def test_rows_match_reference_positions_and_are_written_in_slot_order(spark, output):
    rows = make_documents(["same"] * 100) + make_edge_case_documents()
    assigned_df = assign_shards(table(spark, rows), n_shards=7, seed=5)
    assert Counter(collect_document_rows(assigned_df)) == Counter(rows)
    doc_id_by_position = {
        row.slot * 7 + row.shard: row.doc_id for row in assigned_df.collect()
    }
    positions = [
        reference_shuffle_position(index, len(rows), seed=5)
        for index in range(len(rows))
    ]
    sorted_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [doc_id_by_position[position] for position in positions] == sorted_ids

    write_shards(assigned_df, output)
    for shard in range(7):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(range(shard, len(rows), 7))))


def test_sizes_and_checksums_are_computed_from_sharded_text(spark, monkeypatch, output):
    def assign_shards_with_marker(*args):
        return assign_shards(*args).withColumn("text", concat_ws("", "text", lit("!")))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_marker)
    rows = make_documents(["same"] * 30) + make_edge_case_documents()
    table(spark, rows).write.parquet(f"{output}/documents.parquet")
    actual = queries.sharded_documents(spark, output).collect()
    marked_texts = [(row[0], f"{row[1] or ''}!".encode()) for row in rows]
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in actual) == Counter(
        (doc_id, len(text) + queries.ROW_OVERHEAD_BYTES, zlib.crc32(text))
        for doc_id, text in marked_texts
    )
    assert {row.slot * queries.N_SHARDS + row.shard for row in actual} == set(
        range(len(rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 4).collect() == []
