from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import relays
from postlens.llm.staging import scratch_tables
from postlens.llm.tallies import CountTable

HASHES = np.random.default_rng(5).integers(2**64, size=600, dtype=np.uint64)


def sample_block_hashes(block: int) -> np.ndarray:
    return np.unique(np.random.default_rng(block).choice(HASHES, 200))


def decode_hash_counts(data: bytes) -> dict[int, int]:
    count_table = CountTable.gathered([pa.scalar(bytes(data))])
    return dict(
        zip(count_table.hashes.tolist(), count_table.amounts[0].tolist(), strict=True)
    )


@pytest.mark.parametrize("n_shards", [1, 34, 256, 257, 3400, 34_000, 65_537, 5_000_000])
def test_fan_out_stays_bounded_as_shard_count_grows(n_shards):
    range_counts = relays.range_counts_per_hop(n_shards)
    assert range_counts[-1] == n_shards and len(range_counts) <= 3
    assert all(
        finer / coarser <= relays.FAN_OUT
        for coarser, finer in pairwise([1, *range_counts])
    )


def test_routes_counts_to_shards_with_bounded_part_count(spark, monkeypatch):
    monkeypatch.setattr(relays, "FAN_OUT", 4)
    n_shards = 50
    input_tables = []
    expected = Counter()
    for block in range(100):
        hashes = sample_block_hashes(block)
        count_table = CountTable([hashes], [np.full(len(hashes), block + 1)])
        parts = relays.cut(
            "counts", 1, count_table, relays.range_counts_per_hop(n_shards)[0]
        )
        input_tables.append(relays.parts_to_table(parts, block))
        expected.update(dict.fromkeys(hashes.tolist(), block + 1))

    routed_parts = relays.route_to_shards(
        spark.createDataFrame(pa.concat_tables(input_tables)), n_shards
    ).collect()
    actual = Counter()
    for part in routed_parts:
        assert {key * n_shards >> 64 for key in decode_hash_counts(part.data)} == {
            part.shard
        }
        actual.update(decode_hash_counts(part.data))
    assert actual == expected
    assert max(Counter(part.block for part in routed_parts).values()) <= 5
    assert max(Counter(part.shard for part in routed_parts).values()) <= 8


@pytest.mark.parametrize(("n_blocks", "n_known"), [(30, 300), (30, 2), (0, 300)])
def test_lookup_returns_only_requested_entries_per_block(
    spark, monkeypatch, n_blocks, n_known
):
    monkeypatch.setattr(relays, "FAN_OUT", 4)
    n_shards = 50
    known_hashes = np.sort(HASHES[:n_known])
    shard_table = relays.parts_to_table(
        relays.cut(
            "counts", 1, CountTable([known_hashes], [known_hashes % 97]), n_shards
        )
    )
    request_tables = [relays.parts_to_table([])]
    expected = {}
    for block in range(n_blocks):
        requested = CountTable([sample_block_hashes(block)])
        parts = relays.cut(
            "counts", 1, requested, relays.range_counts_per_hop(n_shards)[0]
        )
        request_tables.append(
            relays.parts_to_table(
                [(relays.PASSTHROUGH_TABLE, 0, block, b"own"), *parts], block
            )
        )
        expected[block] = {
            key: key % 97
            for key in np.intersect1d(requested.hashes, known_hashes).tolist()
        }

    requests_df, shards_df = map(
        spark.createDataFrame, (pa.concat_tables(request_tables), shard_table)
    )
    with scratch_tables(spark) as scratch:
        responses = relays.lookup_in_shards(
            requests_df, shards_df, n_shards, scratch
        ).collect()
    actual, passthrough_parts = defaultdict(dict), []
    for part in responses:
        if part.table == relays.PASSTHROUGH_TABLE:
            passthrough_parts.append((part.block, part.data))
        else:
            actual[part.block] |= decode_hash_counts(part.data)
    assert {block: actual[block] for block in range(n_blocks)} == expected
    assert sorted(passthrough_parts) == [(block, b"own") for block in range(n_blocks)]
