"""Multi-hop shuffle of count tables between blocks and shards, avoiding one part per pair.

A part is a `PARTS_SCHEMA` row holding one `block`'s entries for one `shard` of a table. The number
of blocks and of shards both grow with the corpus, so above `FAN_OUT` shards a block splits its
count table into coarse hash ranges instead. A relay merges one range from several blocks and splits
it into finer ranges, until the ranges match the shards. Each hop shuffles the entries once, and two
hops support 65,536 shards.

Lookup responses follow the same route in reverse. A relay deduplicates the requested hashes,
forwards them under its own id, and then serves its blocks as a shard would.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from postlens.llm.staging import Store
from postlens.llm.tallies import CountTable

FAN_OUT = 256
PARTS_SCHEMA = "table string, order long, shard long, block long, data binary"
SHARD_KEYS = ["table", "order", "shard"]
# Table name of the single part that each requesting block sends and gets back unchanged.
PASSTHROUGH_TABLE = "carried"
_RELAY_KEYS = ["table", "order", "relay"]


def range_counts_per_hop(n_shards: int) -> list[int]:
    """Return the number of hash ranges at each hop. The last hop has one range per shard."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_shards)
    return [math.ceil(n_shards ** (hop / n_hops)) for hop in range(1, n_hops)] + [
        n_shards
    ]


def cut(
    table: str, order: int, count_table: CountTable, n_ranges: int
) -> Iterator[tuple]:
    """Split a sorted count table into parts, each keyed by its hash range index."""
    return ((table, order, shard, data) for shard, data in count_table.parts(n_ranges))


def parts_to_table(parts: Iterable[tuple], block: int = 0) -> pa.Table:
    rows = [
        dict(zip([*SHARD_KEYS, "data"], part, strict=True), block=block)
        for part in parts
    ]
    int_fields = dict.fromkeys(["order", "shard", "block"], pa.int64())
    schema = pa.schema({"table": pa.string(), **int_fields, "data": pa.binary()})
    return pa.Table.from_pylist(rows, schema)


def route_to_shards(parts: DataFrame, n_shards: int) -> DataFrame:
    """Route first-hop parts to their final shards. Entries with equal keys may be summed."""
    for n_ranges, n_next_ranges in pairwise(range_counts_per_hop(n_shards)):
        parts = _forward_parts(_assign_relays(parts, n_ranges, n_shards), n_next_ranges)
    return parts


def lookup_in_shards(
    requests: DataFrame, shards: DataFrame, n_shards: int, store_temp: Store
) -> DataFrame:
    """Look up first-hop parts of hashes in `shards` and return the matches per requesting `block`."""
    range_counts = range_counts_per_hop(n_shards)
    if len(range_counts) == 1:
        return _serve_requests(requests, shards, SHARD_KEYS)

    requests = store_temp(requests)
    is_passthrough = col("table") == PASSTHROUGH_TABLE
    passthrough = requests.filter(is_passthrough)
    lookups = requests.filter(~is_passthrough)
    n_blocks = passthrough.count()
    requests_by_hop = []
    for n_ranges, n_next_ranges in pairwise(range_counts):
        requests_by_hop.append(_assign_relays(lookups, n_ranges, n_blocks))
        lookups = store_temp(_forward_parts(requests_by_hop[-1], n_next_ranges))
    responses = _serve_requests(lookups, shards, SHARD_KEYS)
    for hop_requests in reversed(requests_by_hop):
        responses = _serve_requests(
            hop_requests, responses.withColumn("relay", col("block")), _RELAY_KEYS
        )
    return responses.union(passthrough)


def _assign_relays(parts: DataFrame, n_ranges: int, n_relays: int) -> DataFrame:
    """Divide about `n_relays` relays among the ranges and hash each range's blocks to its relays."""
    relays_per_range = max(1, math.ceil(n_relays / n_ranges))
    salt = pmod(xxhash64("block"), lit(relays_per_range))
    return parts.withColumn("relay", col("shard") * relays_per_range + salt)


def _forward_parts(parts: DataFrame, n_next_ranges: int) -> DataFrame:
    def merge_and_split(group: pa.Table) -> pa.Table:
        table, order, relay = (group[name][0].as_py() for name in _RELAY_KEYS)
        merged = CountTable.gathered(group["data"]).added_up()
        return parts_to_table(cut(table, order, merged, n_next_ranges), relay)

    return parts.groupBy(_RELAY_KEYS).applyInArrow(merge_and_split, PARTS_SCHEMA)


def _serve_requests(
    requests: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    def lookup_entries(request_group: pa.Table, parts: pa.Table) -> pa.Table:
        request_group = request_group.select([*SHARD_KEYS, "block", "data"])
        if (
            not len(request_group)
            or request_group["table"][0].as_py() == PASSTHROUGH_TABLE
        ):
            return request_group
        entries = (
            CountTable.gathered(parts.sort_by("shard")["data"]) if len(parts) else None
        )
        if entries is None or not len(entries.hashes):
            return request_group.slice(0, 0)
        matches = [
            entries.among(CountTable.gathered([request]).hashes)
            for request in request_group["data"]
        ]
        data = pa.array([count_table.packed() for count_table in matches], pa.binary())
        return request_group.drop_columns("data").append_column("data", data)

    return (
        requests.groupBy(keys)
        .cogroup(lookup_df.groupBy(keys))
        .applyInArrow(lookup_entries, PARTS_SCHEMA)
    )
