"""Pack documents into training sequences using hierarchical best-fit decreasing.

Documents are split into pieces that fit in a sequence. Groups of bounded size are packed in
parallel, longest item first, each into the fullest sequence that has room. Nearly full sequences
are finalized. The rest become the items of the next level, where they are repacked in fewer groups.

Only lengths are needed for packing. Token ids stay in a materialized table and are joined back once
the placements are known.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from postlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_blocks,
)
from postlens.llm.staging import Store, scratch_tables, get_shuffle_partitions, store
from postlens.llm.tokenizing import shared_encoder
from postlens.session import union_all
from postlens.sources.storage import Storage

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Target number of items per packing group, and of token ids per task in the placement join.
GROUP_ITEMS, TASK_IDS = 20_000, 2**24
# A sequence is finalized once its padding is at most this fraction of the capacity.
FULL_SEQUENCE_TOLERANCE = 0.001
# Stop packing when a level reduces the sequence count by less than this fraction of its input.
MIN_SAVING = 0.001
TOKENIZED_BLOCK_BYTES = 4 * 2**20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Each row has `doc_id`, the `piece`
    index, the `start` and `length` of its tokens in the document, the checksum `ids_crc32` of its
    token ids as little-endian 32-bit integers, and the `ids` themselves if `with_ids` is set. A null
    or empty text yields only the EOS token. Rows with a null or duplicate `doc_id` are processed
    like any other.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Storage(spark).read_text(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=TOKENIZED_BLOCK_BYTES):
            ids, offsets = shared_encoder(tokenizer_broadcast.value).encode(
                block["text"]
            )
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            pieces = _build_piece_batch(
                block["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )
            yield pieces if with_ids else pieces.select(PIECE_COLUMNS)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_items: int = GROUP_ITEMS
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to the output of `tokenize_and_split`.

    Ties in length are broken by id. With more than one group, group assignment depends on the input
    partitioning, so the same files produce the same sequences. Empty input produces empty output.
    """
    with scratch_tables(pieces.sparkSession) as scratch:
        # Use a surrogate key, since any number of pieces can have identical content.
        entries_df = scratch(pieces.withColumn("entry", monotonically_increasing_id()))
        placements_df = _compute_placements(
            entries_df.select("entry", *PIECE_COLUMNS), capacity, group_items, scratch
        )
        if "ids" in pieces.columns:
            placements_df = _join_token_ids(placements_df, entries_df)
        return store(placements_df.select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its placement in a sequence.

    Other columns are dropped. Placements do not depend on `with_ids`. See `tokenize_and_split` and
    `pack_pieces` for edge cases.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, capacity, eos_id, with_ids), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces packed `with_ids` into one row of `ids`, `doc_ids` and `offsets` per sequence."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items with best-fit decreasing and return each item's bin id and offset in the bin.

    A bin's id is the index of the first item placed in it.
    """
    bin_ids = np.empty(len(sizes), int)
    offsets = np.empty(len(sizes), int)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_idx = bisect_left(free_sizes, size)
        if best_fit_idx == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return bin_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    doc_idx = parent_indices(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = sizes[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4")),
        }
    )


def _compute_placements(
    entries_df: DataFrame, capacity: int, group_items: int, scratch: Store
) -> DataFrame:
    """Pack level by level, starting with each piece in its own sequence."""
    items = entries_df.withColumns(
        {
            "sequence_id": col("entry"),
            "offset": lit(0).cast("long"),
            "fill": col("length"),
        }
    )
    n_items, finalized_dfs = items.count(), []
    is_full = col("fill") >= capacity * (1 - FULL_SEQUENCE_TOLERANCE)
    while n_items:
        n_groups = math.ceil(n_items / group_items)
        packed_df = scratch(_pack_level(items, len(finalized_dfs), n_groups, capacity))
        finalized_dfs.append(packed_df.filter(is_full))
        items = packed_df.filter(~is_full)
        first_pieces_df = packed_df.filter(col("offset") == 0)
        n_sequences, n_open = first_pieces_df.agg(
            count("*"), count_if(~is_full)
        ).first()
        if n_groups == 1 or n_sequences > n_items * (1 - MIN_SAVING):
            break
        n_items = n_open
    return union_all([*finalized_dfs, items])


def _join_token_ids(placements_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Shuffle hash join token ids to their placements, scaling partitions with the token count."""
    n_tokens = entries_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(entries_df.sparkSession), math.ceil(n_tokens / TASK_IDS)
    )
    token_ids_df = entries_df.select("entry", "ids").repartition(n_partitions, "entry")
    return token_ids_df.join(
        placements_df.repartition(n_partitions, "entry").hint("shuffle_hash"), "entry"
    )


def _pack_level(
    items: DataFrame, level: int, n_groups: int, capacity: int
) -> DataFrame:
    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        if level > 0:
            return _pack_group(pieces, pieces["sequence_id"].to_numpy(), capacity)
        sorted_pieces = pieces.sort_by([(name, "ascending") for name in PIECE_COLUMNS])
        return _pack_group(
            sorted_pieces, (key[0].as_py() << 32) + np.arange(len(pieces)), capacity
        )

    group = pmod(xxhash64("sequence_id", lit(level)), lit(n_groups)).cast("int")
    # Use one partition per group so that task size does not grow with the corpus.
    partitioned_df = items.withColumn("group", group).repartitionById(n_groups, "group")
    return (
        partitioned_df.groupBy("group")
        .applyInArrow(pack, partitioned_df.schema)
        .drop("group")
    )


def _pack_group(pieces: pa.Table, item_ids: np.ndarray, capacity: int) -> pa.Table:
    """Bin-pack one group's items into sequences, keeping the pieces of each item together."""
    unique_ids, first_piece_idx, item_idx = np.unique(
        item_ids, return_index=True, return_inverse=True
    )
    sizes = pieces["fill"].to_numpy()[first_piece_idx]
    bin_ids, offsets = best_fit_decreasing(sizes, capacity)
    updated_columns = {
        "sequence_id": unique_ids[bin_ids][item_idx],
        "offset": pieces["offset"].to_numpy() + offsets[item_idx],
        "fill": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids][item_idx],
    }
    return pa.table(
        {name: updated_columns.get(name, pieces[name]) for name in pieces.column_names}
    )
