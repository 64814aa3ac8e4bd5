from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlens.llm import packing
from postlens.llm.queries import TOKENIZER_FILENAME, resolve_tokenizer_path
from postlens.llm.tokenizing import Encoder
from postlens.session import create_literal_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "the",
    "é",
    "12",
    "!!",
]
FRAGMENTS += ["<|endoftext|>", "<", "石", "\uffff", "ж"]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map(
    "".join
)


@cache
def loaded(name: str = TOKENIZER_FILENAME) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_ids_match_reference_tokenizer(name, texts):
    encoder, tokenizer = loaded(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = packing.best_fit_decreasing(np.array([1, 8, 5, 4]), capacity=10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def reference_best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Ties between equally full bins go to the most recently used."""
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_loads = [
            (sum(sizes[i] for i in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
        ]
        candidates = [
            (load, bin_index)
            for load, bin_index in bin_loads
            if load + sizes[item] <= capacity
        ]
        bins.append([*(bins.pop(max(candidates)[1]) if candidates else []), item])
    return bins


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    bin_ids, offsets = packing.best_fit_decreasing(np.array(sizes, int), capacity=20)
    for bin_items in reference_best_fit(sizes, capacity=20):
        assert bin_ids[bin_items].tolist() == [bin_items[0]] * len(bin_items)
        assert offsets[bin_items].tolist() == [
            0,
            *np.cumsum([sizes[i] for i in bin_items[:-1]]),
        ]


def test_token_ids_bypass_packing_levels_and_do_not_affect_placement(
    spark, monkeypatch
):
    def pack_level_spy(items_df, *args):
        seen_columns.update(items_df.columns)
        return original_pack_level(items_df, *args)

    seen_columns = set()
    original_pack_level = packing._pack_level
    rng = random.Random(8)
    monkeypatch.setattr(packing, "_pack_level", pack_level_spy)
    docs_df = table(
        spark,
        make_documents(generate_text(rng, rng.randint(1, 60)) for _ in range(120)) * 2,
    )
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(), 128, 0, with_ids=True
    )
    with_ids_df, without_ids_df = (
        packing.pack_pieces(df, 128, 100) for df in (pieces_df, pieces_df.drop("ids"))
    )
    assert Counter(with_ids_df.drop("ids").collect()) == Counter(
        without_ids_df.collect()
    )
    assert "length" in seen_columns and "ids" not in seen_columns


def test_sequences_contain_every_token_once_with_low_padding(spark):
    rng, capacity = random.Random(3), 256
    rows = (
        make_documents(generate_text(rng, rng.randint(1, 150)) for _ in range(600))
        + make_edge_case_documents()
    )
    pieces_df = packing.tokenize_and_split(
        table(spark, rows), resolve_tokenizer_path(), capacity, 0, with_ids=True
    )
    packed_df = packing.pack_pieces(pieces_df, capacity, group_items=150)

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*loaded()[1].encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            expected[doc_id, piece_index, start, tuple(ids[start:end])] += 1
    packed_rows = packed_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(row.ids)) for row in packed_rows
        )
        == expected
    )

    ids_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (row.length, row.offset) == (
            len(row.ids),
            len(ids_by_sequence[row.sequence_id]),
        )
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
        ids_by_sequence[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == ids_by_sequence
    assert max(map(len, ids_by_sequence.values())) == capacity
    assert len(ids_by_sequence) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / capacity
    )


def test_packing_terminates_when_no_pieces_fit_together(spark):
    pieces_df = create_literal_df(
        spark, [(n, 0, 0, 6, 0) for n in range(100)], packing.PIECE_SCHEMA
    )
    packed_rows = packing.pack_pieces(pieces_df, capacity=10, group_items=10).collect()
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows) == 100


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_documents(table(spark, []), resolve_tokenizer_path()).collect()
        == []
    )
