"""Tests comparing tiled run detection with a brute-force search over every period and word offset."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import periodic_runs
from postlens.llm.period_tiles import (
    RepeatThresholds,
    split_into_tiles,
    find_runs_in_tiles,
    z_functions,
)
from postlens.llm.periodic_runs import collapse_runs, with_periodic_runs
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    collect_document_rows,
    generate_text,
    table,
    words,
)
from tests.llm.plain_runs import (
    remove_repeated_words,
    find_periodic_spans,
    reference_runs,
)

LOOPS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 9)), max_size=6
)
SEQUENCES = LOOPS.map(
    lambda repeats: [word for pattern, count in repeats for word in pattern * count]
    + [0]
)
RULES = st.builds(RepeatThresholds, st.integers(1, 12), st.integers(2, 5))


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randrange(1, 4))
    pattern = generate_nested_repeats(rng, depth - 1)
    repeated = (pattern * 7)[: rng.randrange(2 * len(pattern), 7 * len(pattern))]
    return (
        generate_nested_repeats(rng, 0)
        + repeated
        + generate_nested_repeats(rng, depth - 1)
    )


def runs_of(row) -> list[tuple]:
    return [tuple(run) for run in row["runs"]]


@settings(max_examples=300, deadline=None)
@given(SEQUENCES)
def test_z_functions_match_brute_force(sequence):
    starts = np.arange(len(sequence))
    actual = z_functions(np.array(sequence), starts, len(sequence) - starts, 20)
    expected = set()
    for start in starts:
        for shift in range(1, 20):
            matches = [
                a == b for a, b in zip(sequence[start:], sequence[start + shift :])
            ]
            expected.add((start, shift, [*matches, False].index(False)))
    assert set(zip(*actual)) == {entry for entry in expected if entry[2]}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=3),
    st.sampled_from([1, 2, 4, 8, 16]),
    RULES,
)
def test_runs_are_detected_independently_per_tile(tiles, octave, thresholds):
    tile_offsets = np.cumsum([0, *map(len, tiles)])
    expected = [
        (tile_index, period, start, start + length)
        for tile_index, tile in enumerate(tiles)
        for start, length, period in find_periodic_spans(
            tile, thresholds.min_words, thresholds.min_repeats
        )
        if octave <= period < 2 * octave
    ]
    actual = find_runs_in_tiles(np.concatenate(tiles), tile_offsets, octave, thresholds)
    assert sorted(zip(*actual)) == sorted(expected)


def test_tile_size_scales_with_octave_and_overlap_is_bounded():
    lengths_by_octave = {}
    for tiles in split_into_tiles(
        pa.array(["w " * 100_000]), RepeatThresholds(), 1000, batch_words=5000
    ):
        lengths_by_octave.setdefault(tiles.octave, []).extend(
            len(tile_bytes) // 4 for tile_bytes in tiles.words.to_pylist()
        )
    assert list(lengths_by_octave) == [2**power for power in range(15)]
    for octave, lengths in lengths_by_octave.items():
        assert max(lengths) <= 1000 + 32 * octave
        assert sum(lengths) <= 100_000 * 4 / 3


@pytest.mark.parametrize(
    "rule", [RepeatThresholds(), RepeatThresholds(3, 2)], ids=["default", "squares"]
)
def test_merges_runs_across_tiles_and_tasks(spark, monkeypatch, rule):
    monkeypatch.setattr(periodic_runs, "SPREAD_BYTES", 300)
    rng = random.Random(6)
    previous, fibonacci = ["b"], ["a"]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randrange(4))) for _ in range(150)
    ]
    texts += [
        " ".join(fibonacci),
        "x " * 999,
        "a b " * 40 + "c b " * 40,
        "a " * 50 + "b " * 50,
    ]
    rows = collapse_runs(table(spark, make_documents(texts)), rule, stride=1).collect()
    assert len(rows) == len(texts)
    for row in rows:
        original_words = words(texts[row["doc_id"]])
        assert runs_of(row) == reference_runs(
            original_words, rule.min_words, rule.min_repeats
        )
        assert words(row["text"]) == remove_repeated_words(original_words, runs_of(row))


def test_detects_very_long_periods_and_runs_in_full(spark):
    pattern = generate_text(random.Random(7), 30_011, 10**6)
    texts = ["begin " + f"{pattern} " * 4 + "end", "la " * 300_000, f"{pattern} " * 3]
    rows = sorted(collapse_runs(table(spark, make_documents(texts))).collect())
    assert list(map(runs_of, rows)) == [
        [(1, 4 * 30_011, 30_011)],
        [(0, 300_000, 1)],
        [],
    ]
    assert [row["text"] for row in rows] == [f"begin {pattern} end", "la ", texts[2]]


def test_preserves_edge_case_rows_and_removes_only_repeats(spark):
    repetitive_text = " Buy\tnow! é é" + "\n石 x" * 4 + "\n\nBye "
    collapsed_text = " Buy\tnow! é é\n石 x\n\nBye "
    doc_ids = [9005, None, 1, 1]
    docs = make_edge_case_documents() + [
        make_document(doc_id, repetitive_text) for doc_id in doc_ids
    ]
    input_df = table(spark, docs).selectExpr(
        "*", "'old' AS runs", "1 AS start", "2 AS period"
    )
    result_df = collapse_runs(input_df)
    assert result_df.columns == input_df.columns
    collapsed_rows = [
        (doc_id, collapsed_text, "en", "web", len(repetitive_text))
        for doc_id in doc_ids
    ]
    assert Counter(collect_document_rows(result_df)) == Counter(
        make_edge_case_documents() + collapsed_rows
    )
    for row in result_df.collect():
        assert runs_of(row) == ([(3, 8, 2)] if row["text"] == collapsed_text else [])
        assert (row["start"], row["period"]) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(table(spark, [])).isEmpty()
    assert "runs" in with_periodic_runs(table(spark, [])).columns
