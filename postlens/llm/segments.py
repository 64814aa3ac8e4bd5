"""Score words against a lexicon and find all maximal-scoring segments of a text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.arrays import WordSpans

# A token is a word's lowercased letters and digits plus a trailing space, so the stem "cat" is a
# prefix match while "cat " is an exact match. No string exceeds the last length, so that one
# selects the whole token.
STEM_LENGTHS = (3, 4, 5, 6, 7, 2**31 - 1)

SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "segments": pa.list_(SEGMENT_TYPE)}
)


def dictionary_encode_tokens(words: WordSpans) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct normalized tokens and each word's index into them."""
    offsets = pa.py_buffer(np.append(words.starts, len(words.data)))
    spans = pa.LargeStringArray.from_buffers(
        len(words.starts), offsets, pa.py_buffer(words.data)
    )
    raw_words = spans.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\pL\pM\pN]+", ""
    )
    tokens = pc.binary_join_element_wise(
        normalized.cast(pa.string()), " ", ""
    ).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy()[raw_words.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """Maps a token to the log-odds of its longest matching stem, or else the negative `background`."""

    stems: Mapping[str, float]
    background: float

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and maximal segments (word ranges) as `SCAN_RESULT_TYPE`."""
        words = WordSpans.of(texts)
        tokens, indices = dictionary_encode_tokens(words)
        scores_per_text = np.split(self.log_odds(tokens)[indices], words.offsets[1:-1])
        return pa.array(
            [(len(scores), maximal_segments(scores)) for scores in scores_per_text],
            SCAN_RESULT_TYPE,
        )

    def log_odds(self, tokens: pa.Array) -> np.ndarray:
        known_stems = pa.array(list(self.stems), pa.string())
        stem_indices = pa.scalar(-1, pa.int32())
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(tokens, 0, length)
            stem_indices = pc.coalesce(pc.index_in(prefixes, known_stems), stem_indices)
        return np.array([*self.stems.values(), self.background])[
            stem_indices.to_numpy()
        ]


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment with a lower `total_before`, or -1 if there is none.
    lower: int


def maximal_segments(
    scores: Iterable[float] | np.ndarray,
) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal-scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and
    right. Ties go to the shorter segment. Runs in linear time (Ruzzo and Tompa, 1999).
    """
    scores = np.asarray(scores, float)
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    segments: list[_Segment] = []
    for i in positive_indices.tolist():
        start = i
        total_before = prefix_sums[i]
        total_after = prefix_sums[i + 1]
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].total_before >= total_before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].total_after >= total_after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower = to_merge.lower
        segments.append(_Segment(start, i + 1, total_before, total_after, lower))
    return [
        (seg.start, seg.end, float(seg.total_after - seg.total_before))
        for seg in segments
    ]
