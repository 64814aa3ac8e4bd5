"""Vectorized byte-level pre-tokenization: find the word boundaries in a block of bytes.

A word is a run of letters, numbers, whitespace or other characters. The last whitespace character
before a word is split from its run, and is prepended to that word if it is a plain space. An
apostrophe at the start of a word forms one word with a following English contraction suffix (see
`CONTRACTION_SUFFIXES`).
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from postlens.llm.arrays import run_starts

CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, NUMBER, OTHER, SPACE = range(4)

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def word_boundary_mask(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries over the byte offsets of UTF-8 `data`, including its end.

    `is_text_boundary` marks the offsets at which a text starts or ends.
    """
    classes = _char_classes(data)
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    after_space = (
        np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    is_start[after_space] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _char_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = np.array(
        [_classify_code_point(code) for code in range(0x80)], np.uint8
    ).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        sorted_codes = np.sort(codes)
        distinct_codes = sorted_codes[run_starts(sorted_codes)]
        class_by_code = np.zeros(distinct_codes[-1] + 1, np.uint8)
        class_by_code[distinct_codes] = [
            _classify_code_point(code) for code in distinct_codes.tolist()
        ]
        classes[non_ascii] = class_by_code[codes][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
    return classes


@cache
def _classify_code_point(code: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(example + chr(code))) == 1:
            return char_class
    return SPACE
