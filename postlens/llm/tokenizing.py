"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from postlens.llm.arrays import to_utf8_buffer

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that byte-level vocabularies map to themselves. The rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# From this lead byte on (past Cyrillic), the libraries may disagree on which characters are letters.
FIRST_UNSTABLE_LEAD_BYTE = 0xD4
MAX_PLAIN_BYTES = 1000

_SEPARATOR = "\uffff"
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Batch encoder that exactly matches a `tokenizers` definition, without adding special tokens.

    Byte-level BPE never merges across the space before a word, so texts are split there and only
    distinct spans are encoded. Plain spans (short, with no unstable or special-token lead bytes) go
    through `tiktoken`, which applies the same merges several times faster. Other tokenizer types
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._merger = _merger(config["model"]) if _is_byte_level_bpe(config) else None
        special_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._is_unusual = np.arange(256) >= FIRST_UNSTABLE_LEAD_BYTE
        self._is_unusual[special_lead_bytes] = True
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[[*UNICODE_SPACE_LEAD_BYTES, *special_lead_bytes]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._merger is None:
            ids = self._tokenized(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(spans.dictionary).take(spans.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(span_offsets, text_offsets)],
        )

    def _ids_of(self, spans: pa.Array) -> pa.LargeListArray:
        data, offsets = to_utf8_buffer(spans)
        is_plain = np.diff(offsets) <= MAX_PLAIN_BYTES
        is_plain[
            np.searchsorted(offsets, np.flatnonzero(self._is_unusual[data]), "right")
            - 1
        ] = 0
        id_arrays = [
            self._tokenized(spans.filter(~is_plain)),
            self._merged(spans.filter(is_plain)),
        ]
        indices = (
            np.where(
                is_plain, len(id_arrays[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(id_arrays).take(indices)

    def _tokenized(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.tolist()],
            _TOKEN_IDS_TYPE,
        )

    def _merged(self, spans: pa.Array) -> pa.LargeListArray:
        joined = to_utf8_buffer(spans, _SEPARATOR.encode())[0].tobytes().decode()
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        separator_indices = np.flatnonzero(ids == self._merger.max_token_value)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separator_indices))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, since loading one takes longer than a small task."""
    return Encoder(definition)


def _is_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer only splits on `SPLIT_PATTERN` and merges in token id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model.get("type", "BPE") != "BPE" or any(map(model.get, unsupported_options)):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
    )


def _merger(model: dict) -> tiktoken.Encoding:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
    tokens = (*map(chr, (*PRINTABLE_BYTES, *codepoint_to_byte)), *merged_tokens)
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
