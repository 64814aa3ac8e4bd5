"""Vectorized byte-pair encoding (BPE), applied in merge rounds over a flat array of symbols."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_utf8_buffer,
)
from postlens.llm.byte_words import word_boundary_mask
from postlens.llm.tokenizing import PRINTABLE_BYTES


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair `keys`, their `ranks`, and the `merged` token id for each rank.

    The last key is a sentinel larger than all others. Its rank, `len(merged)`, means no merge.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> MergeTable:
        """Build the table from merges listed in rank order."""
        keys = np.append(_pair_key(left, right), np.iinfo(np.int64).max)
        rank_by_token = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        rank_by_token[merged] = ranks = np.arange(len(merged))
        # This ordering lets a round merge every occurrence of a pair before picking the next best.
        if np.any(np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks):
            raise ValueError("Every merge must come after those that make its parts")
        if len(np.unique(keys)) < len(keys):
            raise ValueError("No merge may be listed twice")
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32), merged.astype(np.int32))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lookup_keys = _pair_key(left, right)
        idx = np.searchsorted(self.keys, lookup_keys)
        return np.where(self.keys[idx] == lookup_keys, self.ranks[idx], self.ranks[-1])

    def apply(
        self, symbols: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within the words marked by `is_start`. Return the token ids and start offsets.

        In each round, every word merges all occurrences of its lowest-ranked pair. Only pairs
        adjacent to a merge are looked up again, and finished words are dropped from the array.
        """
        no_merge = self.ranks[-1]
        token_ids = np.full(len(symbols), -1, np.int32)
        positions, word_ids = np.arange(len(symbols)), np.cumsum(
            is_start, dtype=np.int32
        )
        ranks, stale = np.full(len(symbols), no_merge), positions
        symbols = symbols.copy()
        while len(symbols):
            ranks[stale] = no_merge
            stale = stale[stale < len(symbols) - 1]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self.rank_of(symbols[stale], symbols[stale + 1])

            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != no_merge
            token_ids[positions[~is_active]] = symbols[~is_active]

            merge_idx = _drop_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols, ranks, positions, word_ids = (
                arr.take(active_idx) for arr in (symbols, ranks, positions, word_ids)
            )
            stale = np.flatnonzero(is_stale.take(active_idx))
        token_starts = np.flatnonzero(token_ids >= 0)
        return token_ids[token_starts], token_starts


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE model. `spellings` maps token ids to bytes and ends with an empty entry.

    `may_join[a, b]` is true if any token contains byte a immediately followed by byte b.
    """

    merges: MergeTable
    byte_ids: np.ndarray
    spellings: pa.LargeBinaryArray
    may_join: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> ByteVocabulary:
        """Parse a `tokenizers` JSON definition, rejecting anything but plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        raw_merges = config["model"]["merges"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        ]
        triples = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )

        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        regular_ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token.encode() not in special_ids
        }
        if any(bytes([byte]) not in regular_ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 bytes")
        id_to_token = {
            token_id: token for token, token_id in (regular_ids | special_ids).items()
        }
        token_bytes = pa.array(
            [id_to_token.get(n, b"") for n in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        byte_ids = np.array(
            [regular_ids[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = MergeTable.of(*triples.reshape(-1, 3).T)
        return cls(
            merges,
            byte_ids,
            token_bytes,
            _build_byte_adjacency(token_bytes),
            special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words are deduplicated across the batch before merging."""
        data, text_offsets = to_utf8_buffer(texts)
        special_starts, special_ends, special_ids = self._special_tokens(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate((text_offsets, special_starts, special_ends))] = True
        is_start = word_boundary_mask(data, is_boundary)
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(is_start)

        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        ).dictionary_encode()
        word_idx = words.indices.to_numpy().copy()
        word_idx[np.searchsorted(word_offsets, special_starts)] = len(
            words.dictionary
        ) + np.arange(len(special_starts))
        special_lists = pa.ListArray.from_arrays(
            np.arange(len(special_starts) + 1), special_ids.astype(np.int32)
        )
        ids = pa.concat_arrays([self._merged(words.dictionary), special_lists]).take(
            word_idx
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        safe_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = to_utf8_buffer(self.spellings.take(safe_ids))
        text_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        raw_texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(id_lists),
            [None, pa.py_buffer(text_offsets), pa.py_buffer(data)],
        )
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [raw.decode(errors="replace") for raw in raw_texts.to_pylist()]
            )

    def _merged(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        # Merges cannot cross a byte pair that occurs in no token. Splitting there reduces the
        # number of rounds needed for long words.
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.may_join[data[:-1], data[1:]]
        is_start[offsets[:-1]] = True
        ids, token_starts = self.merges.apply(self.byte_ids.take(data), is_start)
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)

    def _special_tokens(self, texts: pa.Array) -> np.ndarray:
        """Return the start offset, end offset and id of each special token, by longest match."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = b"|".join(map(re.escape, longest_first)) or b"(?!)"
        # 0xFF never occurs in UTF-8, so this separator prevents matches from spanning two texts.
        data, offsets = to_utf8_buffer(texts, b"\xff")
        matches = re.finditer(pattern, data.tobytes())
        spans = [(*match.span(), self.special_ids[match[0]]) for match in matches]
        columns = np.array(spans, np.int64).reshape(-1, 3).T
        columns[:2] -= np.searchsorted(offsets, columns[0], "right") - 1
        return columns


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions, such as in "aaaa"."""
    idx = np.arange(len(positions))
    starts = run_starts(positions - idx)
    idx_in_run = idx - np.repeat(starts, np.diff(starts, append=len(positions)))
    return positions[idx_in_run % 2 == 0]


def _build_byte_adjacency(token_bytes: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(token_bytes)
    pair_starts = np.flatnonzero(np.diff(parent_indices(np.diff(offsets))) == 0)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[pair_starts], data[pair_starts + 1]] = True
    return adjacency


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
