"""Leftmost-longest text replacement from a lookup table of any size.

A table small enough to inline in the query plan is compiled to one regex; a larger one is joined.
A match always lies within a segment, a run of characters used by the table, and there are few
distinct segments. Each is rewritten once, by looking up its candidate substrings, and the result is
substituted back into the texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from postlens.functions.arrays import bind_once, explode_computed, scan
from postlens.functions.patterns import (
    Variants,
    build_char_class,
    build_prefix_lookahead,
    build_trie_regex,
)
from postlens.functions.text import replace_matches
from postlens.operators.lookup import TokenLookup, ColumnTransform, unchanged
from postlens.session import checkpoint


class RewriteResult(NamedTuple):
    text: Column
    n_replaced: Column


@dataclass(frozen=True)
class TextRewriter:
    """Replaces each key of `table` found in a text with `replacement` applied to its value.

    Each character of a key also matches its `variants`, and `key` normalizes a match back to the
    lookup key. If `word` is set to a character class, a match must not be directly preceded or
    followed by a character in that class.
    """

    table: TokenLookup
    replacement: ColumnTransform = unchanged
    variants: Variants = str
    key: ColumnTransform = unchanged
    word: str | None = None

    def apply(
        self, df: DataFrame, texts: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, RewriteResult]]:
        """Rewrite `texts` and return the DataFrame to select from along with the result columns.

        The DataFrame may gain a column for each name in `texts`, which the caller should overwrite.
        """
        if self.table.is_inline:
            return df, {name: self._by_pattern(text) for name, text in texts.items()}
        results = {
            name: RewriteResult(col(name)["text"], col(name)["count"]) for name in texts
        }
        return self._by_join(df, texts), results

    @cached_property
    def _pattern(self) -> str:
        keys = self.table.keys()
        lookbehind, lookahead = (
            (f"(?<!{self.word})", f"(?!{self.word})") if self.word else ("", "")
        )
        return (
            build_prefix_lookahead(keys, self.variants)
            + lookbehind
            + build_trie_regex(keys, self.variants)
            + lookahead
        )

    def _by_pattern(self, text: Column) -> RewriteResult:
        def replace(match: Column) -> Column:
            return self.replacement(self.table.get(self.key(match)))

        n_matches = regexp_count(text, lit(self._pattern))
        return RewriteResult(replace_matches(text, self._pattern, replace), n_matches)

    @cached_property
    def _shape(self) -> tuple[str, list[int]]:
        """The class of all matchable characters, and the distinct key lengths in atoms, descending."""
        key_char = explode(_extract_matches(col("key"), ".")).alias("character")
        key_stats_df = self.table.table.select(
            key_char, size(self._atoms(col("key"))).alias("length")
        )
        characters, lengths = key_stats_df.agg(
            *map(collect_set, key_stats_df.columns)
        ).first()
        return build_char_class("".join(map(self.variants, characters))), sorted(
            lengths, reverse=True
        )

    def _atoms(self, text: Column) -> Column:
        """Split `text` into atoms: the words and single characters that a match cannot subdivide."""
        return _extract_matches(text, f"{self.word}+|." if self.word else ".")

    def _by_join(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        char_class = self._shape[0] + (self.word or "")
        all_segments = flatten(
            array(
                *(_extract_matches(text, f"[{char_class}]+") for text in texts.values())
            )
        )
        matched_df = self.table.apply(
            explode_computed(df, all_segments, "stretch", keep=[]).distinct(),
            {"matches": col("stretch")},
            split=lambda segment: bind_once(self._atoms(segment), self._candidates),
            key=lambda candidate: candidate["key"],
            each=lambda candidate, value: candidate.withField(
                "text", self.replacement(value)
            ),
            combine=lambda _, candidates: F.filter(
                candidates, lambda x: x["text"].isNotNull()
            ),
        )
        segment = col("stretch")
        matches = col("matches")
        rewritten = bind_once(
            self._atoms(segment), lambda atoms: _apply_replacements(atoms, matches)
        )
        rewrites_df = (
            checkpoint(matched_df).filter(size(matches) > 0).select(segment, rewritten)
        )

        def rewrite_or_keep(original: Column, rewrite: Column) -> Column:
            return coalesce(rewrite, _result_struct(original, lit(0)))

        def concat_results(results: Column) -> Column:
            count = aggregate(results["count"], lit(0), lambda acc, x: acc + x)
            return _result_struct(array_join(results["text"], ""), count)

        return TokenLookup(rewrites_df.toDF("key", "value"), may_be_long=True).apply(
            df,
            texts,
            split=lambda text: _extract_matches(
                text, f"[{char_class}]+|[^{char_class}]+"
            ),
            each=rewrite_or_keep,
            combine=lambda _, results: bind_once(results, concat_results),
        )

    def _candidates(self, atoms: Column) -> Column:
        """Return the spans of `atoms` that could match a key, ordered by `start`, then longest first."""
        alphabet, lengths = self._shape

        def build_candidate(start: Column, end: Column) -> Column:
            is_valid_span = end <= size(atoms)
            if self.word:
                adjacent_atoms = concat_ws("", get(atoms, start - 1), get(atoms, end))
                is_valid_span &= ~adjacent_atoms.rlike(self.word)

            def span_if_in_alphabet(text: Column) -> Column:
                span = struct(
                    start.alias("start"), end.alias("end"), self.key(text).alias("key")
                )
                return when(~text.rlike(f"[^{alphabet}]"), span)

            return when(
                is_valid_span,
                bind_once(_join_slice(atoms, start, end), span_if_in_alphabet),
            )

        def candidates_at(_: Column, start: Column) -> Column:
            return transform(
                lit(lengths), lambda length: build_candidate(start, start + length)
            )

        return array_compact(flatten(transform(atoms, candidates_at)))


def _apply_replacements(atoms: Column, matches: Column) -> Column:
    """Substitute each match's `text` into `atoms`, skipping matches that overlap an applied one."""

    def advance_cursor(cursor: Column, index: Column) -> Column:
        return when(matches[index]["start"] >= cursor, matches[index]["end"]).otherwise(
            cursor
        )

    def drop_overlaps(cursors: Column) -> Column:
        return F.filter(
            matches, lambda match, i: match["start"] >= zeroifnull(get(cursors, i - 1))
        )

    def splice(selected: Column) -> Column:
        def text_before(index: Column, end: Column) -> Column:
            return _join_slice(atoms, zeroifnull(get(selected, index - 1)["end"]), end)

        parts = transform(
            selected,
            lambda match, i: concat(text_before(i, match["start"]), match["text"]),
        )
        suffix = text_before(size(selected), size(atoms))
        return _result_struct(concat(array_join(parts, ""), suffix), size(selected))

    return bind_once(
        bind_once(scan(size(matches), lit(0), advance_cursor), drop_overlaps), splice
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 0)


def _join_slice(atoms: Column, start: Column, end: Column) -> Column:
    # Index each element because `slice` would copy the whole array inside a lambda.
    sliced = transform(sequence(start, end - 1), lambda i: atoms[i])
    return when(start < end, array_join(sliced, "")).otherwise("")


def _result_struct(text: Column, count: Column) -> Column:
    return struct(text.alias("text"), count.alias("count"))
