"""Named and numeric entity extraction.

An entity array holds structs of `entity`, `entity_label`, `start_char` and `end_char`. Offsets are
zero-based, measured in code points and end-exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from postlens.functions.arrays import bind_once, cumulative_sums

_NUMBER = "[0-9]++(?:[.,][0-9]++)*+"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMERIC_ENTITY = rf"(?=[$0123456789])(?:{_DATE}|\${_NUMBER}|{_NUMBER}%?)"


def phrase_candidates(words: Column, lengths: Column) -> Column:
    """Return candidate named-entity spans as an unlabelled entity array. Spans may overlap.

    `lengths` has one element per token: null, or the lengths of the known phrases that begin
    with that token, longest first. `words` must be bound; see `arrays.bind_once`.
    """

    def build_spans(phrase_lengths: Column, index: Column) -> Column:
        return transform(
            phrase_lengths,
            lambda n_tokens: _span_struct(index, index + n_tokens, lit("")),
        )

    return _locate(words, flatten(array_compact(transform(lengths, build_spans))))


def select_leftmost_longest(candidates: Column) -> Column:
    """Keep the labelled `phrase_candidates` that do not start inside an earlier match."""

    def update_selection(state: Column, entity: Column) -> Column:
        is_disjoint = entity["start_char"] >= state["free"]
        return struct(
            when(is_disjoint, entity["end_char"])
            .otherwise(state["free"])
            .alias("free"),
            concat(state["taken"], when(is_disjoint, "y").otherwise("n")).alias(
                "taken"
            ),
        )

    def remove_overlaps(entities: Column) -> Column:
        def filter_selected(state: Column) -> Column:
            return F.filter(
                entities, lambda _, i: substring(state["taken"], i + 1, 1) == "y"
            )

        selected = aggregate(
            entities,
            expr("struct(0 AS free, '' AS taken)"),
            update_selection,
            filter_selected,
        )
        return when(size(entities) > 1, selected).otherwise(entities)

    return bind_once(
        F.filter(candidates, lambda candidate: candidate["entity_label"].isNotNull()),
        remove_overlaps,
    )


def extract_tagged_entities(tokens: Column, tags: Column) -> Column:
    """Build the entity array of a cleaned text from per-token BIO tags (e.g. B-ORG, I-ORG, O)."""

    def decode_spans(bio_tags: Column) -> Column:
        def get_label(index: Column) -> Column:
            return substr(coalesce(get(bio_tags, index), lit("O")), lit(len("B-") + 1))

        def mark_boundary(tag: Column, index: Column) -> Column:
            prev_label = get_label(index - 1)
            is_continuation = tag == when(prev_label == "", "O").otherwise(
                concat(lit("I-"), prev_label)
            )
            # Fast path: most tokens are outside any entity, so skip parsing a label from the tag.
            stays_outside = (tag == "O") & (get(bio_tags, index - 1) == "O")
            return when(stays_outside | is_continuation, -1).otherwise(index)

        def build_spans(boundaries: Column) -> Column:
            def build_span(start: Column, span_index: Column) -> Column:
                end = coalesce(get(boundaries, span_index + 1), size(bio_tags))
                return _span_struct(start, end, get_label(start))

            return F.filter(
                transform(boundaries, build_span), lambda span: span["label"] != ""
            )

        return bind_once(
            array_remove(transform(bio_tags, mark_boundary), -1), build_spans
        )

    return bind_once(
        tokens, lambda words: _locate(words, bind_once(tags, decode_spans))
    )


def extract_numeric_entities(raw_text: Column) -> Column:
    """Extract dates, money amounts, percentages and numbers from raw text as an entity array."""

    def build_entity(match: Column, end: Column) -> Column:
        label = (
            when(match.contains("-"), "DATE")
            .when(match.startswith("$"), "MONEY")
            .when(match.endswith("%"), "PERCENT")
            .otherwise("CARDINAL")
        )
        return _entity_struct(match, label, end - length(match))

    def resolve_offsets(matches: Column) -> Column:
        gaps = split(raw_text, _NUMERIC_ENTITY)
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, cumulative_sums(array_compact(offset_deltas)), build_entity
        )

    return bind_once(
        regexp_extract_all(raw_text, lit(_NUMERIC_ENTITY), 0), resolve_offsets
    )


def _span_struct(start: Column, end: Column, label: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), label.alias("label"))


def _locate(words: Column, spans: Column) -> Column:
    """Convert token spans over `words` to an entity array. `spans` must be sorted by start."""

    def join_tokens(start: Column, end: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array.
        indices = sequence(start, end - 1)
        return array_join(transform(indices, lambda i: get(words, i)), " ")

    def build_entity(span: Column, start_char: Column) -> Column:
        phrase = join_tokens(span["start"], span["end"])
        return bind_once(
            phrase, lambda text: _entity_struct(text, span["label"], start_char)
        )

    def resolve_offsets(sorted_spans: Column) -> Column:
        def get_offset_delta(span: Column, span_index: Column) -> Column:
            prev_start = coalesce(get(sorted_spans, span_index - 1)["start"], lit(0))
            n_chars = length(join_tokens(prev_start, span["start"])) + 1
            return when(span["start"] > prev_start, n_chars).otherwise(0)

        return zip_with(
            sorted_spans,
            cumulative_sums(transform(sorted_spans, get_offset_delta)),
            build_entity,
        )

    return bind_once(spans, resolve_offsets)


def _entity_struct(text: Column, label: Column, start: Column) -> Column:
    return struct(
        text.alias("entity"),
        label.alias("entity_label"),
        start.alias("start_char"),
        (start + length(text)).alias("end_char"),
    )
