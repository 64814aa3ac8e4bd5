"""Text normalization and tokenization."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    to_json,
    transform,
    unhex,
    when,
)

from postlens.functions.arrays import bind_once

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
URL_PATTERN = rf"(?=[hw])(?:http|www){NOT_SPACE}+"
# The first class is logically redundant; it lets most characters skip the Unicode property checks.
DISALLOWED_CHARS = rf"[[^{ascii_lowercase} ]&&[^\p{{L}}\p{{Nl}}\p{{No}}_{SPACE}]]"
# Java lookbehind only steps by whole code points if the pattern contains one beyond U+FFFF,
# so the class includes one such letter redundantly.
WORD_CHARACTER = "[\\p{L}\\p{Nd}_\U00010000]"
CURLY_APOSTROPHE = "\u2019"

_MATCH_DELIMITER = "\x00"


def spellings(char: str) -> str:
    """Return the variants of a short-form character: both cases, or both apostrophe styles."""
    return char + (CURLY_APOSTROPHE if char == "'" else char.upper())


def as_short_form(match: Column) -> Column:
    """Normalize a matched short form from any of its `spellings` to the canonical one."""
    return lower(replace(match, lit(CURLY_APOSTROPHE), lit("'")))


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every match of `pattern` with `replacement(match)` in a single regex pass.

    Matches are wrapped in a delimiter and the text is split on it, so odd-indexed segments are the
    matches. A delimiter already in the text is escaped by doubling and appears as an empty match.
    """

    def replace_segment(segment: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, segment)
            .when(segment == "", _MATCH_DELIMITER)
            .otherwise(replacement(segment))
        )

    escaped = replace(text, lit(_MATCH_DELIMITER), lit(_MATCH_DELIMITER * 2))
    segments = split(
        regexp_replace(escaped, pattern, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"),
        _MATCH_DELIMITER,
    )
    return array_join(transform(segments, replace_segment), "")


def bare_words(text: Column) -> Column:
    """Lowercase the text, strip URLs, punctuation and digits, and split on whitespace.

    Leading, trailing or repeated whitespace yields empty strings.
    """

    def strip_urls(lowered: Column) -> Column:
        has_url = lowered.contains("http") | lowered.contains("www")
        return when(has_url, regexp_replace(lowered, URL_PATTERN, "")).otherwise(
            lowered
        )

    return split(
        regexp_replace(bind_once(lower(text), strip_urls), DISALLOWED_CHARS, ""), SPACE
    )


def tokens(cleaned: Column | str) -> Column:
    """Split a cleaned text into tokens. An empty string yields an empty array."""
    return array_remove(split(cleaned, " "), "")


def token_count(cleaned: Column) -> Column:
    """Count the tokens in a cleaned text."""
    return when(cleaned == "", 0).otherwise(occurrences(cleaned, " ") + 1)


def occurrences(text: Column, substring: Column | str) -> Column:
    """Count non-overlapping occurrences of the literal `substring` in `text`."""
    substring = lit(substring)
    removed_bytes = octet_length(text) - octet_length(replace(text, substring))
    return (removed_bytes / octet_length(substring)).cast("int")


def text_digest(*texts: Column | str) -> Column:
    """Hash raw texts with SHA-256 to detect edits without storing the text.

    Null and the empty string hash differently.
    """
    return unhex(sha2(to_json(array(*texts)), 256))
