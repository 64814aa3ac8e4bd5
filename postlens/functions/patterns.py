"""Builders for Java regular expressions that match any entry in a word list."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable

Variants = Callable[[str], str]

LATIN_1_END = 0x100
LOOKAHEAD_LENGTH = 3


def build_trie_regex(words: Collection[str], variants: Variants = str) -> str:
    """Build a regex that matches any of `words`, preferring the longest match.

    Common prefixes are factored out, so matching cost is nearly independent of the size of the
    list. `variants` maps a character of a word to all characters accepted in its place.
    """
    if not words:
        return "(?!)"
    suffixes_by_char = defaultdict(list)
    for word in sorted(filter(None, words)):
        suffixes_by_char[word[0]].append(word[1:])
    branches = [
        f"[{_escape_chars(variants(first_char))}]{build_trie_regex(suffixes, variants)}"
        for first_char, suffixes in suffixes_by_char.items()
    ]
    if "" in words:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def build_prefix_lookahead(words: Collection[str], variants: Variants = str) -> str:
    """Build a cheap lookahead that rejects most positions where none of `words` starts."""
    chars_by_position = list(zip(*words))[:LOOKAHEAD_LENGTH]
    char_classes = (
        build_char_class("".join(map(variants, chars))) for chars in chars_by_position
    )
    return f"(?={''.join(char_classes)})"


def build_char_class(characters: str) -> str:
    """Build a fast character class covering `characters`. It may over-match beyond Latin-1."""
    unique_chars = sorted(set(characters))
    latin1 = [char for char in unique_chars if ord(char) < LATIN_1_END]
    non_latin1 = unique_chars[len(latin1) :]
    # Java tests the Latin-1 members of a class in a single lookup and all others one by one.
    char_range = (
        f"{_escape_chars(non_latin1[0])}-{_escape_chars(non_latin1[-1])}"
        if non_latin1
        else ""
    )
    return f"[{_escape_chars(latin1)}{char_range}]"


def _escape_chars(characters: Iterable[str]) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in characters
    )
