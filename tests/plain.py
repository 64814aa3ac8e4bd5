"""Pure-Python reference implementations of the text processing rules, used to verify Spark results."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable
from itertools import groupby

import numpy as np

from tests.tables import WORD_TABLES

LEXICON = {token: ratings for token, *ratings in WORD_TABLES["lexicon"]}
MODIFIERS = {token: effect for token, *effect in WORD_TABLES["modifiers"]}
LEMMAS = {token: lemma for token, lemma, _ in WORD_TABLES["word_forms"]}
STOP_WORDS = {token for (token,) in WORD_TABLES["stop_words"]}


def clean(text: str | None) -> list[str]:
    words = []
    for is_space, chunk in groupby(
        expand_contractions(replace_emoji_with_names(text or "")).lower(), _is_space
    ):
        chunk = "" if is_space else "".join(chunk)
        for url_prefix in ("http", "www"):
            if url_prefix in chunk[:-1]:
                chunk = chunk[: chunk.index(url_prefix)] + "."
        words.append("".join(filter(_is_word_char, chunk)))
    return [LEMMAS.get(word, word) for word in words if word and word not in STOP_WORDS]


def replace_emoji_with_names(text: str) -> str:
    replacements = {emoji: f" {name} " for emoji, name in WORD_TABLES["emoji_names"]}
    return _replace_matches(
        text, replacements, lambda pos, emoji: text.startswith(emoji, pos)
    )


def expand_contractions(text: str) -> str:
    normalized = "".join(
        char.lower() if char.isascii() else char for char in text
    ).replace("’", "'")

    def matches_at(pos: int, contraction: str) -> bool:
        adjacent_chars = text[:pos][-1:] + text[pos + len(contraction) :][:1]
        is_whole_word = not any(
            char.isalpha() or char.isdecimal() or char == "_" for char in adjacent_chars
        )
        return normalized.startswith(contraction, pos) and is_whole_word

    return _replace_matches(text, dict(WORD_TABLES["contractions"]), matches_at)


def polarity_score(tokens: list[str]) -> float:
    scores = []
    for prev_token, token in zip([None, *tokens], tokens):
        polarity = LEXICON.get(token, [None])[0]
        if polarity is not None:
            scores.append(
                max(-1, min(1, polarity * MODIFIERS.get(prev_token, [1])[-1]))
            )
    return sum(scores) / len(scores) if scores else 0.0


def compound_score(tokens: list[str]) -> float:
    total = 0.0
    for pos, token in enumerate(tokens):
        valence = LEXICON.get(token, [None])[-1]
        if valence is None:
            continue
        for prev_token, decay in zip(reversed(tokens[:pos]), (1, 0.95, 0.9)):
            modifier_type, weight, _ = MODIFIERS.get(prev_token, (None, None, None))
            if modifier_type == "booster":
                valence += ((valence > 0) - (valence < 0)) * weight * decay
            elif modifier_type == "negator":
                valence *= weight
        total += valence
    return round(total / math.sqrt(total * total + 15), 4)


def extract_entities(tokens: list[str]) -> list[tuple[str, str, int, int]]:
    entities, pos = [], 0
    while pos < len(tokens):
        for length in (3, 2, 1):
            phrase = " ".join(tokens[pos : pos + length])
            labels = [
                label for name, label in WORD_TABLES["gazetteer"] if name == phrase
            ]
            if labels:
                start = sum(len(token) + 1 for token in tokens[:pos])
                entities.append((phrase, min(labels), start, start + len(phrase)))
                break
        pos += length
    return entities


def area_under_roc(scores_and_labels: list[tuple[float, int]]) -> float:
    """Compute ROC AUC from (score, label) pairs as the probability a positive outscores a negative."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def coherence_score(terms: list[str], documents: Iterable[list[str]]) -> float:
    """Compute the C_v coherence of the terms over every sliding window of the non-empty documents."""
    windows = [
        set(tokens[start : start + 110])
        for tokens in filter(None, documents)
        for start in range(max(1, len(tokens) - 109))
    ]
    occurrences = np.array(
        [[term in window for term in terms] for window in windows], dtype=float
    )
    joint_prob = occurrences.T @ occurrences / len(windows) + 1e-12
    marginal_prob = occurrences.mean(axis=0)
    npmi = np.log(joint_prob / np.outer(marginal_prob, marginal_prob)) / -np.log(
        joint_prob
    )
    topic_vector = npmi.sum(axis=0)
    return np.mean(
        npmi
        @ topic_vector
        / np.linalg.norm(npmi, axis=1)
        / np.linalg.norm(topic_vector)
    )


def _replace_matches(text: str, replacements: dict[str, str], matches_at) -> str:
    result, pos = "", 0
    while pos < len(text):
        match = max(
            (key for key in replacements if matches_at(pos, key)), key=len, default=None
        )
        result += replacements[match] if match else text[pos]
        pos += len(match) if match else 1
    return result


def _is_space(char: str) -> bool:
    return char in "\t\n\v\f\r\x85" or unicodedata.category(char)[0] == "Z"


def _is_word_char(char: str) -> bool:
    return char.isalpha() or char == "_" or unicodedata.category(char) in ("Nl", "No")
