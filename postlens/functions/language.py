"""Linguistic features: emotions, stance, readability, subjectivity and formality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from postlens.functions.arrays import bind_once
from postlens.functions.text import NOT_SPACE, SPACE, occurrences

# Keywords for each emotion. Like the stance markers, they are matched as substrings.
EMOTION_WORDS = {
    "joy": ("happy", "great", "excellent", "good", "positive"),
    "anger": ("angry", "mad", "furious", "negative", "bad"),
    "fear": ("scared", "afraid", "worried", "concerned"),
    "surprise": ("wow", "unexpected", "surprised", "shocking"),
}
EMOTIONS = tuple(EMOTION_WORDS)
# Keywords that signal agreement and disagreement.
STANCE_MARKERS = {
    "n_agreement": ("agree", "yes", "correct", "right", "true"),
    "n_disagreement": ("disagree", "no", "wrong", "false", "incorrect"),
}
# POS tags that raise or lower formality, and the default score for a text with neither.
FORMAL_POS_TAGS = ("NOUN", "ADJ", "ADP", "DET")
INFORMAL_POS_TAGS = ("INTJ", "PRON", "ADV")
NEUTRAL_FORMALITY = 0.5
ADVERB_SUFFIX = "ly"
# Coefficients of the Flesch reading-ease formula.
FLESCH_BASE = 206.835
FLESCH_SENTENCE_LENGTH_WEIGHT = 1.015
FLESCH_SYLLABLE_WEIGHT = 84.6


def count_markers(cleaned_text: Column, markers: Mapping[str, Sequence[str]]) -> Column:
    """Count substring matches for each word list, returning a struct with one field per list."""

    def count_matches(text: Column, words: Sequence[str]) -> Column:
        def add_occurrences(acc: Column, word: Column) -> Column:
            return when(text.contains(word), acc + occurrences(text, word)).otherwise(
                acc
            )

        return aggregate(lit(list(words)), lit(0), add_occurrences)

    return bind_once(
        cleaned_text,
        lambda text: struct(
            *(count_matches(text, words).alias(name) for name, words in markers.items())
        ),
    )


def classify_stance(counts: Column) -> Column:
    """Return the stance label given `count_markers` of `STANCE_MARKERS`; ties are neutral."""
    margin = counts["n_agreement"] - counts["n_disagreement"]
    return (
        when(margin > 0, "agreement")
        .when(margin < 0, "disagreement")
        .otherwise("neutral")
    )


def flesch_reading_ease(words: Column, sentences: Column, syllables: Column) -> Column:
    """Compute the Flesch reading-ease score, or 0 if there are no words."""
    score = (
        FLESCH_BASE
        - FLESCH_SENTENCE_LENGTH_WEIGHT * (words / sentences)
        - FLESCH_SYLLABLE_WEIGHT * syllables / words
    )
    return when(words > 0, score).otherwise(0.0)


def count_syllables(cleaned_text: Column) -> Column:
    """Count syllables in a cleaned text: one per vowel group and one per token without vowels."""
    return regexp_count(
        concat(lit(" "), cleaned_text), lit("[aeiouy]+| [^aeiouy ]++(?![^ ])")
    )


def readability_counts(raw_text: Column) -> Column:
    """Return a struct of `sentences`, `words` and `syllables` counts for text with punctuation."""

    def add_syllables(acc: Column, word: Column) -> Column:
        return acc + greatest(regexp_count(word, lit("[aeiouyAEIOUY]+")), lit(1))

    sentences = F.filter(
        split(raw_text, f"[.!?]{SPACE}"), lambda segment: segment.rlike(r"\p{L}")
    )
    return bind_once(
        regexp_extract_all(raw_text, lit(rf"\p{{L}}{NOT_SPACE}*"), 0),
        lambda words: struct(
            size(sentences).alias("sentences"),
            size(words).alias("words"),
            aggregate(words, lit(0), add_syllables).alias("syllables"),
        ),
    )


def pos_to_register(pos_tag: Column) -> Column:
    """Map a POS tag to its register: 1 for formal, -1 for informal, 0 otherwise."""
    is_formal = pos_tag.isin(*FORMAL_POS_TAGS)
    is_informal = pos_tag.isin(*INFORMAL_POS_TAGS)
    return is_formal.cast("int") - is_informal.cast("int")


def infer_register(token: Column) -> Column:
    """Infer an untagged token's register, assuming an adverb if it ends in 'ly', else a noun."""
    return when(token.endswith(ADVERB_SUFFIX), -1).otherwise(1)


def word_traits(token: Column, listed: Column) -> Column:
    """Return a token's `subjectivity` and `register` struct.

    Uses the lexicon entry `listed`, falling back to a suffix heuristic if it is null.
    """
    adverb_traits, noun_traits = (
        expr(f"struct(double(NULL) AS subjectivity, {register} AS register)")
        for register in (-1, 1)
    )
    return coalesce(
        listed,
        when(token.endswith(ADVERB_SUFFIX), adverb_traits).otherwise(noun_traits),
    )


def style_scores(traits: Column) -> Column:
    """Compute a text's mean `subjectivity` and its `formality` from its tokens' `word_traits`."""

    def compute_scores(words: Column) -> Column:
        subjectivity_scores = F.filter(
            words["subjectivity"], lambda value: value.isNotNull()
        )
        return struct(
            bind_once(subjectivity_scores, _mean_or_zero).alias("subjectivity"),
            formality_score(words["register"]).alias("formality"),
        )

    return bind_once(traits, compute_scores)


def formality_score(registers: Column) -> Column:
    """Return the fraction of non-neutral tokens that are formal."""

    def compute_formal_ratio(non_neutral: Column) -> Column:
        n_formal = size(array_remove(non_neutral, -1))
        return when(size(non_neutral) > 0, n_formal / size(non_neutral)).otherwise(
            NEUTRAL_FORMALITY
        )

    return bind_once(array_remove(registers, 0), compute_formal_ratio)


def _mean_or_zero(values: Column) -> Column:
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return total / greatest(size(values), lit(1))
