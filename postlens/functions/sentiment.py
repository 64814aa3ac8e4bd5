"""Two lexicon-based sentiment analyzers and weighted blends of their scores.

Polarity is the mean rating of a text's words. The compound score sums word valences after
boosting and negation, following Hutto and Gilbert (2014).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

from postlens.functions.arrays import bind_once

# Weights of the title and body in a post's score, and of each analyzer in the final blend.
TITLE_WEIGHT = 0.3
BODY_WEIGHT = 0.7
ANALYZER_WEIGHT = 0.5
# Decay factors for a booster word at a distance of one, two and three tokens.
BOOSTER_DECAY = (1.0, 0.95, 0.9)
# The compound score of a valence sum s is s / sqrt(s * s + 15), rounded to four decimals.
COMPOUND_ALPHA = 15
COMPOUND_DECIMALS = 4


def score_text(ratings: Column) -> Column:
    """Score a text, returning a struct of `polarity`, `hits`, `compound` and `rated`.

    `ratings` has one element per token: null, or a struct of the token's `polarity` and
    `valence` and the modifiers it applies to later tokens (`intensity`, `boost`, `negation`).
    """

    def accumulate(acc: Column, rating: Column) -> Column:
        polarity = least(
            greatest(_with_default(rating["polarity"], 0.0), lit(-1.0)), lit(1.0)
        )
        return struct(
            (acc["polarity"] + polarity).alias("polarity"),
            (acc["hits"] + rating["polarity"].isNotNull().cast("int")).alias("hits"),
            (acc["valence"] + _with_default(rating["valence"], 0.0)).alias("valence"),
            lit(True).alias("rated"),
        )

    def finalize(acc: Column) -> Column:
        valence = acc["valence"]
        compound = valence / sqrt(valence * valence + COMPOUND_ALPHA)
        return struct(
            (acc["polarity"] / greatest(acc["hits"], lit(1))).alias("polarity"),
            acc["hits"].alias("hits"),
            F.round(compound, COMPOUND_DECIMALS).alias("compound"),
            acc["rated"].alias("rated"),
        )

    initial = expr("struct(0D AS polarity, 0 AS hits, 0D AS valence, false AS rated)")
    return bind_once(
        ratings,
        lambda bound: aggregate(_apply_modifiers(bound), initial, accumulate, finalize),
    )


def _apply_modifiers(ratings: Column) -> Column:
    """Return each rated token's polarity and valence, adjusted by the preceding modifiers."""

    def adjust_rating(rating: Column, index: Column) -> Column:
        def adjust_valence(valence: Column, distance: Column) -> Column:
            modifier = get(ratings, index - distance)
            decay = element_at(lit(list(BOOSTER_DECAY)), distance)
            boosted = valence + modifier["boost"] * signum(valence) * decay
            return coalesce(boosted, modifier["negation"] * valence, valence)

        distances = sequence(lit(1), lit(len(BOOSTER_DECAY)))
        polarity = rating["polarity"]
        valence = rating["valence"]
        intensity = _with_default(get(ratings, index - 1)["intensity"], 1.0)
        return when(
            coalesce(polarity, valence).isNotNull(),
            struct(
                (polarity * intensity).alias("polarity"),
                aggregate(distances, valence, adjust_valence).alias("valence"),
            ),
        )

    return F.filter(
        transform(ratings, adjust_rating), lambda rating: rating.isNotNull()
    )


def blend_fields(title_score: Column, body_score: Column) -> Column:
    """Return the weighted average of the title and body scores. A blank field keeps its weight."""
    return TITLE_WEIGHT * title_score + BODY_WEIGHT * body_score


def blend_analyzers(polarity: Column, compound: Column) -> Column:
    """Combine the polarity and compound scores into a post's overall sentiment."""
    return ANALYZER_WEIGHT * polarity + ANALYZER_WEIGHT * compound


def discount_sarcasm(
    sentiment: Column, title_sarcasm: Column, body_sarcasm: Column
) -> Column:
    """Shrink a sentiment score towards zero by the probability that the post is sarcastic."""
    return sentiment * (1 - blend_fields(title_sarcasm, body_sarcasm))


def _with_default(value: Column, default: float) -> Column:
    return coalesce(value, lit(default))
