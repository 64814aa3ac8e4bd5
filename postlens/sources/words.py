"""Lookup tables for text cleaning, sentiment scoring, language metrics and entity recognition."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    split,
    struct,
)

from postlens.functions.language import infer_register, pos_to_register
from postlens.operators.lookup import TokenLookup
from postlens.session import map_concurrently


class WordLookups:
    """Token lookups built from the word tables that `read_table` loads by name.

    Lookups are built lazily, so a job only reads the tables it uses.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self._spark = spark
        self._read = read_table

    def preload(self, *lookup_names: str) -> None:
        """Build the named lookups concurrently."""
        uncached = [name for name in lookup_names if name not in vars(self)]
        map_concurrently(self._spark, lambda name: getattr(self, name), uncached)

    @cached_property
    def emoji(self) -> TokenLookup:
        """Map each emoji to its name."""
        return TokenLookup(
            self._read("emoji_names").selectExpr("emoji AS key", "emoji_name AS value")
        )

    @cached_property
    def long_forms(self) -> TokenLookup:
        """Map each contraction to its expanded form."""
        contractions_df = self._read("contractions")
        return TokenLookup(
            contractions_df.selectExpr("short_form AS key", "long_form AS value")
        )

    @cached_property
    def base_forms(self) -> TokenLookup:
        """Map each token to its replacement during cleaning: '' for a stop word, else its lemma."""
        stop_words_df = self._read("stop_words").selectExpr(
            "token AS key", "'' AS lemma"
        )
        inflected_df = (
            self._read("word_forms").filter("token != lemma").select("token", "lemma")
        )
        return TokenLookup(
            stop_words_df.union(inflected_df)
            .groupBy("key")
            .agg(F.min("lemma").alias("value"))
        )

    @cached_property
    def ratings(self) -> TokenLookup:
        """Map each token to the struct expected by `functions.sentiment.score_text`."""
        lexicon_df = self._read("lexicon").select("token", "polarity", "valence")
        modifiers_df = self._read("modifiers").selectExpr(
            "token",
            "intensity",
            "if(kind = 'booster', weight, NULL) AS boost",
            "if(kind = 'negator', weight, NULL) AS negation",
        )
        value = "struct(polarity, valence, intensity, boost, negation) AS value"
        return TokenLookup(
            _full_outer_join_on_token(lexicon_df, modifiers_df).selectExpr(
                "token AS key", value
            )
        )

    @cached_property
    def polarities(self) -> TokenLookup:
        """Map each non-neutral token to its polarity."""
        non_neutral_df = self._read("lexicon").filter("polarity != 0")
        return TokenLookup(
            non_neutral_df.selectExpr("token AS key", "polarity AS value")
        )

    @cached_property
    def traits(self) -> TokenLookup:
        """Map tokens to `subjectivity` and `register`.

        Only includes tokens that have a subjectivity score or whose POS-based register differs
        from the one inferred from their suffix.
        """
        lexicon_df = self._read("lexicon").select("token", "subjectivity").dropna()
        tagged_df = self._read("word_forms").select(
            "token", pos_to_register(col("pos")).alias("tagged")
        )
        inferred_register = infer_register(col("token"))
        value = struct(
            "subjectivity", coalesce("tagged", inferred_register).alias("register")
        )
        needs_entry = col("subjectivity").isNotNull() | (
            col("tagged") != inferred_register
        )
        joined_df = _full_outer_join_on_token(lexicon_df, tagged_df).filter(needs_entry)
        return TokenLookup(
            joined_df.select(col("token").alias("key"), value.alias("value"))
        )

    @cached_property
    def name_lengths(self) -> TokenLookup:
        """Map each token to the token counts of gazetteer phrases starting with it, longest first."""
        tokens = split("phrase", " ")
        lengths = sort_array(collect_set(size(tokens)), asc=False).alias("value")
        return TokenLookup(
            self._read("gazetteer").groupBy(tokens[0].alias("key")).agg(lengths)
        )

    @cached_property
    def name_labels(self) -> TokenLookup:
        """Map each gazetteer phrase to its entity label, the first alphabetically if it has several."""
        by_phrase = self._read("gazetteer").groupBy(col("phrase").alias("key"))
        return TokenLookup(by_phrase.agg(F.min("entity_label").alias("value")))


def _full_outer_join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two tables on `token` in a single shuffle. The key must be unique in each."""
    union_df = left.unionByName(right, allowMissingColumns=True)
    return union_df.groupBy("token").agg(
        *(F.max(name).alias(name) for name in union_df.columns[1:])
    )
