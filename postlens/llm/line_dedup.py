"""Remove duplicate and near-duplicate lines with an exact set-similarity join in pure Spark SQL.

Each line is treated as a set of words. It is removed if its Jaccard similarity with any earlier
line in the corpus, ordered by document ID and line number, is at least the threshold.

Words are sorted by ascending frequency, and two similar lines must share one of their first few
words (the prefix filter). Candidate pairs are then pruned by a length filter, a positional filter
on the words remaining from the shared word onward (Xiao et al., 2008) and a bitmap filter (Sandes
et al., 2020). None of these produces false negatives. The remaining candidates are verified
against the actual words.

Tables and logs have no rare words, so nearly all their lines would share a few hot join keys. Such
lines are indexed by word pairs instead: the second word shared by two similar lines is at most one
position past the prefix.

Identical sets are deduplicated before the join. Since one earlier match is enough, the joins are
semi-joins that stop at the first match, so a large cluster of similar lines is never expanded into
all its pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from postlens.functions.arrays import bind_once
from postlens.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_results,
    with_doc_key,
    unwrap_rows,
)
from postlens.llm.staging import Store, scratch_tables, store
from postlens.operators.groups import broadcast_if_small

# Number of hash bits used to bucket word counts, which bounds the lookup table sent to each task.
# Collisions only overestimate frequencies, and any word ordering gives the same result.
RARITY_BITS = 19
# Number of 64-bit parts in the bitmap stored for every line, and in the wider one for long lines.
NARROW_BITMAP, WIDE_BITMAP = 2, 16
LONG_LINE_WORDS = 64 * NARROW_BITMAP
# Minimum word frequency, and exclusive limit on a line's distinct words, for indexing by word pairs.
COMMON_COUNT, PAIRED_SIZE = 2048, 64
# Count this many hash slots per row so that a task's partial aggregates fit Spark's fast hash map.
SLOTS_PER_ROW = 8
NON_SPACE_WHITESPACE = "\t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Return each row with deduplicated `text`, its original `n_lines` and 0-based `removed_lines`.

    Lines are split on "\\n"; words are case-sensitive and split on ASCII whitespace. Blank lines are
    kept, and null text stays null with 0 lines. `threshold` is inclusive, and a match counts even if
    the earlier line is itself removed. Null IDs sort last; rows with the same ID are ordered by a
    hash of their text. Rows with the same ID and text are one document and get the same result.
    Texts and lines are never truncated, and empty input produces empty output. The three output
    columns overwrite existing columns of the same name; all others pass through unchanged.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    jaccard = _JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    texts = with_doc_key(docs).select(*DOC_KEY, "row.text")
    with scratch_tables(docs.sparkSession) as scratch:
        distinct_lines = scratch(_distinct_lines(texts, rarity_bits, jaccard))
        duplicates = _find_near_duplicate_lines(
            distinct_lines, texts, jaccard, scratch
        ).hint("shuffle_hash")
        # A document's lines are spread across partitions, so map-side aggregation would not help.
        unique_lines = distinct_lines.join(duplicates, "line", "anti").repartition(
            *DOC_KEY
        )
        kept_by_doc = store(
            unique_lines.groupBy(DOC_KEY).agg(collect_list("number").alias("kept"))
        )
    return _rebuild_text(join_results(with_doc_key(docs), kept_by_doc, "left"))


class _JaccardBounds:
    """Integer bounds implied by a Jaccard threshold, for join sides aliased `own` and `other`."""

    def __init__(self, threshold: Fraction):
        self._above, self._below = (
            lit(n).cast("long") for n in threshold.as_integer_ratio()
        )

    def prefix_length(
        self, size: Column, candidate_size: Column | None = None
    ) -> Column:
        """Return one more than the maximum number of a line's words that a match can lack.

        If `candidate_size` is omitted, the bound holds for a match of any size.
        """
        numerator, denominator = self._above, self._below
        if candidate_size is None:
            return _int_div(size * (denominator - numerator), denominator) + 1
        return (
            _int_div(
                size * denominator - candidate_size * numerator, denominator + numerator
            )
            + 1
        )

    def largest_partner(self, size: Column) -> Column:
        return call_function("div", size * self._below, self._above)

    def needs_two_words(self, size: Column) -> Column:
        """Check whether a line of at least `size` words must share two words with any match."""
        return size * self._above > self._below

    def is_plausible(self, n_bitmap_parts: int) -> Column:
        """Build the join condition for two postings: same token, plus bitmap, positional and length filters."""
        own_size, other_size = _pair_columns("size")
        bitmap_pairs = map(_pair_columns, _bitmap_column_names(n_bitmap_parts))
        hamming_distance = sum(
            bit_count(left.bitwiseXOR(right)) for left, right in bitmap_pairs
        )
        return (
            (col("own.token") == col("other.token"))
            # Apply the bitmap filter first because it rejects nearly every pair on its own.
            & self._is_enough(shiftright(own_size + other_size - hamming_distance, 1))
            & self._is_enough(least(*_pair_columns("rest")))
            & (
                least(own_size, other_size) * self._below
                >= greatest(own_size, other_size) * self._above
            )
        )

    def is_match(self) -> Column:
        shared_words = array_intersect(
            *(split(line, " ") for line in _pair_columns("spaced"))
        )
        return self._is_enough(F.size(array_remove(shared_words, "")))

    def _is_enough(self, overlap: Column) -> Column:
        return (
            overlap * (self._above + self._below)
            >= sum(_pair_columns("size")) * self._above
        )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor).cast("int")


def _pair_columns(name: str) -> tuple[Column, Column]:
    return col(f"own.{name}"), col(f"other.{name}")


def _join_with_aliases(
    own: DataFrame, other: DataFrame, condition: Column, how: str = "inner"
) -> DataFrame:
    return own.alias("own").join(other.alias("other"), condition, how)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `number` and space-normalized text (`spaced`)."""
    # Checking for non-space whitespace is much cheaper than splitting on a regex.
    needs_normalizing = reduce(
        or_, (col("text").contains(char) for char in NON_SPACE_WHITESPACE)
    )
    normalized = when(
        needs_normalizing, regexp_replace("text", f"[{NON_SPACE_WHITESPACE}]", " ")
    )
    lines = posexplode(split(coalesce(normalized, "text"), "\n")).alias(
        "number", "spaced"
    )
    return texts.select(*DOC_KEY, lines).filter(ltrim("spaced") != "")


def _distinct_words(line: Column | str) -> Column:
    return array_remove(array_distinct(split(line, " ")), "")


def _build_rarity_table(texts: DataFrame, n_slots: int) -> Column:
    """Build an array of log-scaled word counts per hash slot, each stored in the highest byte."""
    # With plain `explode`, Spark would split every line a second time to check that it has words.
    words = _explode_lines(texts).select(
        explode_outer(split("spaced", " ")).alias("word")
    )
    slots = words.select(xxhash64("word").bitwiseAND(n_slots - 1).alias("slot"))
    slot_flags = slots.selectExpr(
        f"slot div {SLOTS_PER_ROW} AS id",
        f"shiftleft(1, int(slot % {SLOTS_PER_ROW})) AS flag",
    )
    counts = (
        F.sum(shiftright("flag", offset).bitwiseAND(1))
        for offset in range(SLOTS_PER_ROW)
    )
    slot_counts = slot_flags.groupBy("id").agg(array(*counts).alias("counts"))
    dense_counts = texts.sparkSession.range(-(-n_slots // SLOTS_PER_ROW)).join(
        slot_counts, "id", "left"
    )
    levels = array(*(_level(col("counts")[offset]) for offset in range(SLOTS_PER_ROW)))
    sorted_rows = sort_array(collect_list(struct("id", levels.alias("levels"))))
    return dense_counts.agg(flatten(sorted_rows["levels"])).scalar()


def _level(count: Column) -> Column:
    return shiftleft(coalesce(floor(2 * log2(count)), lit(0)), 56)


def _distinct_lines(
    texts: DataFrame, rarity_bits: int, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the first line per distinct word set, with its location, `size`, `prefix` and narrow bitmap.

    The prefix is one word longer than the prefix filter needs, for the word pairs in `_postings`.
    """
    zero = lit(0).cast("long")
    n_slots = 2**rarity_bits

    def to_token(word_hash: Column) -> Column:
        level = coalesce(col("levels")[word_hash.bitwiseAND(n_slots - 1)], zero)
        return level.bitwiseOR(shiftrightunsigned(word_hash, 8))

    trimmed = trim("spaced")
    words = when(trimmed.contains("  "), _distinct_words(trimmed)).otherwise(
        split(trimmed, " ")
    )
    tokens = transform(transform(words, lambda word: xxhash64(word)), to_token)
    signature_columns = {
        "fingerprint": xxhash64("tokens"),
        "size": F.size("tokens"),
        "prefix": F.slice("tokens", 1, jaccard.prefix_length(F.size("tokens")) + 1),
        **{
            name: _narrow_bitmap_part(part)
            for part, name in enumerate(_bitmap_column_names(NARROW_BITMAP))
        },
    }
    return (
        # Subqueries are not allowed in lambdas, but the optimizer inlines a column that is used once.
        _explode_lines(texts)
        .withColumn("levels", _build_rarity_table(texts, n_slots))
        .select(*DOC_KEY, "number", sort_array(array_distinct(tokens)).alias("tokens"))
        .withColumns(signature_columns)
        .groupBy(*signature_columns)
        .agg(F.min(struct(*DOC_KEY, "number")).alias("place"))
        .select(
            "place.*", *signature_columns, monotonically_increasing_id().alias("line")
        )
        .drop("fingerprint")
    )


def _bitmap_column_names(n_parts: int) -> list[str]:
    return [f"bits_{part}_of_{n_parts}" for part in range(n_parts)]


def _narrow_bitmap_part(part: int) -> Column:
    """Compute one 64-bit part of the XOR bitmap, where each of the `tokens` flips the bit it hashes to.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    n_bits = 64 * NARROW_BITMAP
    # Lambdas are interpreted, so looking up a bit mask is faster than computing it.
    mask_exprs = (
        f"shiftleft({int(bit // 64 == part)}L, {bit % 64})" for bit in range(n_bits)
    )
    masks = expr(f"array({', '.join(mask_exprs)})")
    zero = lit(0).cast("long")
    return aggregate(
        "tokens",
        zero,
        lambda acc, token: acc.bitwiseXOR(masks[token.bitwiseAND(n_bits - 1)]),
    )


def _postings(firsts: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Index each line by its prefix words, with the number of words remaining from each (`rest`).

    Two lines are compared in the size class of the larger, which is encoded in the `token` join key.
    """
    size, size_class, position = map(col, ("size", "size_class", "position"))
    max_match_size = jaccard.largest_partner(size)
    size_classes = sequence(
        *(floor(2 * log2(bound)) for bound in (size, max_match_size))
    )
    # A shorter prefix is enough when matching against lines in a higher size class.
    class_min_size = floor(F.pow(2, size_class / 2))
    short_prefix_length = when(
        class_min_size > size, jaccard.prefix_length(size, class_min_size)
    )
    class_columns = {
        "reach": coalesce(short_prefix_length, jaccard.prefix_length(size)),
        "may_pair": jaccard.needs_two_words(class_min_size)
        & (class_min_size < PAIRED_SIZE),
    }
    # Pairing depends only on the word and size class, so matching lines always use the same kind of key.
    is_paired = col("may_pair") & (
        col("word") >= int(2 * math.log2(COMMON_COUNT)) << 56
    )
    second_words = when(
        is_paired, F.slice("prefix", position + 2, col("reach") - position)
    )
    second_word_bits = shiftleft(coalesce("second", lit(0)), 8)
    join_key = (
        col("word").bitwiseXOR(second_word_bits).bitwiseXOR(size_class).alias("token")
    )
    return (
        firsts.withColumn("size_class", explode(size_classes))
        .withColumns(class_columns)
        .select(
            "*", posexplode(F.slice("prefix", 1, "reach")).alias("position", "word")
        )
        .withColumn("second", explode_outer(second_words))
        .withColumn("rest", size - position)
        .select(join_key, "line", "size", "rest", *_bitmap_column_names(NARROW_BITMAP))
        # Force a sort-merge join: broadcasting a small table would run all comparisons in one task.
        .hint("merge")
    )


def _find_near_duplicate_lines(
    firsts: DataFrame, texts: DataFrame, jaccard: _JaccardBounds, scratch: Store
) -> DataFrame:
    """Return the `line` ID of every distinct line that is a near-duplicate of an earlier one."""
    postings = _postings(firsts, jaccard)
    is_candidate = jaccard.is_plausible(NARROW_BITMAP)
    is_different_line = col("own.line") != col("other.line")
    filtered_postings = _join_with_aliases(
        postings, postings, is_candidate & is_different_line, "semi"
    )
    locations = firsts.select("line", struct(*DOC_KEY, "number").alias("place"))
    candidates = scratch(filtered_postings.hint("shuffle_hash").join(locations, "line"))
    lines = scratch(
        _fetch_line_words(
            scratch(candidates.select("line", "size", "place.*").distinct()), texts
        )
    )
    line_words = lines.drop("size")
    own_location, other_location = _pair_columns("place")
    is_later = own_location > other_location
    is_earlier = own_location < other_location
    probes = scratch(
        _join_with_aliases(candidates, candidates, is_candidate & is_later, "semi")
    )

    def verify(probe_df: DataFrame) -> DataFrame:
        earlier = _join_with_aliases(
            candidates, probe_df, is_candidate & is_earlier, "semi"
        ).join(line_words, "line")
        is_match = is_candidate & is_later & jaccard.is_match()
        return _join_with_aliases(
            probe_df.join(line_words, "line"), earlier, is_match, "semi"
        ).select("line")

    # Probe each line's rarest word that has a candidate first, as this finds nearly every match.
    is_rarest = col("rest") == F.max("rest").over(Window.partitionBy("line"))
    matched = scratch(
        verify(probes.withColumn("is_rarest", is_rarest).filter("is_rarest"))
    )
    unmatched = scratch(probes.join(matched, "line", "anti"))
    is_long = col("size") >= LONG_LINE_WORDS

    # Long lines have too many postings to attach their words to each. The wide bitmap prunes most pairs.
    can_match_long = jaccard.largest_partner(col("size")) >= LONG_LINE_WORDS
    bitmaps = _build_wide_bitmaps(lines.filter(can_match_long))
    join_sides = (
        df.join(bitmaps, "line")
        for df in (unmatched.filter(is_long), candidates.filter(can_match_long))
    )
    pairs = _join_with_aliases(
        *join_sides, jaccard.is_plausible(WIDE_BITMAP) & is_later
    )
    line_pairs = (
        pairs.select(*_pair_columns("line"), "own.size")
        .toDF("line", "partner", "size")
        .distinct()
    )
    is_match = (col("own.partner") == col("other.line")) & jaccard.is_match()
    long_matches = _join_with_aliases(
        line_pairs.join(line_words, "line"), lines, is_match, "semi"
    )
    return (
        matched.union(verify(unmatched.filter(~is_long)))
        .union(long_matches.select("line"))
        .distinct()
    )


def _fetch_line_words(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the words of each line in `line_keys` as one string, which is cheaper to shuffle than an array."""
    n_keys = line_keys.count()
    lines = _explode_lines(
        texts.join(
            broadcast_if_small(line_keys.select(DOC_KEY), n_keys), DOC_KEY, "semi"
        )
    )
    selected_lines = lines.join(
        broadcast_if_small(line_keys, n_keys), [*DOC_KEY, "number"]
    )
    return selected_lines.select("line", "size", "spaced").dropDuplicates(["line"])


def _build_wide_bitmaps(lines: DataFrame) -> DataFrame:
    bit_position = pmod(F.hash("word"), lit(64 * WIDE_BITMAP)).alias("place")
    word = explode_outer(_distinct_words("spaced")).alias("word")
    bit_positions = lines.select("line", word).select("line", bit_position)
    bitmap_parts = (
        expr(f"bit_xor(shiftleft(bigint(place div 64 = {part}), place % 64)) AS {name}")
        for part, name in enumerate(_bitmap_column_names(WIDE_BITMAP))
    )
    return bit_positions.groupBy("line").agg(*bitmap_parts)


def _rebuild_text(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose numbers are in `kept`."""
    empty_array = array().cast("array<int>")

    def clean_lines(lines: Column) -> Column:
        line_numbers = coalesce(sequence(lit(0), array_size(lines) - 1), empty_array)
        removal_candidates = array_except(line_numbers, coalesce("kept", empty_array))

        def drop_lines(removed: Column) -> Column:
            remaining_lines = transform(
                array_except(line_numbers, removed), lambda n: get(lines, n)
            )
            text = when(lines.isNotNull(), array_join(remaining_lines, "\n"))
            return struct(text, F.size(line_numbers), removed)

        return bind_once(
            F.filter(removal_candidates, lambda n: get(lines, n).rlike(WORD_PATTERN)),
            drop_lines,
        )

    # Spark does not push filters through a generator, so filtering the result does not recompute it.
    output_names = ("text", "n_lines", "removed_lines")
    outputs = inline_outer(transform(array(split("row.text", "\n")), clean_lines))
    cleaned = docs.select("row", outputs.alias(*output_names))
    return unwrap_rows(cleaned, **{name: col(name) for name in output_names})
