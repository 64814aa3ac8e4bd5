"""Cleaning, sentiment, language metrics and entity extraction on individual texts."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from postlens.functions import arrays
from postlens.functions.entities import extract_tagged_entities
from postlens.operators import cleaning, entities, language, lookup
from postlens.operators.sentiment import score_posts
from postlens.queries.catalog import all_queries
from postlens.queries.sql import load_sql
from tests import plain
from tests.compare import assert_matches_sql, collect_by_key, collect_dicts
from tests.tables import make_posts_from_bodies, generate_edge_case_text, make_post

CLEANING_CASES = {
    None: "",
    "": "",
    "12345 !!!": "",
    "I don't think so!!": "think",
    "You CAN’T stop": "stop",
    "See https://x.y/z and www.foo.com now": "see",
    "awwww nice www": "nice www",
    "Élève naïve_ok 123": "élève naïve_ok",
    "e\u0301lan İs": "elan",
    "Great 😀 day❤\ufe0f\u200d🔥❤": "great grinning_face day burningheart plain_heart",
    "goods cans axes": "good can axis",
    "one\u00a0two\u3000three\u200bfour\x1ffive": "one two threefourfive",
    "½ Ⅷ ٣ ²": "½ ⅷ ²",
    "http://x/gonna": "to",
    "gonna1\ufe0f\u20e3": "going to key_",
}


def analyze_posts(tables):
    scored_df = score_posts(tables.read("posts"), tables.words)
    metrics_df = language.with_language_metrics(scored_df, tables.words)
    return collect_by_key(entities.with_entities(metrics_df, tables.words), "id")


def select_in_order(rows, *columns):
    selected = [
        tuple(rows[id][name] for name in columns) for id in sorted(rows, key=int)
    ]
    return selected if columns[1:] else [value for (value,) in selected]


def spans(found):
    return [tuple(entity.values()) for entity in found]


def test_cleaning_applies_steps_in_order(make_tables):
    tables = make_tables(posts=make_posts_from_bodies(*CLEANING_CASES))
    cleaned = collect_by_key(
        cleaning.with_cleaned_text(tables.read("posts"), tables.words), "id"
    )
    assert select_in_order(cleaned, "processed_selftext") == list(
        CLEANING_CASES.values()
    )


def test_emoji_replacement_uses_longest_match_and_preserves_other_text(make_tables):
    texts = ["❤\ufe0f\u200d🔥❤\ufe0f", "A  🦤\x00*\ufe0f\u20e3\x00\x00", None]
    tables = make_tables(posts=make_posts_from_bodies(*texts))
    rewritten_df = cleaning.rewrite_posts(
        tables.read("posts"), cleaning.build_emoji_rewriter(tables.words)
    )
    assert select_in_order(
        collect_by_key(rewritten_df, "id"), "body_text", "n_replaced"
    ) == [
        (" Burning-Heart  plain_heart \ufe0f", 2),
        ("A  🦤\x00 key_$0\\ \x00\x00", 1),
        ("", 0),
    ]


def test_contractions_expand_only_at_word_boundaries(make_tables):
    cases = {
        "Can't've CAN’T'VEE": "can not have can not'VEE",
        "'don't' gonna-gonna": "'do not' going to-going to",
        "𝐛don't don't𝐛 _don't ٣gonna İ'd": "𝐛don't don't𝐛 _don't ٣gonna İ'd",
        "😀don't½": "😀do not½",
    }
    tables = make_tables(posts=make_posts_from_bodies(*cases))
    rewriter = cleaning.build_contraction_rewriter(tables.words)
    expanded = collect_by_key(
        cleaning.rewrite_posts(tables.read("posts"), rewriter), "id"
    )
    assert select_in_order(expanded, "body_text") == list(cases.values())


def test_scores_match_hand_computed_values(make_tables):
    rows = analyze_posts(
        make_tables(
            posts=[
                make_post("lone", selftext="awful"),
                make_post("link", title="great"),
                make_post("boosted", selftext="really great"),
                make_post("negated", selftext="never word word good"),
                make_post(
                    "too_far", title="never", selftext="good never word word word good"
                ),
                make_post("stopped", selftext="not good"),
                make_post("think", selftext="think"),
                make_post("classes", selftext="family good we know quickly rhythm"),
                make_post("verb", selftext="know"),
            ]
        )
    )
    assert rows["lone"]["text_compound"] == -0.4588
    assert rows["link"]["combined_sentiment"] == pytest.approx(0.15 * (0.8 + 0.6249))
    assert (rows["boosted"]["text_polarity"], rows["boosted"]["text_compound"]) == (
        1.0,
        0.659,
    )
    assert (rows["negated"]["text_polarity"], rows["negated"]["text_compound"]) == (
        0.7,
        -0.3412,
    )
    assert rows["too_far"]["text_compound"] == 0.7003
    assert rows["stopped"]["text_polarity"] == 0.7
    assert rows["think"]["readability_score"] == pytest.approx(121.22)
    assert rows["classes"]["formality_score"] == pytest.approx(3 / 5)
    assert rows["verb"]["formality_score"] == 0.5


def test_emotion_and_stance_keywords_match_as_substrings(make_tables):
    texts = [
        "Unhappy mad made goods",
        "wowow",
        "disagree, incorrect",
        "another knows",
        "yes",
        None,
    ]
    rows = analyze_posts(make_tables(posts=make_posts_from_bodies(*texts)))
    emotions = [
        tuple(scores.values()) for scores in select_in_order(rows, "emotion_scores")
    ]
    assert emotions[:2] == [(2, 2, 0, 0), (0, 0, 0, 1)]
    assert select_in_order(rows, "stance")[2:] == [
        "neutral",
        "disagreement",
        "agreement",
        "neutral",
    ]
    assert select_in_order(rows, *language.LANGUAGE_METRICS)[-1] == (0, 0, 0, 0.5)


def test_overlapping_entities_prefer_leftmost_match_over_longest(make_tables):
    rows = analyze_posts(
        make_tables(
            posts=make_posts_from_bodies("𝐛 visit New York city bank", "york new", "")
        )
    )
    assert list(map(spans, select_in_order(rows, "text_entities"))) == [
        [("new york", "GPE", 8, 16), ("bank", "ORG", 22, 26)],
        [("york", "GPE", 0, 4)],
        [],
    ]


def test_numeric_entities_use_code_point_offsets(make_tables):
    tables = make_tables(
        posts=make_posts_from_bodies("😀2024-13-45 $1,200.50% -3.5%, 12024-01-02 ٣ 7.")
    )
    rows = collect_dicts(
        entities.numeric_spans(tables.read("posts")).orderBy("start_char")
    )
    assert [
        (row["start_char"], row["entity"], row["entity_label"]) for row in rows
    ] == [
        (1, "2024-13-45", "DATE"),
        (12, "$1,200.50", "MONEY"),
        (24, "3.5%", "PERCENT"),
        (30, "12024", "CARDINAL"),
        (36, "01", "CARDINAL"),
        (39, "02", "CARDINAL"),
        (44, "7", "CARDINAL"),
    ]


def test_bio_tags_are_decoded_to_spans(spark):
    words = lit("aa b c d e f g h".split())
    tags = lit(["I-ORG", "I-ORG", "B-ORG", "I-GPE", "O", None, "B-GPE", "I-GPE"])
    (row,) = collect_dicts(
        spark.range(1).select(extract_tagged_entities(words, tags).alias("found"))
    )
    assert spans(row["found"]) == [
        ("aa b", "ORG", 0, 4),
        ("c", "ORG", 5, 6),
        ("d", "GPE", 7, 8),
        ("g h", "GPE", 13, 16),
    ]


@pytest.mark.parametrize(
    "inline_entries", [lookup.MAX_INLINE_ENTRIES, 7], ids=["inline", "joined"]
)
def test_random_texts_match_python_reference(make_tables, monkeypatch, inline_entries):
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", inline_entries)
    rng = random.Random(inline_entries)
    posts = [
        make_post(
            str(n),
            title=generate_edge_case_text(rng),
            selftext=generate_edge_case_text(rng, 60),
        )
        for n in range(400)
    ]
    unused_entries = [(f"name{letter}", "ORG") for letter in "abcdefgh"]
    tables = make_tables(
        posts=posts, gazetteer=plain.WORD_TABLES["gazetteer"] + unused_entries
    )
    rows = analyze_posts(tables)
    for name in ("base_forms", "ratings", "traits", "name_lengths", "name_labels"):
        assert getattr(tables.words, name).is_inline == (inline_entries > 7)
    for post in posts:
        row = rows[post["id"]]
        for field, prefix in (("title", "title"), ("selftext", "text")):
            tokens = plain.clean(post[field])
            assert row[f"processed_{field}"] == " ".join(tokens), repr(post[field])
            assert row[f"{prefix}_polarity"] == pytest.approx(
                plain.polarity_score(tokens)
            )
            assert row[f"{prefix}_compound"] == plain.compound_score(tokens)
            assert spans(row[f"{prefix}_entities"]) == plain.extract_entities(tokens)


def test_long_text_is_not_truncated(make_tables):
    (row,) = analyze_posts(
        make_tables(
            posts=make_posts_from_bodies("word " * 20_000 + "really awful bank")
        )
    ).values()
    assert row["avg_sentence_length"] == 20_003
    assert row["text_polarity"] == -1
    assert spans(row["text_entities"]) == [("bank", "ORG", 100_013, 100_017)]


def test_extracts_all_spans_from_entity_only_text(make_tables):
    tables = make_tables(posts=make_posts_from_bodies("new york 7 " * 4096))
    (row,) = analyze_posts(tables).values()
    assert [entity["start_char"] for entity in row["text_entities"]] == list(
        range(0, 9 * 4096, 9)
    )
    numbers_by_offset = collect_by_key(
        entities.numeric_spans(tables.read("posts")), "start_char"
    )
    assert sorted(numbers_by_offset) == list(range(9, 11 * 4096, 11))


def test_empty_word_tables_yield_zero_sentiment_and_no_entities(make_tables):
    tables = make_tables(
        posts=make_posts_from_bodies("Don't 😀 go"),
        **{name: [] for name in plain.WORD_TABLES},
    )
    (row,) = analyze_posts(tables).values()
    assert (row["processed_selftext"], row["combined_sentiment"]) == ("dont go", 0)
    assert row["text_entities"] == []


@pytest.mark.parametrize(
    "query", ["emoji_to_words", "expand_contractions", "clean_text"]
)
def test_rewrites_match_sql_when_tables_are_too_large_to_inline(
    spark, make_tables, monkeypatch, query
):
    rng = random.Random(3)
    edge_cases = ["'Tis x'tis 'tis' can't've'tis", "o\N{KELVIN SIGN} ok OK"]
    edge_cases += ["🔥😀🔥😀" * 500, "❤\ufe0f\u200d❤ 11\ufe0f"]
    posts = [
        make_post(
            f"p{n}",
            title=generate_edge_case_text(rng),
            selftext=generate_edge_case_text(rng, 60),
        )
        for n in range(200)
    ]
    tables = make_tables(
        posts=posts + make_posts_from_bodies(*edge_cases),
        contractions=[
            *plain.WORD_TABLES["contractions"],
            ("'tis", "it is"),
            ("ok", "okay"),
        ],
        emoji_names=[
            *plain.WORD_TABLES["emoji_names"],
            ("🔥😀", "hot_face"),
            ("😀🔥😀", "never_first"),
        ],
    )
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 2)
    assert not (tables.words.emoji.is_inline or tables.words.long_forms.is_inline)
    assert_matches_sql(
        all_queries()[query](spark, tables.folder), load_sql(query), tables.folder
    )


def test_lookup_falls_back_to_join_above_inline_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 100)
    lookup_df = spark.range(2).selectExpr(
        "string(id) AS key", "repeat('x', 60) AS value"
    )
    assert lookup.TokenLookup(lookup_df.limit(1), may_be_long=True).is_inline
    assert not lookup.TokenLookup(lookup_df, may_be_long=True).is_inline


def test_scan_returns_all_states_for_any_length(spark):
    def step(state, index):
        return (7 * state + index) % 1009

    lengths = [0, 1, 31, 32, 33, 1024, 1025, 70_000]
    lengths_df = spark.tvf.explode(lit(lengths))
    states = arrays.scan(col("col"), lit(5), step)
    for length, actual in lengths_df.select("col", states).collect():
        assert actual == list(accumulate(range(length), step, initial=5))[1:]
