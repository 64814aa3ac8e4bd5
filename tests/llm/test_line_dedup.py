from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from postlens.llm import line_dedup, queries, staging
from postlens.llm.line_dedup import remove_repeated_lines
from postlens.llm.staging import store
from postlens.operators import groups
from tests.llm.corpus import (
    apply_random_edits,
    make_documents,
    make_edge_case_documents,
    collect_document_rows,
    generate_text,
    table,
    words,
)


def brute_force_line_dedup(rows: list[tuple], threshold: Fraction) -> Counter:
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0])
    ):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            word_set = set(words(line))
            pair_sizes = (
                (len(word_set & other), len(word_set) + len(other))
                for other in seen_word_sets
            )
            if word_set and any(
                Fraction(overlap, total - overlap) >= threshold
                for overlap, total in pair_sizes
            ):
                removed_lines.append(line_number)
            seen_word_sets.append(word_set)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            tuple(removed_lines),
        )
    return Counter(results[row[:2]] for row in rows)


@pytest.mark.parametrize(
    ("threshold", "broadcast_rows", "common_count"),
    [("0.8", 10**6, line_dedup.COMMON_COUNT), ("0.8", 10**6, 1), ("0.5", 5, 150)],
)
def test_removes_exactly_the_lines_similar_to_an_earlier_line(
    spark, monkeypatch, threshold, broadcast_rows, common_count
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(line_dedup, "COMMON_COUNT", common_count)
    rng = random.Random(7)
    base_lines = [
        generate_text(rng, size, 10**5)
        for size in (1, 2, 3, 5, 8, 10, 20, 40, 90, 200, 700) * 3
    ]

    def generate_line() -> str:
        base_words = rng.choice(base_lines).split(" ")
        sampled_line = " ".join(
            rng.sample(
                base_words, len(base_words) - rng.randint(0, len(base_words) // 4)
            )
        )
        n_edits = rng.randint(0, len(base_words) // 8)
        return rng.choice(
            [apply_random_edits(rng, sampled_line, n_edits)] * 4
            + [generate_text(rng, rng.randint(0, 9), 12)]
        )

    rows = make_documents(
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(150)
    )
    rows += make_edge_case_documents()
    deduped_df = remove_repeated_lines(
        table(spark, rows), float(threshold), rarity_bits=9
    )
    actual = [
        (*row[:2], row.n_lines, tuple(row.removed_lines))
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == brute_force_line_dedup(rows, Fraction(threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    texts = ["a b c d\n\nA b c d", "d\tc b a e\r\n \nkept", "a b c d e f"]
    deduped_df = remove_repeated_lines(
        table(spark, make_documents(texts)), rarity_bits=3
    )
    assert [row[1] for row in sorted(collect_document_rows(deduped_df))] == [
        texts[0],
        " \nkept",
        "",
    ]


def test_ignores_extra_whitespace_and_overwrites_existing_output_columns(spark):
    texts = ["a b c", " c  b   a ", "x  y", "x  y  z", "p  q r s", "p q r  t"]
    input_df = table(spark, make_documents(texts)).selectExpr(
        "*", "'?' AS n_lines", "'?' AS removed_lines"
    )
    deduped_df = remove_repeated_lines(input_df, threshold=0.7, rarity_bits=2)
    assert deduped_df.columns == input_df.columns
    assert [row.removed_lines for row in sorted(deduped_df.collect())] == [
        [],
        [0],
        [],
        [],
        [],
        [],
    ]


def test_posting_lists_stay_short_for_lines_without_rare_words(spark, monkeypatch):
    def postings_spy(*args):
        posting_lengths.extend(
            row["count"]
            for row in original_postings(*args).groupBy("token").count().collect()
        )
        return original_postings(*args)

    rng = random.Random(3)
    posting_lengths = []
    original_postings = line_dedup._postings
    lines = [rng.sample(range(100), 10) for _ in range(30_000)]
    lines += [line[1:] for line in lines[:200]]
    seen, expected = set(), []
    for doc_id, line in enumerate(lines):
        # A 10-element set is similar to a 9- or 10-element set if and only if they share 9 elements.
        subsets = set(combinations(sorted(line), 9))
        expected += [doc_id] * bool(subsets & seen)
        seen |= subsets

    monkeypatch.setattr(line_dedup, "_postings", postings_spy)
    docs_df = store(
        table(spark, make_documents(" ".join(map(str, line)) for line in lines))
    )
    duplicates_df = remove_repeated_lines(docs_df, rarity_bits=12).filter("text = ''")
    assert sorted(row.doc_id for row in duplicates_df.collect()) == expected
    assert len(posting_lengths) > 2000 and max(posting_lengths) < len(lines) / 50


def test_query_matches_brute_force_on_small_dataset(spark, small_data):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small_data}/documents.parquet").collect()
    ]
    deduped_rows = queries.deduplicated_lines(spark, small_data).collect()
    actual = Counter((*row[:3], tuple(row.removed_lines)) for row in deduped_rows)
    assert actual == brute_force_line_dedup(rows, Fraction("0.8"))


def test_plan_has_no_python_udfs_or_redundant_computation(spark, monkeypatch, capsys):
    def explain_and_store(df, folder=None):
        df.explain()
        return store(df, folder)

    monkeypatch.setattr(staging, "store", explain_and_store)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = remove_repeated_lines(
        table(session, make_documents(["a b"])), rarity_bits=3
    )
    deduped_df.filter("text != '' AND size(removed_lines) < 9").explain()
    plans = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)
    _, ordering_plan, join_plan, *_, filter_plan = plans.split("== Physical Plan ==")
    assert (
        " AS levels" not in ordering_plan
    ), "the table of rarities must not be copied into each row"
    assert "ReusedExchange" in join_plan
    assert filter_plan.count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, []), rarity_bits=3).collect() == []
