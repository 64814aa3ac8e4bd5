from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import language_model, relays
from postlens.llm.documents import DOC_KEY, with_doc_key
from postlens.llm.language_model import KneserNeyModel
from postlens.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from postlens.llm.staging import store
from tests.llm.corpus import (
    make_document,
    apply_random_edits,
    make_edge_case_documents,
    collect_document_rows,
    generate_text,
    table,
    words,
)

FRAGMENTS = [
    "a ",
    "b ",
    "a b a b ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "石",
    "😀",
    "#",
    "<>",
    "x" * 70,
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of Kneser-Ney smoothing for one language."""

    def __init__(self, texts: list[str | None], order: int, prune: bool):
        self.order, self.levels = order, {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        support = Counter(ngram for text in texts for ngram in set(self.grams(text)))
        for level in range(order, 0, -1):
            discounts, totals, discounted = (
                self.discounts(counts),
                Counter(),
                defaultdict(dict),
            )
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                if support[ngram] > prune:
                    discounted[ngram[:-1]][ngram[-1]] = (
                        count - discounts[min(count, 3) - 1]
                    )
            backoff_mass = {
                context: totals[context] - sum(discounted[context].values())
                for context in totals
            }
            self.levels[level], self.n_types = (discounted, totals, backoff_mass), len(
                counts
            )
            counts = support = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        padded = [""] * (self.order - 1) + words(text) + [""]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.n_types + 1)
        (discounted, totals, backoff_mass), context = (
            self.levels[len(ngram)],
            ngram[:-1],
        )
        lower_order_prob = self.probability(ngram[1:])
        if context not in totals:
            return lower_order_prob
        return (
            discounted[context].get(ngram[-1], 0)
            + backoff_mass[context] * lower_order_prob
        ) / totals[context]

    def perplexity(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_text_metrics_match_reference(texts):
    for text, actual in zip(
        texts, compute_text_metrics(pa.array(texts, pa.string())).to_pylist()
    ):
        tokens, lines = words(text), [
            line for line in (text or "").split("\n") if words(line)
        ]
        windows = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
        repeat_starts = [
            start for start, window in enumerate(windows) if windows.count(window) > 1
        ]
        assert actual == {
            "n_words": len(tokens),
            "word_chars": sum(map(len, tokens)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in repeat_starts for offset in range(5)}
            ),
        }


@pytest.mark.parametrize(
    ("order", "prune", "shard_bytes", "fan_out"),
    [
        (2, True, 40_000, relays.FAN_OUT),
        (3, False, 40_000, relays.FAN_OUT),
        (2, True, 4000, 4),
    ],
)
def test_perplexities_match_reference(
    spark, monkeypatch, output, order, prune, shard_bytes, fan_out
):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", shard_bytes)
    monkeypatch.setattr(relays, "FAN_OUT", fan_out)
    rng = random.Random(10)
    rows = [
        make_document(n, generate_text(rng, n % 81), rng.choice(["en", "de"]))
        for n in range(200)
    ]
    rows += make_edge_case_documents()
    KneserNeyModel.fit(table(spark, rows), order, prune, n_waves=2).save(output)
    reference_models = {
        lang: ReferenceKneserNey(
            [row[1] for row in rows if row[2] == lang], order, prune
        )
        for lang in ("en", "de", None)
    }
    vocabulary = {
        "",
        "unseen",
        *(word for row in rows if row[2] == "de" for word in words(row[1])),
    }
    context = ("w1",) * (order - 1)
    assert sum(
        reference_models["de"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    docs_df = table(
        spark,
        [
            *rows,
            make_document(1, "w1 never seen w2"),
            make_document(2, "w1", "unknown"),
        ],
    )
    scores_df = KneserNeyModel.load(spark, output).perplexities(docs_df, n_waves=2)
    joined_df = with_doc_key(docs_df, "lang").join(scores_df, DOC_KEY)
    actual = joined_df.select("row.lang", "row.text", "perplexity").collect()
    assert len(actual) == len(rows) + 1
    for lang, text, perplexity in actual:
        assert perplexity == pytest.approx(
            reference_models[lang].perplexity(text), rel=1e-9
        )


def test_rejects_documents_outside_per_language_perplexity_band(spark):
    rng = random.Random(11)
    clean_rows = [make_document(n, generate_text(rng, 200, 3000)) for n in range(150)]
    clean_rows += [
        make_document(200 + n, generate_text(rng, 200, 60), "de") for n in range(50)
    ]
    template = " ".join(f"t{i}" for i in range(100))
    outlier_rows = [make_document(300 + n, template) for n in range(20)]
    outlier_rows += [
        make_document(400, template.upper()),
        make_document(401, clean_rows[0][1], "de"),
    ]
    failing_rows = [
        make_document(500, "w1 w2 w3"),
        make_document(501, "w1 w2 " * 20),
        make_document(502, None),
    ]
    docs_df = table(spark, [*clean_rows, clean_rows[0], *outlier_rows, *failing_rows])
    model = KneserNeyModel.fit(docs_df, n_waves=1)
    retained_rows = collect_document_rows(drop_low_quality(docs_df, model, n_waves=1))
    assert Counter(retained_rows) == Counter([*clean_rows, clean_rows[0]])

    edge_case_df = table(
        spark,
        [
            *make_edge_case_documents(),
            *failing_rows,
            make_document(600, template, "unknown"),
        ],
    )
    results = evaluate_quality(edge_case_df, model, n_waves=1).collect()
    assert len(results) == edge_case_df.count()
    for row in results:
        assert row.base_failed == (row.n_words < 10 or row.doc_id == 501)
        assert (row.perplexity is None) == (
            row.doc_id in (600, 9004) or row[:2] == (None, 0)
        )
        assert not (row.kept and row.base_failed)
    assert [row.kept for row in results if row.doc_id == 600] == [True]


def test_large_duplicate_cluster_does_not_skew_perplexity_band(spark):
    rng, rows, expected = random.Random(13), [], {}
    # Exact or near duplicates of a single text make up 60% or 80% of each language.
    for n_copies, n_edits in [(300, 0), (800, 0), (300, 2), (800, 2)]:
        lang, source_text = f"{n_copies} copies, {n_edits} edits", generate_text(
            rng, 200, 300
        )
        clean_texts = [generate_text(rng, 200, 300) for _ in range(197)]
        # Synthetic low-quality text.
        junk_texts = [
            " ".join(f"#{rng.randrange(10**9)}" for _ in range(50)) for _ in range(3)
        ]
        duplicates = [
            apply_random_edits(rng, source_text, n_edits) for _ in range(n_copies)
        ]
        expected |= {
            len(rows) + n: n < len(clean_texts)
            for n in range(len(clean_texts + junk_texts))
        }
        rows += [
            make_document(n, text, lang)
            for n, text in enumerate(clean_texts + junk_texts + duplicates, len(rows))
        ]
    docs_df = store(table(spark, rows))
    results = evaluate_quality(
        docs_df, KneserNeyModel.fit(docs_df, n_waves=1), n_waves=1
    ).collect()
    assert len(results) == len(rows)
    misclassified_ids = [
        row.doc_id for row in results if row.kept != expected.get(row.doc_id, row.kept)
    ]
    assert Counter(rows[doc_id][2] for doc_id in misclassified_ids) == {}


def test_quality_decision_is_independent_of_duplicate_count(spark):
    rng = random.Random(14)
    rows = [make_document(i, generate_text(rng, 200, 300)) for i in range(200)]
    expected = dict.fromkeys(range(200), True)
    for n_copies, duplicate_type, is_clean in product(
        [1, 5, 30], ["row", "text", "near"], [True, False]
    ):
        # Synthetic low-quality text.
        junk_text = " ".join(f"#{rng.randrange(10**9)}" for _ in range(200))
        text = generate_text(rng, 200, 300) if is_clean else junk_text
        first_id = len(rows)
        for i in range(1 + n_copies):
            doc_id = first_id if duplicate_type == "row" else first_id + i
            rows.append(
                make_document(
                    doc_id,
                    apply_random_edits(
                        rng, text, 2 * (duplicate_type == "near" and i > 0)
                    ),
                )
            )
            expected[doc_id] = is_clean
    results = evaluate_quality(
        store(table(spark, rows + make_edge_case_documents())), n_waves=1
    ).collect()
    assert len(results) == len(rows) + len(make_edge_case_documents())
    assert [
        row.doc_id for row in results if row.kept != expected.get(row.doc_id, row.kept)
    ] == []


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [])
    assert (
        evaluate_quality(
            docs_df, KneserNeyModel.fit(docs_df, n_waves=1), n_waves=1
        ).collect()
        == []
    )
    assert evaluate_quality(docs_df, n_waves=1).collect() == []
