from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from postlens.llm.documents import DOC_KEY, with_doc_key
from postlens.llm.mixing import MixConfig, mix_documents, build_mix_plan, named_weights
from postlens.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    collect_document_rows,
    generate_text,
    table,
    words,
)


def reference_source_targets(source_sizes: dict, budget: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at two epochs and redistributing the rest."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["Z", "a", "～", "𝐛", None, ""]
    texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(400)]
    rows = [
        make_document(n, text, source=rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    rows += [*make_edge_case_documents(), make_document(500, " ", source="blank")]
    plan = build_mix_plan(table(spark, rows), MIX_CONFIG).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    budget = 1.5 * sum(source_sizes.values())
    targets = reference_source_targets(source_sizes, budget)
    assert (
        0
        < sum(
            targets[source] == 2 * source_sizes[source] > 0 for source in source_sizes
        )
        < len(source_sizes) - 1
    )
    assert sum(row.taken for row in plan) <= budget
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        epochs = [row.taken // row.size for row in source_rows if row.size] or [0]
        assert max(epochs) - min(epochs) <= 1
    rerun_df = build_mix_plan(table(spark, rows[::-1]).coalesce(1), MIX_CONFIG)
    assert Counter(rerun_df.collect()) == Counter(plan)


def reference_fair_queue_schedule(queues: dict, budget: float) -> list[tuple]:
    """Return `(doc_id, size)` pairs in weighted fair queuing order (earliest virtual finish time first)."""
    source_sizes = {
        source: sum(size for _, size in queue) for source, queue in queues.items()
    }
    targets = reference_source_targets(source_sizes, budget)
    emitted_sizes = Counter()
    stream = []
    pending = {
        source: [doc for doc in queue * 2 if doc[1]] for source, queue in queues.items()
    }

    def finish_time_key(source: str | None) -> tuple:
        doc_id, size = pending[source][0]
        return (emitted_sizes[source] + size) / targets[source], doc_id

    while eligible_sources := [
        source
        for source in pending
        if pending[source] and emitted_sizes[source] < targets[source]
    ]:
        source = min(eligible_sources, key=finish_time_key)
        emitted_sizes[source] += pending[source][0][1]
        if emitted_sizes.total() > budget:
            break
        stream.append(pending[source].pop(0))
    return stream


def test_stream_matches_sequential_weighted_fair_queuing(spark, output):
    rng = random.Random(9)
    sources = ["hot"] * 4 + ["a", "b", "c", None]
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(200)]
    docs_df = table(
        spark,
        [
            make_document(n, text, source=rng.choice(sources))
            for n, text in enumerate(texts)
        ],
    )
    queues = defaultdict(list)
    for row, *_ in (
        with_doc_key(docs_df, "source")
        .orderBy(xxhash64(lit(MIX_CONFIG.seed), *DOC_KEY))
        .collect()
    ):
        queues[row.source].append((row.doc_id, len(words(row.text))))
    expected_stream = reference_fair_queue_schedule(
        queues, budget=1.5 * sum(len(words(text)) for text in texts)
    )

    mixed_df = mix_documents(docs_df, MIX_CONFIG, "position").orderBy("position")
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for doc_id, _ in expected_stream
    ]
    docs_df.write.parquet(f"{output}/documents.parquet")
    taken_by_doc = {
        row.doc_id: row.taken
        for row in source_mix(spark, output).collect()
        if row.taken
    }
    assert taken_by_doc == {
        doc_id: size * n_epochs
        for (doc_id, size), n_epochs in Counter(expected_stream).items()
    }


def test_every_stream_prefix_has_target_proportions(spark):
    rows = [
        make_document(n, f"text {n}", source=source)
        for n, source in enumerate(["a", "b", "c"] * 60)
    ]
    rows += [rows[0], make_document(None, None, source="a")]
    config = MixConfig(named_weights({"a": 3, "b": 1}), budget_share=0.75, max_epochs=2)
    mixed_df = mix_documents(table(spark, rows), config, "position").orderBy("position")
    stream = collect_document_rows(mixed_df)
    assert [row.position for row in mixed_df.collect()] == list(range(135))
    assert set(stream) <= set(rows[:-1])
    assert Counter(stream)[rows[0]] >= 2
    for prefix_length in range(1, len(stream)):
        source_counts = Counter(row[3] for row in stream[:prefix_length])
        assert abs(source_counts["a"] - 0.75 * prefix_length) <= 1
        assert source_counts["c"] == 0


def test_empty_input_returns_empty_plan(spark):
    assert build_mix_plan(table(spark, []), MIX_CONFIG).collect() == []
