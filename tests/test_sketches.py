"""Compare sketch estimates with exact results on the supplied archive and on edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from postlens.operators import sketches
from postlens.queries import communities, inputs
from postlens.sources.tables import InputTables
from tests.compare import collect_by_key, collect_dicts


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def archive(request, spark):
    data_dir = request.getfixturevalue(request.param)
    tables = InputTables(spark, data_dir)
    authors_df = tables.read("posts").selectExpr("id", "author AS raw_author")
    return data_dir, collect_dicts(
        inputs.load_posts_with_metrics(tables).join(authors_df, "id")
    )


def test_quartile_rank_error_is_within_one_percent(spark, archive):
    data_dir, posts = archive
    values = defaultdict(list)
    for post in posts:
        for metric in (
            "combined_sentiment",
            "readability_score",
            "score",
            "num_comments",
        ):
            if (value := post[metric.removeprefix("num_")]) is not None:
                values[post["community"], metric].append(value)
    estimates = collect_by_key(
        communities.approx_metric_quartiles(spark, data_dir), "community", "metric"
    )
    assert estimates.keys() == values.keys()
    for key, row in estimates.items():
        sorted_values = sorted(values[key])
        n = len(values[key])
        assert row["n_values"] == n
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            low = math.floor((quantile - 0.01) * n) - 1
            high = math.ceil((quantile + 0.01) * n)
            assert (
                sorted_values[max(0, low)]
                <= row[name]
                <= sorted_values[min(n - 1, high)]
            )


def test_quartiles_stay_accurate_when_many_sketches_are_merged(spark):
    scores_df = spark.range(400_000, numPartitions=64).selectExpr(
        "id * 7919 % 400000 AS score"
    )
    metrics_df = scores_df.selectExpr(
        "'forum' AS community",
        "double(score) AS combined_sentiment",
        "double(score) AS readability_score",
        "score",
        "score AS comments",
    )
    for row in collect_dicts(sketches.metric_quartiles(metrics_df)):
        assert [row["q1"], row["median"], row["q3"]] == pytest.approx(
            [1e5, 2e5, 3e5], abs=1000
        )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_size(spark):
    def make_token(row_id: int) -> str:
        return f"w{row_id % 200}" if row_id % 200 < 40 else f"rare{row_id}"

    cleaned_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'forum' AS community",
        "'' AS processed_title",
        "if(id % 200 < 40, concat('w', id % 200), concat('rare', id)) AS processed_selftext",
    )
    estimates = collect_by_key(
        sketches.frequent_terms(cleaned_df), "community", "token"
    )
    check_heavy_hitters(estimates, {"forum": Counter(map(make_token, range(200_000)))})
    assert len(estimates) == 40


def check_heavy_hitters(estimates, exact_counts):
    totals = {community: tokens.total() for community, tokens in exact_counts.items()}
    for community, tokens in exact_counts.items():
        heavy_hitters = {
            token
            for token, count in tokens.items()
            if count >= 0.005 * totals[community]
        }
        assert {(community, token) for token in heavy_hitters} <= estimates.keys()
    for (community, token), row in estimates.items():
        count, total = exact_counts[community][token], totals[community]
        assert row["total_tokens"] == total
        assert count >= 0.004 * total
        assert abs(row["approx_count"] - count) <= 0.001 * total
